"""Quantiles: outlier fences, the global trim, and quantity summaries.

Exact quantiles interpolate linearly between order statistics, as pandas and NumPy do.
``percentile_approx`` does not interpolate, so it is used only where an approximate answer
is asked for.

Per-series quantiles are window aggregates over one series (bounded by the number of weeks
in the span).  A global exact quantile is selected from a frequency table ``(value, count)``:
counts per range of values tell which range holds the wanted rank, and only that range is
looked at again, until it is small.  So no task holds more than ``MOST_VALUES`` values.  The
approximate variants read the input once instead of a few times.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordercast.session import checkpointed

# Relative rank error 1/10000 for approximate quantiles.
APPROX_ACCURACY = 10000
# An exact quantile looks at this many distinct values in one task at most.
MOST_VALUES = 100_000
# Ranges of values that one step of the selection tells apart.
RANGES = 100


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def exact_quantile(df: DataFrame, value: str, q, most_values: int = MOST_VALUES) -> Column:
    """The exact interpolated ``q`` quantile of ``value``, or an array of them; null without values.

    The frequency table is kept under the shared checkpoint folder, since each step reads it.
    """
    freq = checkpointed(df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n")))
    if freq.count() <= most_values:
        return freq.agg(F.percentile("v", q, F.col("n")).alias("q")).scalar()
    rows = freq.agg(F.sum("n")).first()[0]
    found = [_select(freq, share * (rows - 1), most_values) for share in (q if isinstance(q, (list, tuple)) else [q])]
    return F.array(*map(F.lit, found)) if isinstance(q, (list, tuple)) else F.lit(found[0])


def _select(freq: DataFrame, position: float, most_values: int) -> float:
    """The value at a position in sorted order (from 0), between two rows the weighted mean of both."""
    low, high = math.floor(position), math.ceil(position)
    below = 0  # rows under the range that is left
    while freq.count() > most_values:
        cuts = sorted(set(freq.agg(F.percentile_approx("v", [i / RANGES for i in range(1, RANGES)], APPROX_ACCURACY)).first()[0]))
        number = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("v")))
        counts = dict(freq.groupBy(number.alias("range")).agg(F.sum("n")).collect())  # at most RANGES rows
        ends, total = [], below
        for k in sorted(counts):
            ends.append((k, total, total + counts[k]))
            total += counts[k]
        first, below = next((k, start) for k, start, end in ends if end > low)
        last = next(k for k, _, end in ends if end > high)
        freq = freq.where(number.between(first, last))
    so_far = F.sum("n").over(Window.orderBy("v")) + below  # at most most_values rows
    at_low, at_high = freq.select("v", so_far.alias("end")).agg(
        F.min(F.when(F.col("end") > low, F.col("v"))), F.min(F.when(F.col("end") > high, F.col("v")))).first()
    return float(at_low) if low == high else (high - position) * at_low + (position - low) * at_high


def with_fences(df: DataFrame, keys: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Add per-series quartiles and fences ``q1 - k*iqr``, ``q3 + k*iqr`` of ``value``."""
    w = Window.partitionBy(*_keys(keys))
    quart = F.percentile(F.col(value), [0.25, 0.75]).over(w)
    return (
        df.withColumn("_quart", quart)
        .withColumn("q1", F.col("_quart")[0])
        .withColumn("q3", F.col("_quart")[1])
        .drop("_quart")
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("lower", F.col("q1") - k * F.col("iqr"))
        .withColumn("upper", F.col("q3") + k * F.col("iqr"))
    )


def clamp(value, lower, upper) -> Column:
    """``value`` limited to [lower, upper]; null stays null (``greatest`` would skip it)."""
    v = F.col(value) if isinstance(value, str) else value
    lo = F.col(lower) if isinstance(lower, str) else lower
    hi = F.col(upper) if isinstance(upper, str) else upper
    return F.when(v.isNotNull(), F.least(F.greatest(v, lo), hi))


def clip_outliers(df: DataFrame, keys: Sequence[str], value: str, out: str, k: float = 1.5) -> DataFrame:
    """Clamp each series to its interquartile fences; no row is removed."""
    fenced = with_fences(df, keys, value, k)
    return fenced.withColumn(out, clamp(value, "lower", "upper")).drop("q1", "q3", "iqr", "lower", "upper")


def iqr_fences(df: DataFrame, keys: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Per series: quartiles, fences and the number of rows outside them."""
    keys = _keys(keys)
    stats = df.groupBy(*keys).agg(
        F.percentile(F.col(value), [0.25, 0.75]).alias("_quart"),
    )
    stats = (
        stats.select(*keys, F.col("_quart")[0].alias("q1"), F.col("_quart")[1].alias("q3"))
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("lower", F.col("q1") - k * F.col("iqr"))
        .withColumn("upper", F.col("q3") + k * F.col("iqr"))
    )
    outside = with_fences(df, keys, value, k).groupBy(*keys).agg(
        F.count(F.when((F.col(value) < F.col("lower")) | (F.col(value) > F.col("upper")), 1)).alias("clipped")
    )
    return stats.join(outside, keys)


def trim_upper_quantile(df: DataFrame, value: str, q: float = 0.85) -> DataFrame:
    """Rows strictly below the exact global ``q`` quantile of ``value``, with ``cut`` added.

    The quantile is global on purpose (one cut for all series).  If all values are equal the
    result is empty.
    """
    cut = exact_quantile(df, value, q)
    return df.withColumn("cut", cut.cast("double")).where(F.col(value) < F.col("cut"))


def trim_upper_quantile_approx(df: DataFrame, value: str, q: float = 0.85,
                               accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As ``trim_upper_quantile`` with a bounded-memory approximate cut (an input value)."""
    cut = df.agg(F.percentile_approx(F.col(value), q, accuracy).alias("cut")).scalar()
    return df.withColumn("cut", cut.cast("double")).where(F.col(value) < F.col("cut"))


def quantity_summary(df: DataFrame, value: str = "qty_ordered") -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of non-null ``value``."""
    rows = df.where(F.col(value).isNotNull())
    quart = exact_quantile(rows, value, [0.25, 0.5, 0.75])
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).cast("double").alias("min"),
        F.max(value).cast("double").alias("max"),
    ).select(
        "n", "mean", "std", "min",
        quart[0].alias("p25"), quart[1].alias("p50"), quart[2].alias("p75"),
        "max",
    )


def quantity_summary_approx(df: DataFrame, value: str = "qty_ordered", accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Exact count, min and max; quartiles with rank error at most ``n / accuracy``."""
    rows = df.where(F.col(value).isNotNull())
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(value).alias("min"),
        F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max(value).alias("max"),
    ).select("n", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")
