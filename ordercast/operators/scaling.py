"""Scalers as parameter columns computed by Spark aggregates.

Per-series scalers are fitted on train rows only and applied to train and test rows, so
test values may leave [0, 1].  They follow the semantics of the usual single-machine
scalers: exact interpolated quantiles, centring on the median, and a zero spread taken as
1 (Spark ML's scalers differ on all three, so they are not used).  Parameters are window
aggregates over one series, so fitting costs one shuffle on the series key and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def minmax_global(df: DataFrame, value: str, out: str = "y_scaled") -> DataFrame:
    """``(y - min) / (max - min)`` with one range for all rows; 0 when the range is 0."""
    bounds = df.agg(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    y = F.col(value)
    scaled = F.when(y.isNull(), F.lit(None)).when(hi == lo, F.lit(0.0)).otherwise((y - lo) / (hi - lo))
    return df.withColumn(out, scaled.cast("double"))


def _train(value: str, split: str):
    return F.when(F.col(split) == "train", F.col(value))


def minmax_per_series(df: DataFrame, keys: Sequence[str], value: str, split: str = "split",
                      out: str = "y_scaled") -> DataFrame:
    """Min-max fitted on each series' train rows; adds ``lo`` and ``range``."""
    w = Window.partitionBy(*_keys(keys))
    lo = F.min(_train(value, split)).over(w)
    hi = F.max(_train(value, split)).over(w)
    return (
        df.withColumn("lo", lo)
        .withColumn("range", F.when(hi - F.col("lo") == 0, F.lit(1.0)).otherwise(hi - F.col("lo")))
        .withColumn(out, (F.col(value) - F.col("lo")) / F.col("range"))
    )


def robust_per_series(df: DataFrame, keys: Sequence[str], value: str, split: str = "split",
                      out: str = "y_scaled") -> DataFrame:
    """``(y - median) / iqr`` fitted on each series' train rows; adds ``center`` and ``scale``."""
    w = Window.partitionBy(*_keys(keys))
    q = F.percentile(_train(value, split), [0.25, 0.5, 0.75]).over(w)
    return (
        df.withColumn("_q", q)
        .withColumn("center", F.col("_q")[1])
        .withColumn("_iqr", F.col("_q")[2] - F.col("_q")[0])
        .withColumn("scale", F.when(F.col("_iqr") == 0, F.lit(1.0)).otherwise(F.col("_iqr")))
        .withColumn(out, (F.col(value) - F.col("center")) / F.col("scale"))
        .drop("_q", "_iqr")
    )


def inverse_scale(value, center, scale):
    """``y * scale + center``: undoes either scaler (min-max uses lo and range)."""
    col = (lambda c: F.col(c) if isinstance(c, str) else c)
    return col(value) * col(scale) + col(center)
