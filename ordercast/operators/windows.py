"""Positional operators on weekly series: splits, smoothing, lag windows and seeds.

Row order carries meaning in forecasting (the last six points are the test set, a lag
window is the previous L points), so every operator orders explicitly by week inside a
``Window.partitionBy(keys)``.  One series is bounded by the number of weeks in the span,
so each window partition is small however many series there are, and the work spreads
over all series in parallel.  Frames count rows, not calendar time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordercast.functions.dates import future_week


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _by_week(keys, descending: bool = False):
    order = F.col("week").desc() if descending else F.col("week").asc()
    return Window.partitionBy(*_keys(keys)).orderBy(order)


def holdout_split(df: DataFrame, keys: Sequence[str], horizon: int = 6, out: str = "split") -> DataFrame:
    """The ``horizon`` latest rows of each series are ``test``, the rest ``train``."""
    rn = F.row_number().over(_by_week(keys, descending=True))
    return df.withColumn(out, F.when(rn <= horizon, F.lit("test")).otherwise(F.lit("train")))


def training_window(df: DataFrame, keys: Sequence[str], n: int = 120, split: str = "split") -> DataFrame:
    """Keep every test row and the ``n`` latest train rows of each series."""
    w = Window.partitionBy(*_keys(keys), split).orderBy(F.col("week").desc())
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where((F.col(split) == "test") | (F.col("_rn") <= n))
        .drop("_rn")
    )


def index_series(df: DataFrame, keys: Sequence[str], out: str = "idx") -> DataFrame:
    """Number each series' points from 0 in week order."""
    return df.withColumn(out, (F.row_number().over(_by_week(keys)) - 1).cast("int"))


def smooth_per_series(df: DataFrame, keys: Sequence[str], value: str, n: int = 3, out: str = "smooth") -> DataFrame:
    """Trailing mean of ``value`` over this row and up to ``n - 1`` earlier rows of the series."""
    return df.withColumn(out, F.avg(value).over(_by_week(keys).rowsBetween(-(n - 1), 0)))


def smooth_interleaved(df: DataFrame, order: Sequence[str], value: str, n: int = 3, out: str = "smooth") -> DataFrame:
    """Trailing mean over the whole table sorted by ``order`` (e.g. week, then category).

    Rows of different series are averaged together by design.  A single ordered window over
    the whole table would run in one task, so the mean is computed without one: each row
    gets its global position (rank within its first ordering column plus the number of rows
    in earlier values of it), sends its value to itself and the next ``n - 1`` positions,
    and one aggregation by position averages what arrives.  Only a table with one row per
    distinct first-ordering value (weeks of the span) is ordered globally.
    """
    order = _keys(order)
    lead, rest = order[0], order[1:]
    within = Window.partitionBy(lead).orderBy(*rest) if rest else Window.partitionBy(lead).orderBy(lead)
    ranked = df.withColumn("_rn", F.row_number().over(within))
    per_lead = df.groupBy(lead).agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per distinct leading value (the weeks of the span): small by construction.
    offsets = per_lead.select(
        lead,
        F.coalesce(F.sum("_cnt").over(Window.orderBy(lead).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    positioned = ranked.join(F.broadcast(offsets), lead).withColumn("_pos", F.col("_offset") + F.col("_rn"))
    cols = [c for c in df.columns]
    sent = positioned.select(
        F.col(value).cast("double").alias("_v"),
        F.struct(*cols).alias("_row"),
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k"),
        "_pos",
    ).select((F.col("_pos") + F.col("_k")).alias("_target"), "_v", F.when(F.col("_k") == 0, F.col("_row")).alias("_row"))
    averaged = sent.groupBy("_target").agg(F.avg("_v").alias(out), F.max("_row").alias("_row")).where(F.col("_row").isNotNull())
    return averaged.select(*[F.col("_row")[c].alias(c) for c in cols], out)


def lag_windows(df: DataFrame, keys: Sequence[str], value: str, length: int,
                inputs: str = "inputs", target: str = "target") -> DataFrame:
    """For each row with ``length`` earlier rows: those values, oldest first, and its own.

    A series of n rows gives ``max(n - length, 0)`` windows.
    """
    frame = _by_week(keys).rowsBetween(-length, -1)
    history = F.array_sort(F.collect_list(F.struct("week", F.col(value).alias("v"))).over(frame))
    return (
        df.withColumn("_hist", history)
        .where(F.size("_hist") == length)
        .select(*_keys(keys), "week", F.transform("_hist", lambda s: s["v"]).alias(inputs), F.col(value).alias(target))
    )


def week_vectors(df: DataFrame, panel_keys: Sequence[str], series_key: str, value: str) -> DataFrame:
    """One row per panel and week: values of all series in binary key order, and that order."""
    cells = F.array_sort(F.collect_list(F.struct(F.col(series_key).alias("k"), F.col(value).alias("v"))))
    return (
        df.groupBy(*_keys(panel_keys), "week")
        .agg(cells.alias("_cells"))
        .select(*_keys(panel_keys), "week",
                F.transform("_cells", lambda c: c["v"]).alias("vector"),
                F.transform("_cells", lambda c: c["k"]).alias("categories"))
    )


def panel_lag_windows(df: DataFrame, panel_keys: Sequence[str], series_key: str, value: str, length: int) -> DataFrame:
    """Windows over a panel: the ``length`` previous week vectors and this week's vector.

    A panel is one ordered sequence of weeks, so each panel is one window partition; its
    size is bounded by the weeks of the span times the panel width.
    """
    vectors = week_vectors(df, panel_keys, series_key, value)
    frame = Window.partitionBy(*_keys(panel_keys)).orderBy("week").rowsBetween(-length, -1)
    history = F.array_sort(F.collect_list(F.struct("week", "vector")).over(frame))
    return (
        vectors.withColumn("_hist", history)
        .where(F.size("_hist") == length)
        .select(*_keys(panel_keys), "week", F.transform("_hist", lambda s: s["vector"]).alias("inputs"),
                F.col("vector").alias("target"), "categories")
    )


def seed_window(df: DataFrame, keys: Sequence[str], value: str, length: int, split: str = "split") -> DataFrame:
    """The ``length`` latest train values of each series, oldest first, and its last train week.

    Series with fewer train rows give no row.
    """
    keys = _keys(keys)
    train = df.where(F.col(split) == "train")
    latest = train.withColumn("_rn", F.row_number().over(_by_week(keys, descending=True))).where(F.col("_rn") <= length)
    return (
        latest.groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("week", F.col(value).alias("v")))).alias("_s"),
             F.max("week").alias("last_train_week"))
        .where(F.size("_s") == length)
        .select(*keys, F.transform("_s", lambda s: s["v"]).alias("seed"), "last_train_week")
    )


def split_boundary(df: DataFrame, keys: Sequence[str], split: str = "split") -> DataFrame:
    """Last train week, first test week and row counts per series."""
    is_train = F.col(split) == "train"
    is_test = F.col(split) == "test"
    return df.groupBy(*_keys(keys)).agg(
        F.max(F.when(is_train, F.col("week"))).alias("last_train_week"),
        F.min(F.when(is_test, F.col("week"))).alias("first_test_week"),
        F.count(F.when(is_train, 1)).alias("train_rows"),
        F.count(F.when(is_test, 1)).alias("test_rows"),
    )


def future_weeks(boundary: DataFrame, keys: Sequence[str], periods: int = 6, anchor: str = "MON",
                 last: str = "last_train_week") -> DataFrame:
    """The weekly dates after each series' training end, one row per step 1..periods."""
    return (
        boundary.where(F.col(last).isNotNull())
        .select(*_keys(keys), last, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"))
        .select(*_keys(keys), F.col("step").cast("int").alias("step"), future_week(last, "step", anchor).alias("week"))
    )


def panel_seed_window(df: DataFrame, panel_keys: Sequence[str], series_key: str, value: str, length: int,
                      split: str = "split") -> DataFrame:
    """The ``length`` latest train week vectors of each panel, oldest first, with the series
    order and the last train week.  Panels with fewer train weeks give no row."""
    panel_keys = _keys(panel_keys)
    vectors = week_vectors(df.where(F.col(split) == "train"), panel_keys, series_key, value)
    w = Window.partitionBy(*panel_keys).orderBy(F.col("week").desc())
    latest = vectors.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= length)
    return (
        latest.groupBy(*panel_keys)
        .agg(F.array_sort(F.collect_list(F.struct("week", "vector"))).alias("_s"),
             F.first("categories").alias("categories"), F.max("week").alias("last_train_week"))
        .where(F.size("_s") == length)
        .select(*panel_keys, F.transform("_s", lambda s: s["vector"]).alias("seed"), "categories", "last_train_week")
    )
