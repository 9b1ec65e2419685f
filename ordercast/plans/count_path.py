"""The count path: weekly line counts of the clean categories, ready for modelling.

clean lines -> week -> lines per (category, week) -> dense on the observed-week spine ->
ln(1 + count) -> clamp to per-series interquartile fences -> last six rows are test.

Everything after the weekly aggregation works on one row per (series, week), so its size
is bounded by series times weeks, independent of the number of order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.functions.numeric import log_transform
from ordercast.operators.quantiles import clip_outliers
from ordercast.operators.series import densify, with_week
from ordercast.operators.windows import holdout_split
from ordercast.session import checkpointed

HORIZON = 6


def weekly_counts(clean: DataFrame, key: str = "category_name", out_key: str = "category") -> DataFrame:
    """Lines per series and observed week."""
    return (
        with_week(clean)
        .groupBy(F.col(key).alias(out_key), "week")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def prepare_count_series(clean: DataFrame, key: str = "category_name", out_key: str = "category",
                         horizon: int = HORIZON, k: float = 1.5, spine: str = "observed") -> DataFrame:
    """Dense, logged, clipped and split weekly line counts, one row per (series, week)."""
    # One row per (series, week): small, and read three times by ``densify`` (spine, series
    # keys, observed rows), so it is written once to the shared checkpoint folder rather than
    # recomputed from the order lines; a fresh copy per call is never stale.
    return prepare_weekly(checkpointed(weekly_counts(clean, key, out_key)), [out_key], horizon, k, spine)


def prepare_weekly(counts: DataFrame, keys: list[str], horizon: int = HORIZON, k: float = 1.5, spine: str = "observed") -> DataFrame:
    """The same from weekly counts (``keys``, ``week``, ``line_count``), which are read several times."""
    return prepare_dense(densify(counts, keys, "line_count", spine=spine), keys, horizon, k)


def prepare_dense(dense: DataFrame, keys: list[str], horizon: int = HORIZON, k: float = 1.5) -> DataFrame:
    """The same from counts that have a row for every week already."""
    clipped = clip_outliers(dense.withColumn("y_log", log_transform("line_count")), keys, "y_log", "y_clip", k)
    return holdout_split(clipped, keys, horizon).select(*keys, "week", "line_count", "y_log", "y_clip", "split")
