"""The quantity path: weekly units by month-year text, as the additive-model scripts build it.

clean lines -> date from month-year text -> units per (category, week) -> drop rows at or
above the global 85% quantile -> ln(1 + x) -> one global min-max -> trailing three-row mean
over the whole table in (week, category) order -> top three categories by the sum of the
smoothed value -> last six rows of each are test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.functions.dates import parse_month_year, week_start
from ordercast.functions.numeric import log_transform
from ordercast.operators.quantiles import trim_upper_quantile
from ordercast.operators.ranking import top_n
from ordercast.operators.scaling import minmax_global
from ordercast.operators.windows import holdout_split, smooth_interleaved, smooth_per_series
from ordercast.session import checkpointed

HORIZON = 6


def weekly_units_by_month_year(clean: DataFrame, key: str = "category_name", out_key: str = "category") -> DataFrame:
    dated = clean.withColumn("_d", parse_month_year("month_year")).where(F.col("_d").isNotNull())
    return (
        dated.groupBy(F.col(key).alias(out_key), week_start("_d").alias("week"))
        .agg(F.sum("qty_ordered").cast("double").alias("quantity"))
    )


def smoothed_quantity_series(clean: DataFrame, q: float = 0.85, smoothing: str = "interleaved",
                             normalize: bool = True, key: str = "category_name", out_key: str = "category") -> DataFrame:
    """All steps up to the smoothed value, before the top-three choice."""
    # One row per (series, week); read by the quantile, the range and the smoothing, so it
    # is written once to the shared checkpoint folder instead of being re-derived from the
    # order lines for each of them.
    weekly = checkpointed(weekly_units_by_month_year(clean, key, out_key))
    trimmed = trim_upper_quantile(weekly, "quantity", q).drop("cut")
    logged = trimmed.withColumn("y_log", log_transform("quantity"))
    scaled = minmax_global(logged, "y_log", "y_scaled") if normalize else logged.withColumn("y_scaled", F.col("y_log"))
    if smoothing == "interleaved":
        return smooth_interleaved(scaled, ["week", out_key], "y_scaled", 3, "y_smooth")
    return smooth_per_series(scaled, [out_key], "y_scaled", 3, "y_smooth")


def top_series(smoothed: DataFrame, n: int = 3, key: str = "category") -> DataFrame:
    """The ``n`` series with the largest sum of smoothed values, ranked from 1."""
    scores = smoothed.groupBy(key).agg(F.sum("y_smooth").alias("score"))
    return top_n(scores, "score", key, n).select("rank", key, "score")


def prepare_quantity_series(clean: DataFrame, n: int = 3, horizon: int = HORIZON, **kwargs) -> DataFrame:
    """Trimmed, logged, scaled and smoothed weekly units of the top ``n`` series, split."""
    # Read twice (to rank the series and to keep the top ones); its global quantile, range
    # and interleaved smoothing are computed once instead of once per reader.
    smoothed = checkpointed(smoothed_quantity_series(clean, **kwargs))
    top = top_series(smoothed, n).select("category")
    # ``top`` has at most n rows.
    kept = smoothed.join(F.broadcast(top), "category", "left_semi")
    split = holdout_split(kept, ["category"], horizon)
    return split.select("category", "week", "quantity", "y_log", "y_scaled", "y_smooth", "split")
