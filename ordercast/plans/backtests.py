"""Backtests on the six held-out weeks of each prepared series, and the chart traces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordercast.functions.metrics import metric_aggs
from ordercast.functions.numeric import inverse_log, log_transform
from ordercast.models.baselines import last_value_forecast, linear_trend_forecast
from ordercast.operators.quantiles import clamp
from ordercast.operators.windows import holdout_split


def trend_backtest(series: DataFrame, key: str = "category") -> DataFrame:
    """Per series: train rows and the trend forecast's errors in units."""
    fc = linear_trend_forecast(series, [key])
    return fc.groupBy(key).agg(F.max("train_rows").alias("train_rows"), *metric_aggs("actual", "yhat"))


def last_value_backtest(series: DataFrame, key: str = "category") -> DataFrame:
    """Per series: test rows and the last-value forecast's errors in units."""
    fc = last_value_forecast(series, [key])
    return fc.groupBy(key).agg(F.count(F.lit(1)).alias("test_rows"), *metric_aggs("actual", "yhat"))


def comparison_series(series: DataFrame, key: str = "category") -> DataFrame:
    """History, held-out actuals and both baseline forecasts as labelled traces in units."""
    history = series.select(key, "week", F.col("split").alias("trace"), inverse_log("y_clip").alias("value"))
    trend = linear_trend_forecast(series, [key]).select(key, "week", F.lit("trend").alias("trace"), F.col("yhat").alias("value"))
    naive = last_value_forecast(series, [key]).select(key, "week", F.lit("last_value").alias("trace"), F.col("yhat").alias("value"))
    return history.unionByName(trend).unionByName(naive)


def keyed_trend_backtest(weekly: DataFrame, keys, value: str = "lines", horizon: int = 6, k: float = 1.5) -> DataFrame:
    """Trend backtest of every series of a weekly table keyed by any columns.

    Each series has a row for every calendar week from its first sale to the last week of the
    table.  Train rows are logged and clamped to the interquartile fences of the train rows;
    where their quartiles are equal, as for products that rarely sell, nothing is clamped.  The
    straight-line trend is scored on the last ``horizon`` rows against what was really
    ordered.  All steps are per-series aggregates, so the work spreads over the series.
    """
    keys = list(keys)
    last = weekly.agg(F.max("week")).scalar()
    filler = weekly.groupBy(*keys).agg(F.min("week").alias("first")).select(
        *keys, F.explode(F.sequence("first", last, F.expr("INTERVAL 7 DAYS"))).alias("week"), F.lit(0).cast("bigint").alias(value))
    dense = weekly.select(*keys, "week", F.col(value).cast("bigint").alias(value)).unionByName(filler)
    dense = dense.groupBy(*keys, "week").agg(F.max(value).alias(value))
    split = holdout_split(dense.withColumn("y_log", log_transform(value)), keys, horizon)
    quartiles = F.percentile(F.when(F.col("split") == "train", F.col("y_log")), [0.25, 0.75]).over(Window.partitionBy(*keys))
    fenced = split.withColumn("q", quartiles).withColumn("reach", k * (F.col("q")[1] - F.col("q")[0]))
    clipped = F.when((F.col("split") == "train") & (F.col("reach") > 0),
                     clamp("y_log", F.col("q")[0] - F.col("reach"), F.col("q")[1] + F.col("reach"))).otherwise(F.col("y_log"))
    fc = linear_trend_forecast(fenced.withColumn("y_clip", clipped).drop("q", "reach"), keys)
    return fc.groupBy(*keys).agg(F.max("train_rows").alias("train_rows"), *metric_aggs("actual", "yhat"))
