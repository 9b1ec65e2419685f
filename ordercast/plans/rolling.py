"""Forecasts of weekly series from many past dates, and the next weeks by the method that did best.

A fold hides the weeks from some date on, so its forecasts rest on earlier weeks only.  Fold 1
tests the latest six weeks, fold 2 the six before them, and so on; fold 0 is the future.  Each week
is copied into the folds that train or test on it, so every (series, fold) is fitted on its own and in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordercast.functions.metrics import metric_aggs
from ordercast.functions.numeric import inverse_log, log_transform
from ordercast.models.baselines import last_value, linear_trend
from ordercast.operators.quantiles import clip_outliers
from ordercast.operators.series import densify

HORIZON = 6
YEAR = 52  # weeks
# Simple forecasts, in the order that decides ties.
METHODS = ("trend", "last_value", "last_year")


def rolling_folds(weekly: DataFrame, key: str = "category", value: str = "lines", horizon: int = HORIZON,
                  min_train: int = YEAR) -> DataFrame:
    """Every week of every series once for the future (fold 0) and for each past fold that trains or tests on it.

    ``weekly`` holds one row per series and week with sales and is read several times.  A past fold needs
    ``min_train`` train weeks.  Returns ``key``, ``fold``, ``week``, ``split``, ``actual`` (null in the future) and, for
    train weeks, ``y``: logged and clamped to the interquartile fences of the fold's own train weeks.
    """
    last, first = weekly.agg(F.max("week")).scalar(), weekly.agg(F.min("week")).scalar()
    dense = densify(weekly, [key], value, spine="calendar").select(key, "week", F.col(value).alias("actual"))
    ahead = weekly.select(key).distinct().select(
        key, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")).select(
        key, F.date_add(last, F.col("ahead") * 7).alias("week"), F.lit(None).cast("bigint").alias("actual"))
    block = F.floor(F.datediff(last, "week") / (7 * horizon)).cast("int") + 1  # the fold that tests this week
    n_folds = F.floor((F.datediff(last, first) / 7 + 1 - min_train) / horizon).cast("int")
    rows = dense.unionByName(ahead).withColumn("block", block).withColumn("n_folds", F.greatest(n_folds, F.lit(0)))
    rows = rows.withColumn("fold", F.explode(F.sequence(F.lit(0), F.least("block", "n_folds"))))
    rows = rows.withColumn("split", F.when(F.col("fold") == F.col("block"), "test").otherwise("train"))
    train = F.when(F.col("split") == "train", log_transform("actual"))  # test weeks stay out of the fences
    return clip_outliers(rows.withColumn("y", train), [key, "fold"], "y", "y").select(key, "fold", "week", "split", "actual", "y")


def rolling_forecasts(weekly: DataFrame, key: str = "category", value: str = "lines", horizon: int = HORIZON,
                      min_train: int = YEAR) -> DataFrame:
    """Forecasts of every series by each of ``METHODS``, for the future (fold 0) and all past folds.

    Folds are those of ``rolling_folds``.  Returns ``key``, ``fold``, ``method``, ``step``, ``week``, ``yhat`` in
    units, ``actual`` (null in the future) and ``train_weeks``.
    """
    keys = [key, "fold"]
    rows = rolling_folds(weekly, key, value, horizon, min_train)
    by_week = Window.partitionBy(*keys).orderBy("week")
    rows = last_value(linear_trend(rows, keys, "y", out="trend"), keys, "y", out="last_value")
    rows = rows.withColumn("last_year", F.lag("y", YEAR).over(by_week))
    first_test = F.min(F.when(F.col("split") == "test", F.col("week"))).over(Window.partitionBy(*keys))
    tests = rows.withColumn("step", (F.datediff("week", first_test) / 7 + 1).cast("int")).where("split = 'test'")
    methods = F.inline(F.array(*[F.struct(F.lit(m).alias("method"), inverse_log(m).alias("yhat")) for m in METHODS]))
    return tests.select(*keys, "step", "week", "actual", F.col("train_rows").alias("train_weeks"), methods).select(
        *keys, "method", "step", "week", "yhat", "actual", "train_weeks")


def fold_errors(forecasts: DataFrame, key: str = "category") -> DataFrame:
    """Errors of each method in each past fold, in units and rounded to six places."""
    scored = forecasts.where("fold > 0").groupBy(key, "fold", "method").agg(
        F.min("week").alias("first_test_week"), F.max("train_weeks").alias("train_weeks"), *metric_aggs("actual", "yhat"))
    return scored.select(key, "fold", "method", "first_test_week", "train_weeks",
                         *[F.round(c, 6).alias(c) for c in ("mae", "rmse", "mape", "smape")])


def next_weeks(forecasts: DataFrame, key: str = "category") -> DataFrame:
    """The future weeks of every series by the method with its lowest mean absolute error so far.

    ``low`` and ``high`` add the 10% and 90% quantiles of that method's past errors at the same
    step.  Without any past fold the method is the last value and the range is unknown.
    """
    order = F.array_position(F.array(*map(F.lit, METHODS)), F.col("method"))
    mean = fold_errors(forecasts, key).groupBy(key, "method").agg(F.round(F.avg("mae"), 6).alias("mae"))
    best = mean.groupBy(key).agg(F.min_by("method", F.struct("mae", order)).alias("best"))
    reach = forecasts.where("fold > 0").groupBy(key, "method", "step").agg(
        F.percentile(F.col("actual") - F.col("yhat"), [0.1, 0.9]).alias("reach"))
    future = forecasts.where("fold = 0").join(best, key, "left").where(F.col("method") == F.coalesce("best", F.lit("last_value")))
    return future.join(reach, [key, "method", "step"], "left").select(
        key, "step", "week", "method", "yhat", (F.col("yhat") + F.col("reach")[0]).alias("low"),
        (F.col("yhat") + F.col("reach")[1]).alias("high"))
