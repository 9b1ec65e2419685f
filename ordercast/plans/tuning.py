"""Settings of the additive model chosen per series on past weeks, and checked on later ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordercast.functions.numeric import inverse_log
from ordercast.models.additive import forecast_additive
from ordercast.operators.results import stack_results
from ordercast.plans.rolling import rolling_folds
from ordercast.session import checkpointed

CHECK_FOLD = 1
TUNING_FOLDS = (2, 3, 4)


def tune_additive(weekly: DataFrame, flexibilities: Sequence[float], train_weeks: Sequence[int], key: str = "category") -> DataFrame:
    """One row per series and setting with its errors on past folds, the best setting marked.

    ``flexibilities`` are prior scales of trend changes, ``train_weeks`` how many of the latest train weeks are used.
    ``tuning_mae`` is the mean error over ``TUNING_FOLDS`` as far as they exist, and ``chosen`` marks the lowest one (ties go
    to the stiffer trend, then to the shorter training).  ``check_mae`` is the error on the latest weeks, which take no
    part in the choice.  Every (series, fold, setting) is fitted on its own and in parallel.
    """
    wanted = F.col("fold").isin(CHECK_FOLD, *TUNING_FOLDS)
    rows = rolling_folds(weekly, key).where(wanted)
    recency = F.row_number().over(Window.partitionBy(key, "fold", "split").orderBy(F.desc("week")))
    rows = rows.withColumn("recency", recency).withColumn("train_weeks", F.explode(F.array(*map(F.lit, train_weeks))))
    rows = checkpointed(rows.where((F.col("split") == "test") | (F.col("recency") <= F.col("train_weeks"))).drop("recency"))
    fold = [key, "fold", "train_weeks"]
    forecasts = stack_results(*[forecast_additive(rows, fold, "y", changepoint_prior=f).withColumn("flexibility", F.lit(float(f)))
                                for f in flexibilities])
    tests = rows.where("split = 'test'").select(*fold, "week", "actual")
    errors = checkpointed(forecasts.join(tests, [*fold, "week"]).groupBy(*fold, "flexibility").agg(
        F.avg(F.abs(F.col("actual") - inverse_log("yhat"))).alias("mae")))

    tuning = F.when(F.col("fold").isin(*TUNING_FOLDS), F.col("mae"))
    scored = errors.groupBy(key, "flexibility", "train_weeks").agg(
        F.count(tuning).cast("int").alias("folds"), F.avg(tuning).alias("tuning_mae"),
        F.max(F.when(F.col("fold") == CHECK_FOLD, F.col("mae"))).alias("check_mae"))
    settings = F.array(*[F.struct(F.lit(float(f)).alias("flexibility"), F.lit(n).alias("train_weeks")) for f in flexibilities for n in train_weeks])
    every = weekly.select(key).distinct().select(key, F.inline(settings)).join(scored, [key, "flexibility", "train_weeks"], "left")
    best = F.min(F.when(F.col("tuning_mae").isNotNull(), F.struct("tuning_mae", "flexibility", "train_weeks"))).over(Window.partitionBy(key))
    chosen = F.coalesce(best == F.struct("tuning_mae", "flexibility", "train_weeks"), F.lit(False))
    return every.select(key, "flexibility", "train_weeks", F.coalesce("folds", F.lit(0)).alias("folds"), "tuning_mae", chosen.alias("chosen"), "check_mae")
