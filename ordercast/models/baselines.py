"""Closed-form forecasters computed by Spark aggregates: straight-line trend, last value.

The trend is ordinary least squares of the series on its date, fitted on train rows and
evaluated at test rows.  It is the limit of the stiff additive model (no changepoints, no
seasonality), and needs no Python worker: slope and means are window aggregates over one
series, so fitting any number of series is one shuffle on the series key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordercast.functions.numeric import inverse_log


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def linear_trend(series: DataFrame, keys: Sequence[str], value: str = "y_clip", split: str = "split",
                 out: str = "yhat_log") -> DataFrame:
    """Adds the train-fitted straight line's value at every row and ``train_rows``.

    x is the date in days; the fit does not depend on that unit.  A single train row gives
    a flat line at its value; a series without train rows gets null.
    """
    w = Window.partitionBy(*_keys(keys))
    is_train = F.col(split) == "train"
    x = F.unix_date("week").cast("double")
    tx = F.when(is_train, x)
    ty = F.when(is_train, F.col(value))
    mean_x = F.avg(tx).over(w)
    mean_y = F.avg(ty).over(w)
    var_x = F.var_pop(tx).over(w)
    cov_xy = F.covar_pop(tx, ty).over(w)
    return (
        series.withColumn("_mx", mean_x)
        .withColumn("_my", mean_y)
        .withColumn("_slope", F.when(var_x > 0, cov_xy / var_x).otherwise(F.lit(0.0)))
        .withColumn("train_rows", F.count(tx).over(w))
        .withColumn(out, F.col("_my") + F.col("_slope") * (x - F.col("_mx")))
        .drop("_mx", "_my", "_slope")
    )


def linear_trend_forecast(series: DataFrame, keys: Sequence[str] = ("category",), value: str = "y_clip") -> DataFrame:
    """Trend forecast at each test row: log-scale value, value in units and actual in units."""
    fitted = linear_trend(series, keys, value)
    return (
        fitted.where((F.col("split") == "test") & (F.col("train_rows") > 0))
        .select(*_keys(keys), "week", "yhat_log", inverse_log("yhat_log").alias("yhat"),
                inverse_log(value).alias("actual"), "train_rows")
    )


def last_value(series: DataFrame, keys: Sequence[str], value: str = "y_clip", split: str = "split",
               out: str = "last_train") -> DataFrame:
    """Adds the value of the latest train row of the series (null without train rows)."""
    w = Window.partitionBy(*_keys(keys))
    latest = F.max(F.when(F.col(split) == "train", F.struct("week", F.col(value).alias("v")))).over(w)
    return series.withColumn(out, latest["v"])


def last_value_forecast(series: DataFrame, keys: Sequence[str] = ("category",), value: str = "y_clip") -> DataFrame:
    """Naive forecast: every test week gets the last train value, both in units."""
    fitted = last_value(series, keys, value)
    return (
        fitted.where((F.col("split") == "test") & F.col("last_train").isNotNull())
        .select(*_keys(keys), "week", inverse_log("last_train").alias("yhat"), inverse_log(value).alias("actual"))
    )
