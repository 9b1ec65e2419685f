"""Product forecasts as shares of their category's forecast.

A product that sells now and then has no trend of its own to fit.  Its category has one, and
the product's share of past lines splits it, so the plans of products and categories add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.models.baselines import linear_trend_forecast
from ordercast.plans.count_path import prepare_weekly
from ordercast.session import checkpointed


def allocate_forecasts(products: DataFrame, key: str = "category_name") -> DataFrame:
    """Trend forecasts of the held-out weeks of every category, dealt out to its products.

    ``products`` has one row per ``sku`` and week with ``lines`` and the product's category, and is
    read several times.  Returns a row per product and held-out week: its ``share`` of the category's lines
    in train weeks (null if there were none), the category's forecast, its own, and its actual lines.
    """
    weekly = products.groupBy(key, "week").agg(F.sum("lines").alias("line_count"))
    prepared = checkpointed(prepare_weekly(weekly, [key]))
    forecasts = linear_trend_forecast(prepared, [key]).select(key, "week", F.col("yhat").alias("category_yhat"))
    start = prepared.where("split = 'test'").agg(F.min("week")).scalar()
    before = F.coalesce(F.sum(F.when(F.col("week") < start, F.col("lines"))), F.lit(0))
    totals = weekly.groupBy(key).agg(F.sum(F.when(F.col("week") < start, F.col("line_count"))).alias("total"))
    shares = products.groupBy("sku", key).agg(before.alias("own")).join(totals, key).select(
        "sku", key, F.try_divide("own", "total").alias("share"))
    sold = products.where(F.col("week") >= start).select("sku", "week", F.col("lines").alias("actual"))
    return shares.join(forecasts, key).join(sold, ["sku", "week"], "left").select(
        "sku", key, "week", "share", "category_yhat", (F.col("share") * F.col("category_yhat")).alias("yhat"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"))
