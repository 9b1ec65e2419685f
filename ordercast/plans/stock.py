"""Units to hold of each product, from the forecasts of its categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_stock(forecasts: DataFrame, recent: DataFrame, key: str = "category_name") -> DataFrame:
    """Expected units of every product over the forecast weeks, and the units that also cover a high demand.

    ``forecasts`` has ``yhat`` and ``high`` (null if unknown) in lines per category and week; ``recent`` has ``lines`` and
    ``units`` per category and ``sku``, null codes included.  A product gets its units per line of the category's
    recent lines.  Products without a code and those in no recent line have no row.
    """
    ahead = forecasts.groupBy(key).agg(F.greatest(F.sum("yhat"), F.lit(0.0)).alias("expected"),
                                       F.greatest(F.sum(F.coalesce("high", "yhat")), F.lit(0.0)).alias("cover"))
    totals = recent.groupBy(key).agg(F.sum("lines").alias("all_lines")).join(ahead, key)
    rate = F.col("units") / F.col("all_lines")
    return recent.where("sku is not null").join(totals, key).groupBy("sku").agg(
        F.sum(rate * F.col("expected")).alias("expected_units"), F.sum(rate * F.col("cover")).alias("cover_units"))
