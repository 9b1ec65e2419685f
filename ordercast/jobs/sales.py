"""Jobs on what was sold to whom: the weekly report, customers' spending, and how categories share customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.functions.dates import week_start
from ordercast.operators import customers, sales
from ordercast.operators.clean import is_qualifying
from ordercast.operators.series import qualifying_lines
from ordercast.session import work_dir
from ordercast.sources import tables
from ordercast.sources.sinks import existing_folders


def weekly_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units and customers by brand, category and week, with every subtotal and the grand total."""
    columns = ["sku", "created_at", "customer_id", "qty_ordered"]
    lines = qualifying_lines(tables.order_lines(spark, base_dir, ["line_id", "status", *columns]), columns)
    # One row per product, week and customer meets the catalog, not every line.
    sold = lines.groupBy("sku", "customer_id", week_start("created_at").alias("week")).agg(
        F.count("*").alias("lines"), F.sum("qty_ordered").alias("units"))
    catalog = tables.product_catalog(spark, base_dir, ["sku", "brand", "category_name"])
    return sales.totals_at_all_levels(sold.join(catalog, "sku", "left"), ["brand", "category_name", "week"],
                                      ["all_brands", "all_categories", "all_weeks"])


def customer_recent_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the customer had spent in the 28 days before each order."""
    columns = ["order_no", "customer_id", "created_at", "qty_ordered", "price", "discount_amount"]
    lines = tables.order_lines(spark, base_dir, ["line_id", "status", *columns]).where("created_at is not null and customer_id is not null")
    amount = F.sum(F.col("price") * F.col("qty_ordered") - F.col("discount_amount"))
    orders = qualifying_lines(lines, columns).groupBy("order_no", "customer_id").agg(F.min("created_at").alias("ordered_at"), amount.alias("amount"))
    return customers.recent_spending(orders, "customer_id", "ordered_at", "amount")


def categories_bought_together(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Catalog categories that customers buy within a week of each other."""
    lines = tables.order_lines(spark, base_dir, ["status", "qty_ordered", "sku", "created_at", "customer_id"])
    # Copies of a line are at the same time, so they change nothing and need not be dropped.
    lines = lines.where(is_qualifying() & F.expr("created_at is not null and customer_id is not null"))
    bought = lines.join(tables.product_catalog(spark, base_dir, ["sku", "category_name"]), "sku")
    pairs = customers.bought_together(bought, "customer_id", "category_name", "created_at", days)
    return pairs.withColumnsRenamed({"label_a": "category_a", "label_b": "category_b"})


def category_customer_reach(spark: SparkSession, base_dir: str, spans: Sequence[int] = (1, 4, 13, 52), store: str | None = None) -> DataFrame:
    """About how many customers each category reached in the weeks up to each week.

    ``store`` names a folder with the weekly summaries of earlier runs.  Only lines that reached the export
    since then are read and added, late ones to their own weeks; without it the run starts a new one.
    """
    store = (store or work_dir(spark, "customer_reach")).rstrip("/")
    lines = tables.order_lines(spark, base_dir, ["status", "qty_ordered", "category_name", "created_at", "loaded_at", "customer_id"])
    lines = lines.where(is_qualifying() & F.expr("category_name is not null and created_at is not null and customer_id is not null"))
    if existing_folders(spark, store, "sketches"):
        # A line that is read twice changes no summary, so the last moment may be read again.
        since = spark.read.parquet(f"{store}/loaded").agg(F.max("loaded_at")).first()[0]
        lines = lines.where(F.col("loaded_at") >= F.lit(since)) if since else lines
    customers.weekly_sketches(lines, "category_name", "customer_id", "created_at").write.mode("append").parquet(f"{store}/sketches")
    lines.agg(F.max("loaded_at").alias("loaded_at")).write.mode("append").parquet(f"{store}/loaded")
    return customers.reach_over_spans(spark.read.parquet(f"{store}/sketches"), "category_name", spans)
