"""Jobs that help to plan: which simple forecast to trust, the next weeks, and products within categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.jobs.series import CATALOG_INPUT
from ordercast.functions.dates import week_start
from ordercast.operators.series import qualifying_lines, sku_weekly_demand, weekly_lines_and_units
from ordercast.plans import allocation, discounts, rolling, stock, tuning
from ordercast.session import checkpointed
from ordercast.sources import tables

WEEKLY_INPUT = ["line_id", "status", "category_name", "created_at", "qty_ordered"]


def _weekly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = qualifying_lines(tables.order_lines(spark, base_dir, WEEKLY_INPUT), ["category_name", "created_at", "qty_ordered"])
    return checkpointed(weekly_lines_and_units(lines, ["category_name"]).select(F.col("category_name").alias("category"), "week", "lines"))


def _rolling_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling.rolling_forecasts(_weekly_counts(spark, base_dir))


def cross_validate_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of three simple forecasts of every category at many past dates."""
    return rolling.fold_errors(_rolling_forecasts(spark, base_dir))


def forecast_next_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six weeks after the data ends, per category, by the method that did best, with a likely range."""
    return rolling.next_weeks(checkpointed(_rolling_forecasts(spark, base_dir)))


def allocate_category_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out weeks of every product as its share of its category's trend forecast."""
    weekly = sku_weekly_demand(tables.order_lines(spark, base_dir, CATALOG_INPUT))
    catalog = tables.product_catalog(spark, base_dir, ["sku", "category_name"])
    return allocation.allocate_forecasts(checkpointed(weekly.join(catalog, "sku")))


def tune_additive_model(spark: SparkSession, base_dir: str, flexibilities: Sequence[float] = (0.00005, 0.005, 0.05, 0.5),
                        train_weeks: Sequence[int] = (60, 120)) -> DataFrame:
    """Which trend flexibility and training length suit each category's additive forecast best."""
    return tuning.tune_additive(_weekly_counts(spark, base_dir), flexibilities, train_weeks)


def discount_effect_on_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether knowing the discounts improves each catalog category's trend forecast."""
    columns = ["sku", "created_at", "price", "qty_ordered", "discount_amount"]
    lines = tables.order_lines(spark, base_dir, ["line_id", "status", *columns]).where("sku is not null and created_at is not null")
    per_sku = qualifying_lines(lines, columns).groupBy("sku", week_start("created_at").alias("week")).agg(
        F.count("*").alias("lines"), F.sum("discount_amount").alias("discount"), F.sum(F.col("price") * F.col("qty_ordered")).alias("gross"))
    weekly = per_sku.join(tables.product_catalog(spark, base_dir, ["sku", "category_name"]), "sku").groupBy("category_name", "week").agg(
        F.sum("lines").alias("line_count"), F.sum("discount").alias("discount"), F.sum("gross").alias("gross"))
    return discounts.discount_effects(checkpointed(weekly))


def plan_product_stock(spark: SparkSession, base_dir: str, weeks: int = 52) -> DataFrame:
    """Units to hold of every active product for the next six weeks; its share is taken from the latest ``weeks``."""
    lines = tables.order_lines(spark, base_dir, ["sku", *WEEKLY_INPUT]).where("category_name is not null and created_at is not null")
    rows = qualifying_lines(lines, ["sku", "category_name", "created_at", "qty_ordered"])
    rows = rows.withColumn("product", F.struct("sku"))  # lines without a code count in their category too
    sold = weekly_lines_and_units(rows, ["category_name", "product"]).select("category_name", "product.sku", "week", "lines", "units")
    sold = checkpointed(sold)
    recent = sold.where(F.col("week") > F.date_sub(sold.agg(F.max("week")).scalar(), 7 * weeks)).groupBy("category_name", "sku").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"))
    forecasts = forecast_next_weeks(spark, base_dir).withColumnRenamed("category", "category_name")
    active = tables.product_catalog(spark, base_dir, ["sku", "is_active"]).where("is_active").select("sku")
    return stock.product_stock(forecasts, recent).join(active, "sku", "left_semi")
