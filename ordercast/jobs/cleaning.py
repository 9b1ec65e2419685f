"""Jobs on raw order lines: scrubbing, profiles, quarantines and label checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.operators import clean, profile, quantiles
from ordercast.operators.ranking import MODEL_ORDER, first_n
from ordercast.operators.series import history_length
from ordercast.plans import scrub
from ordercast.session import work_dir
from ordercast.sources import tables
from ordercast.sources.sinks import read_back, write_table

SCRUB_INPUT = tables.ORDER_LINE_COLUMNS
# What the weekly line-count path and the month-year unit path read of the clean lines.
COUNT_PATH_COLUMNS = ["category_name", "created_at"]
QUANTITY_PATH_COLUMNS = ["category_name", "month_year", "qty_ordered"]


def scrubbed_lines(spark: SparkSession, base_dir: str, columns: list[str] | None = None, n: int | None = 3) -> DataFrame:
    """Distinct qualifying lines of the ``n`` best-selling categories, or of all when ``n`` is
    ``None`` (not persisted), all columns or only ``columns``."""
    return scrub.scrub_orders(tables.order_lines(spark, base_dir, SCRUB_INPUT), n, columns=columns)


def scrub_orders(spark: SparkSession, base_dir: str, show_profile: bool = True) -> DataFrame:
    """Clean lines of the top three categories, written partitioned by category, profiled."""
    clean_lines = scrubbed_lines(spark, base_dir)
    written = scrub.write_clean_lines(clean_lines, f"{work_dir(spark, 'clean_lines')}/lines")
    if show_profile:
        scrub.print_profile(written)
    return written


def category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = tables.order_lines(spark, base_dir, ["line_id", "status", "category_name", "qty_ordered"])
    return scrub.category_totals(lines)


def top_categories(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    lines = tables.order_lines(spark, base_dir, ["line_id", "status", "category_name", "qty_ordered"])
    return scrub.top_categories(lines, n)


def first_categories(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    return first_n(tables.order_lines(spark, base_dir, ["category_name"]), "category_name", n)


def run_grid(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Each of the first ``n`` categories with each model, in model order."""
    models = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(i).alias("model_order"))
                       for i, m in enumerate(MODEL_ORDER, start=1)])
    cats = first_categories(spark, base_dir, n)
    return cats.select("category_name", F.inline(models)).select("category_name", "model", F.col("model_order").cast("int"))


def dataset_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.dataset_counts(tables.order_lines(spark, base_dir, ["line_id", "category_name"]))


def status_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.status_distribution(tables.order_lines(spark, base_dir, ["status"]))


def quantity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quantiles.quantity_summary(tables.order_lines(spark, base_dir, ["qty_ordered"]))


def approx_quantity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quantiles.quantity_summary_approx(tables.order_lines(spark, base_dir, ["qty_ordered"]))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.column_profile(tables.order_lines(spark, base_dir))


def dedupe_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lines with their copy counts, written as a table."""
    cols = ["line_id", "order_no", "created_at", "category_name", "qty_ordered"]
    deduped = clean.dedupe_with_copies(tables.order_lines(spark, base_dir, cols), cols)
    path = f"{work_dir(spark, 'deduped_lines')}/lines"
    write_table(deduped, path)
    return read_back(spark, path, deduped.schema)


def quarantine_incomplete_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines lacking what the forecasts need, with the first failing reason, written."""
    quarantined = clean.quarantine_incomplete(tables.order_lines(spark, base_dir))
    path = f"{work_dir(spark, 'incomplete_lines')}/quarantine"
    write_table(quarantined, path)
    return read_back(spark, path, quarantined.schema)


def orphan_sku_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = tables.order_lines(spark, base_dir, ["line_id", "sku", "qty_ordered"])
    return clean.orphan_skus(lines, tables.product_catalog(spark, base_dir, ["sku"]))


def category_label_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.category_label_audit(tables.order_lines(spark, base_dir, ["line_id", "category_name"]))


def late_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.late_line_report(tables.order_lines(spark, base_dir, ["line_id", "created_at", "loaded_at"]))


def parse_month_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.month_year_dates(tables.order_lines(spark, base_dir, ["line_id", "month_year"]))


def min_history_series(spark: SparkSession, base_dir: str, n: int = 126) -> DataFrame:
    lines = tables.order_lines(spark, base_dir, ["category_name", "created_at"])
    return history_length(lines, "category_name", n)
