"""Reading the shop's tables.

Every reader selects the columns a job needs right at the scan, so Parquet reads only those
columns and Catalyst can push filters into the scan.  Tables live as ``<name>.parquet``
under a base folder given by the caller.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

ORDER_LINE_COLUMNS = (
    "line_id", "order_no", "created_at", "loaded_at", "status", "sku", "category_name",
    "qty_ordered", "price", "discount_amount", "grand_total", "payment_method", "customer_id",
    "month_year",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read one table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns is not None:
        columns = list(columns)
        require_columns(df, columns, name)
        df = df.select(*columns)
    return df


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Fail fast when an input lacks a column the job depends on."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def order_lines(spark: SparkSession, base_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "order_lines", columns)


def product_catalog(spark: SparkSession, base_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "product_catalog", columns)


def upload_files(spark: SparkSession, base_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "upload_files", columns)


def model_results(spark: SparkSession, base_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "model_results", columns)


def forecast_points(spark: SparkSession, base_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "forecast_points", columns)
