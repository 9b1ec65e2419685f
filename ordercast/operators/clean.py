"""Cleaning order lines: de-duplication, qualifying filters, quarantines, label checks.

Re-exported lines are exact copies that share a ``line_id``.  Because copies are identical,
every row-wise filter gives the same answer on each copy, so the jobs filter first (the
predicate reaches the Parquet scan) and de-duplicate afterwards: only surviving rows take
part in the shuffle on ``line_id``.  Hashing on ``line_id`` spreads rows evenly whatever
the skew of categories or products.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from ordercast.functions.dates import parse_month_year, week_start
from ordercast.sources.tables import require_columns

# Order states that count as sold, compared as exact, case-sensitive text.
SOLD_STATUSES = ("complete", "received")
# Lines with this many units or more are bulk orders and do not count as demand.
BULK_QUANTITY = 100


def dedupe_lines(df: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per ``key``.

    Copies of a line are identical in every column, so any projection that keeps ``key``
    has exactly one distinct row per line.  ``distinct`` runs as a hash aggregation on the
    projected columns (``dropDuplicates`` would fall back to a sort-based aggregation for
    string columns).
    """
    if key not in df.columns:
        raise ValueError(f"de-duplication needs the key column {key}")
    return df.distinct()


def dedupe_with_copies(df: DataFrame, columns: list[str], key: str = "line_id") -> DataFrame:
    """One row per ``key`` with ``columns`` and ``copies``, the rows that carried it."""
    values = [F.any_value(c).alias(c) for c in columns if c != key]
    return df.groupBy(key).agg(*values, F.count(F.lit(1)).alias("copies")).select(key, *[c for c in columns if c != key], "copies")


def is_qualifying(status: str = "status", qty: str = "qty_ordered",
                  allowed: tuple[str, ...] = SOLD_STATUSES, below: float = BULK_QUANTITY) -> Column:
    """Sold status (exact text, null fails) and a known quantity strictly below ``below``.

    Zero and negative quantities pass, as the shop exports them.
    """
    return F.col(status).isin(*allowed) & F.col(qty).isNotNull() & (F.col(qty) < below)


def drop_incomplete(df: DataFrame, required: list[str]) -> DataFrame:
    """Drop rows lacking any required value; a missing column fails the job."""
    require_columns(df, required)
    return df.dropna(subset=required)


def incomplete_rules() -> list[tuple[str, Column]]:
    """Reasons a line cannot feed a forecast, checked in this order."""
    return [
        ("no_category", F.col("category_name").isNull()),
        ("no_quantity", F.col("qty_ordered").isNull()),
        ("no_date", F.col("created_at").isNull()),
        ("bad_month_year", parse_month_year("month_year").isNull()),
    ]


def first_reason(rules: list[tuple[str, Column]]) -> Column:
    """The first failing rule's name, or null when the row passes all of them."""
    expr = None
    for name, failed in rules:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def quarantine_incomplete(df: DataFrame) -> DataFrame:
    """One row per distinct failing ``line_id`` with the first reason it fails."""
    require_columns(df, ["line_id", "category_name", "qty_ordered", "created_at", "month_year"], "order lines")
    failing = df.select("line_id", first_reason(incomplete_rules()).alias("reason")).where(F.col("reason").isNotNull())
    return dedupe_lines(failing)


def month_year_dates(df: DataFrame, column: str = "month_year") -> DataFrame:
    """Every row with its month-year text parsed leniently and the week it falls in."""
    parsed = parse_month_year(column)
    return df.select("line_id", column, parsed.alias("parsed")).withColumn("week", week_start("parsed"))


def orphan_skus(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product codes of distinct lines that the catalog does not list, exact text.

    Lines are aggregated per code before the anti-join, so a product carrying a large share
    of all lines contributes one row to the join instead of a hot partition.
    """
    per_sku = (
        dedupe_lines(lines.where(F.col("sku").isNotNull()).select("line_id", "sku", "qty_ordered"))
        .groupBy("sku")
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("qty_ordered"), F.lit(0)).cast("bigint").alias("units"))
    )
    return per_sku.join(catalog.select("sku"), "sku", "left_anti")


@F.pandas_udf(StringType())
def normalize_label(labels: pd.Series) -> pd.Series:
    """Unicode NFC, lower case, surrounding white space removed."""
    return labels.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower().strip())


def category_label_audit(lines: DataFrame) -> DataFrame:
    """Stored category labels with their normal form, line count and number of variants.

    Labels are aggregated first (count of distinct lines per label) and only the small table
    of distinct labels goes through the Python normaliser.
    """
    labels = (
        lines.where(F.col("category_name").isNotNull())
        .groupBy(F.col("category_name").alias("label"))
        .agg(F.count_distinct("line_id").alias("lines"))
        .withColumn("norm_key", normalize_label("label"))
    )
    per_key = Window.partitionBy("norm_key")
    return labels.select("label", "norm_key", "lines", F.count(F.lit(1)).over(per_key).alias("variants"))
