"""Profiles of order lines: counts, status frequencies, column completeness, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.operators.clean import dedupe_lines
from ordercast.operators.series import with_week


def dataset_counts(lines: DataFrame, key: str = "category_name") -> DataFrame:
    """All rows, distinct line ids and distinct non-null categories."""
    return lines.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_id").alias("distinct_lines"),
        F.count_distinct(key).alias("categories"),
    )


def status_distribution(lines: DataFrame) -> DataFrame:
    """Rows per exact status text (null included), most frequent first."""
    return lines.groupBy("status").agg(F.count(F.lit(1)).alias("lines")).orderBy(F.col("lines").desc(), "status")


def column_profile(df: DataFrame) -> DataFrame:
    """Spark type and non-null count of every column, with the table's row count.

    One aggregation counts all columns at once; the per-column rows are then made with
    ``stack`` on that single row.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    args = ", ".join(f"'{f.name}', '{f.dataType.simpleString().lower()}', _c{i}" for i, f in enumerate(fields))
    stacked = counts.selectExpr(f"stack({len(fields)}, {args}) as (column_name, spark_type, non_null)", "_rows as rows")
    return stacked.select("column_name", "spark_type", "non_null", "rows")


def late_line_report(lines: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per order week: distinct lines, lines exported more than ``grace_days`` after the
    week ended, and the largest delay in seconds."""
    rows = dedupe_lines(lines.where(F.col("created_at").isNotNull()).select("line_id", "created_at", "loaded_at"))
    weekly = with_week(rows)
    deadline = F.date_add("week", 7 + grace_days).cast("timestamp_ntz")
    delay = F.timestamp_diff("SECOND", F.col("created_at"), F.col("loaded_at"))
    return weekly.groupBy("week").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("loaded_at") > deadline, 1)).alias("late_lines"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )
