"""Scrubbing: raw order lines to clean lines of the best-selling categories, with a profile.

Plan: the qualifying filter goes to the Parquet scan; a narrow projection of the
qualifying lines is de-duplicated and summed per category; the top categories (at most
``n`` rows, so a broadcast is safe) semi-join the qualifying lines *before* they are
de-duplicated, so only lines of the kept categories take part in the full-width shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.operators import profile
from ordercast.operators.clean import dedupe_lines, is_qualifying
from ordercast.operators.quantiles import quantity_summary
from ordercast.operators.ranking import top_n
from ordercast.sources.sinks import read_back, write_table


def category_totals(lines: DataFrame, key: str = "category_name") -> DataFrame:
    """Units and line count per non-null category over distinct qualifying lines."""
    rows = dedupe_lines(lines.where(is_qualifying() & F.col(key).isNotNull()).select("line_id", key, "qty_ordered"))
    return rows.groupBy(key).agg(
        F.sum("qty_ordered").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_categories(lines: DataFrame, n: int = 3, key: str = "category_name") -> DataFrame:
    """The ``n`` categories with the most qualifying units; ties by name in binary order."""
    return top_n(category_totals(lines, key), "units", key, n).select("rank", key, "units")


def scrub_orders(lines: DataFrame, n: int | None = 3, key: str = "category_name",
                 columns: list[str] | None = None) -> DataFrame:
    """Distinct qualifying lines of the top ``n`` categories, or of all when ``n`` is ``None``.

    All columns unchanged by default.  A consumer that reads only some of them names them in
    ``columns``: copies of a line are identical, so de-duplicating ``line_id`` and those
    columns keeps the same lines while the scan and the de-duplicating shuffle carry only
    the narrow projection (a ``distinct`` over all columns would stop Catalyst from pruning).
    """
    wanted = list(lines.columns) if columns is None else list(columns)
    narrow = wanted if "line_id" in wanted else ["line_id", *wanted]
    kept = lines.where(is_qualifying() & F.col(key).isNotNull())
    if n is not None:
        # The join table has at most n rows.
        kept = kept.join(F.broadcast(top_categories(lines, n, key).select(key)), key, "left_semi")
    return dedupe_lines(kept.select(*narrow)).select(*wanted)


def write_clean_lines(clean: DataFrame, path: str, key: str = "category_name") -> DataFrame:
    """Write the clean lines partitioned by category and continue from the written table.

    Folders are named by a copy of the category: a folder name cannot tell an empty label from
    a missing one, so the files keep the label itself.
    """
    write_table(clean.withColumn(f"{key}_folder", F.col(key)), path, partition_by=[f"{key}_folder"])
    return read_back(clean.sparkSession, path, clean.schema)


def scrub_profile(clean: DataFrame) -> dict[str, DataFrame]:
    """Row count, distinct categories, status counts and quantity summary of clean lines."""
    return {
        "counts": profile.dataset_counts(clean),
        "status": profile.status_distribution(clean),
        "quantity": quantity_summary(clean),
    }


def print_profile(clean: DataFrame) -> None:
    for name, df in scrub_profile(clean).items():
        print(f"-- {name}")
        df.show(truncate=False)
