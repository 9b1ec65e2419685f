"""Small helpers the text operators share: stored intermediate tables and joining results back."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordercast.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used where several branches read an expensive table: a lost executor re-reads files
    instead of repeating the work, and the lineage ends here.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no such column (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def column(df: DataFrame, name: str):
    """A column by its exact name, dots and spaces included."""
    return df["`" + name.replace("`", "``") + "`"]


def with_result(docs: DataFrame, results: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``docs`` with the column ``value`` of ``results`` (one row per id in ``key``) added as ``name``.

    Rows without an id or without a result get null.  ``name`` must not be taken in ``docs``.
    """
    other = fresh_name(docs, "result_key")
    found = results.select(column(results, key).alias(other), column(results, value).alias(name))
    return docs.join(found, column(docs, key) == found[other], "left").drop(other)
