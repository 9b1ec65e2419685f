"""Weekly demand series in long form ``(keys..., week, value)``.

Weekly aggregation runs as a partial (map-side) aggregation followed by a shuffle on
``(keys, week)``, so a hot product or category only ever ships one partial row per task.
The series key is a list of columns, so the same operators build per-category, per-product
or per-(brand, category) series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.functions.dates import parse_month_year, week_start
from ordercast.operators.clean import dedupe_lines, drop_incomplete, is_qualifying


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def with_week(df: DataFrame, ts: str = "created_at", out: str = "week") -> DataFrame:
    """Add the Monday-based week of ``ts``; rows without a date are dropped."""
    return df.where(F.col(ts).isNotNull()).withColumn(out, week_start(ts))


def weekly_line_count(df: DataFrame, keys: Sequence[str] = ("category_name",), qty: str = "qty_ordered",
                      ts: str = "created_at") -> DataFrame:
    """Lines with a known quantity per key and observed week (the count path's demand)."""
    keys = _keys(keys)
    rows = with_week(df.dropna(subset=keys), ts)
    return rows.groupBy(*keys, "week").agg(F.count(qty).alias("lines"))


def weekly_quantity(df: DataFrame, keys: Sequence[str] = ("category_name",), qty: str = "qty_ordered",
                    ts: str = "created_at") -> DataFrame:
    """Units per key and observed week, 0 when every quantity is null."""
    keys = _keys(keys)
    rows = with_week(df.dropna(subset=keys), ts)
    return rows.groupBy(*keys, "week").agg(F.coalesce(F.sum(qty), F.lit(0)).cast("bigint").alias("units"))


def weekly_lines_and_units(df: DataFrame, keys: Sequence[str], qty: str = "qty_ordered", ts: str = "created_at") -> DataFrame:
    """Lines and units per key and observed week."""
    keys = _keys(keys)
    return (
        with_week(df.dropna(subset=keys), ts)
        .groupBy(*keys, "week")
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(qty), F.lit(0)).cast("bigint").alias("units"))
    )


def qualifying_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct qualifying lines (sold status, quantity below the bulk cap) with ``columns``."""
    cols = list(dict.fromkeys(["line_id", *columns]))
    return dedupe_lines(lines.where(is_qualifying()).select(*cols))


def sku_weekly_demand(lines: DataFrame) -> DataFrame:
    """Weekly lines and units per product code over distinct qualifying lines."""
    rows = qualifying_lines(lines.where(F.col("sku").isNotNull() & F.col("created_at").isNotNull()),
                            ["sku", "created_at", "qty_ordered"])
    return weekly_lines_and_units(rows, ["sku"])


def catalog_weekly_demand(lines: DataFrame, catalog: DataFrame, keys: Sequence[str] = ("category_name",)) -> DataFrame:
    """Weekly lines and units keyed by catalog attributes (category, brand, ...) of each sku.

    Lines are first reduced to ``(sku, week)`` partial totals; the join to the catalog then
    sees at most one row per product and week, so one very hot product cannot overload a
    join partition, and the join input no longer grows with the number of lines.
    """
    keys = _keys(keys)
    rows = qualifying_lines(lines.where(F.col("sku").isNotNull() & F.col("created_at").isNotNull()),
                            ["sku", "created_at", "qty_ordered"])
    per_sku = weekly_lines_and_units(rows, ["sku"])
    joined = per_sku.join(catalog.select("sku", *keys), "sku")
    return joined.groupBy(*keys, "week").agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))


def observed_weeks_spine(series: DataFrame) -> DataFrame:
    """A one-row frame holding the sorted array of weeks seen in any series."""
    return series.agg(F.array_sort(F.collect_set("week")).alias("weeks"))


def calendar_spine(series: DataFrame) -> DataFrame:
    """A one-row frame holding every Monday from the earliest to the latest week."""
    return series.agg(F.sequence(F.min("week"), F.max("week"), F.expr("INTERVAL 7 DAYS")).alias("weeks"))


def densify(series: DataFrame, keys: Sequence[str], value: str, spine: str = "observed",
            fill=0) -> DataFrame:
    """Give every series a row for every spine week, filling absent weeks with ``fill``.

    ``spine`` is ``"observed"`` (weeks seen in any series) or ``"calendar"`` (all Mondays
    of the span).  The spine is a single array whose length is bounded by the number of
    weeks in the span; it is evaluated once as a scalar subquery and exploded per series,
    so no join between series and weeks is needed.  Observed rows and filler rows are then
    merged by one aggregation on ``(keys, week)``.  Adds ``observed``.
    """
    keys = _keys(keys)
    weeks = (observed_weeks_spine(series) if spine == "observed" else calendar_spine(series)).scalar()
    filler = (
        series.select(*keys).distinct()
        .select(*keys, F.explode(weeks).alias("week"))
        .select(*keys, "week", F.lit(None).cast(series.schema[value].dataType).alias(value), F.lit(False).alias("observed"))
    )
    present = series.select(*keys, "week", value, F.lit(True).alias("observed"))
    merged = present.unionByName(filler).groupBy(*keys, "week").agg(
        F.max(value).alias(value), F.max("observed").alias("observed")
    )
    return merged.withColumn(value, F.coalesce(F.col(value), F.lit(fill).cast(series.schema[value].dataType)))


def demand_matrix(series: DataFrame, key: str, value: str) -> DataFrame:
    """One row per week of a dense table: the names of all series in order, and their values in the same order."""
    cells = series.groupBy("week").agg(F.sort_array(F.collect_list(F.struct(key, value))).alias("cells"))
    return cells.select("week", F.col(f"cells.{key}").alias(key), F.col(f"cells.{value}").alias(value))


def panel_shape(series: DataFrame, key: str = "category", split: str = "split") -> DataFrame:
    """Number of series and weeks of a dense panel, with point counts per split."""
    return series.agg(
        F.count_distinct(key).alias("series"),
        F.count_distinct("week").alias("weeks"),
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(F.col(split) == "train", 1)).alias("train_points"),
        F.count(F.when(F.col(split) == "test", 1)).alias("test_points"),
    )


def history_length(lines: DataFrame, key: str = "category_name", min_points: int = 126) -> DataFrame:
    """Observed weeks per series over dated lines, flagged when long enough to fit.

    Copies of a line share its key and week, so the distinct (key, week) pairs need no
    de-duplication by line first.
    """
    rows = lines.where(F.col(key).isNotNull() & F.col("created_at").isNotNull()).select(key, "created_at")
    weekly = with_week(rows).select(key, "week").distinct()
    return weekly.groupBy(key).agg(F.count(F.lit(1)).alias("points")).withColumn("enough", F.col("points") >= min_points)


def select_series(series: DataFrame, key: str, time: str, value: str, keys_wanted: Sequence[str] | None = None,
                  ds: str = "ds", y: str = "y") -> DataFrame:
    """Some or all series of a weekly table as ``(key, ds, y)``, the shape the forecasters read.

    ``keys_wanted`` lists the series to keep (all when ``None``); the list is written into
    the filter, so it reaches the scan when the table is read from Parquet.
    """
    rows = series if keys_wanted is None else series.where(F.col(key).isin(*list(keys_wanted)))
    return rows.select(key, F.col(time).alias(ds), F.col(value).alias(y))


def model_frames(lines: DataFrame, categories: Sequence[str] | None = None, strict: bool = False) -> DataFrame:
    """Weekly units of some or all categories as ``(category, ds, y)``, from the month-year text of complete lines.

    Lines without a category, date text or quantity are dropped first, and a missing column fails.  Lines whose text
    is not a date are dropped too; with ``strict`` the first of them, in whatever category, stops the load.
    """
    complete = drop_incomplete(lines, ["category_name", "month_year", "qty_ordered"]).withColumn("date", parse_month_year("month_year"))
    if strict:
        unreadable = complete.where("date is null").select("month_year").first()
        if unreadable:
            raise ValueError(f"month_year is not a date: {unreadable[0]!r}")
    weekly = weekly_quantity(complete, ["category_name"], ts="date")
    chosen = select_series(weekly, "category_name", "week", "units", categories)
    return chosen.withColumnRenamed("category_name", "category")
