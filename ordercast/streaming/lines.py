"""Structured Streaming jobs over order lines as they arrive from the export.

Repeated lines and weekly totals are Spark's own streaming state: ``dropDuplicates`` remembers the ids of
all lines seen, an aggregation keeps the totals, and the stream's checkpoint saves both with the progress of the
source.  So a line or a whole file may come any time later without being lost or counted twice, and a
restart goes on where the last run stopped.  The state lies in RocksDB on the executors' disks, not
in memory, because the ids grow with the lines.

Tables of lines use Spark's file sink, whose log hides the files of a batch that ran twice.  Weekly totals are written
whole after each micro-batch: one row per category and week, however many lines there are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordercast.functions.dates import week_start
from ordercast.operators.clean import SOLD_STATUSES, BULK_QUANTITY, first_reason
from ordercast.sources.sinks import list_committed, write_table

# Lines may reach the export this long after their week ends and still count.
LATENESS_DAYS = 14
# Columns of the two tables of totals.
WEEKLY_COUNTS = "category string, week date, line_count long, units long"
BOUNDED_UNITS = "category_name string, week date, lines long, units long, dropped_late long"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    """Start a stream with its state in RocksDB; a stream takes the session's settings when it starts."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        writer = writer.option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if trigger_once else writer).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def _new_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Lines with a category and a date, each once."""
    return lines.where("created_at is not null and category_name is not null").select("line_id", *columns).dropDuplicates(["line_id"])


def _totals_stream(totals: DataFrame, table_root: str, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    # A batch that runs again writes the same totals again: skipping the write would leave its state uncommitted.
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda batch, number: write_table(batch, f"{table_root}/b{number:012d}-{uuid.uuid4().hex[:8]}"))
    return _start(totals.sparkSession, writer, checkpoint, trigger_once)


def _append_stream(lines: DataFrame, path: str, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    return _start(lines.sparkSession, lines.writeStream.format("parquet").option("path", path), checkpoint, trigger_once)


def latest_totals(spark: SparkSession, table_root: str, schema: str) -> DataFrame:
    """The totals that a stream wrote last; none before its first lines."""
    written = list_committed(spark, table_root)
    return spark.read.schema(schema).parquet(f"{table_root}/{written[-1]}") if written else spark.createDataFrame([], schema)


def weekly_counts_stream(lines: DataFrame, table_root: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep line counts and units per (category, week) up to date; late lines update their week whenever they arrive."""
    totals = _new_lines(lines, "created_at", "category_name", "qty_ordered").groupBy(
        F.col("category_name").alias("category"), week_start("created_at").alias("week")).agg(
        F.count(F.lit(1)).alias("line_count"), _units(F.lit(True)))
    return _totals_stream(totals, table_root, checkpoint, trigger_once)


def _units(counted: Column) -> Column:
    return F.coalesce(F.sum(F.when(counted, F.col("qty_ordered"))), F.lit(0)).cast("bigint").alias("units")


def line_checks() -> list:
    """Reasons a streamed line is rejected, checked in this order."""
    return [
        ("null_created_at", F.col("created_at").isNull()),
        ("null_category", F.col("category_name").isNull() | (F.col("category_name") == "\\N")),
        ("bad_status", ~F.coalesce(F.col("status").isin(*SOLD_STATUSES), F.lit(False))),
        ("bad_quantity", F.col("qty_ordered").isNull() | (F.col("qty_ordered") >= BULK_QUANTITY)),
    ]


def clean_lines_stream(lines: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str, trigger_once: bool = True) -> list[StreamingQuery]:
    """Validate each line once: accepted lines go to the clean table, rejected ones with the first failing reason to
    the quarantine table.

    Two streams, one for each table.  Copies of a line get the same verdict, so each stream remembers only its own lines.
    """
    checked = lines.select("line_id", week_start("created_at").alias("week"), "category_name", "qty_ordered",
                           first_reason(line_checks()).alias("reason")).withColumn("accepted", F.col("reason").isNull())
    return [_append_stream(checked.where(verdict).dropDuplicates(["line_id"]), path, f"{checkpoint}/{name}", trigger_once)
            for verdict, path, name in (("accepted", clean_path, "clean"), ("not accepted", quarantine_path, "quarantine"))]


def _late(lateness_days: int) -> Column:
    return F.col("loaded_at") >= F.date_add(week_start("created_at"), 7 + lateness_days).cast("timestamp_ntz")


def bounded_lateness_stream(lines: DataFrame, table_root: str, checkpoint: str, lateness_days: int = LATENESS_DAYS,
                            trigger_once: bool = True) -> StreamingQuery:
    """Weekly units that accept a line only until ``lateness_days`` after its week ends, and the number of later ones.

    Once the export passes a week's deadline, that week's units are final.  Weeks with nothing but late lines have
    a row with 0 lines.
    """
    new = _new_lines(lines, "created_at", "loaded_at", "category_name", "qty_ordered").withColumn("late", _late(lateness_days))
    totals = new.groupBy("category_name", week_start("created_at").alias("week")).agg(
        F.count(F.when(~F.col("late"), 1)).alias("lines"), _units(~F.col("late")), F.count(F.when(F.col("late"), 1)).alias("dropped_late"))
    return _totals_stream(totals, table_root, checkpoint, trigger_once)


def late_lines_stream(lines: DataFrame, late_path: str, checkpoint: str, lateness_days: int = LATENESS_DAYS,
                      trigger_once: bool = True) -> StreamingQuery:
    """The side table of ``bounded_lateness_stream``: every line that came too late for its week, once."""
    late = _new_lines(lines.where(_late(lateness_days)), "created_at", "loaded_at", "category_name", "qty_ordered")
    return _append_stream(late, late_path, checkpoint, trigger_once)
