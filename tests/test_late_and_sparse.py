"""Late stream files, damaged workbooks, sparse products, panels that share names, and text that must stay exact.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from ordercast.functions.dates import parse_month_year
from ordercast.plans.backtests import keyed_trend_backtest
from ordercast.plans.model_backtests import test_steps as held_out_steps
from ordercast.plans.scrub import write_clean_lines
from ordercast.streaming.lines import (BOUNDED_UNITS, WEEKLY_COUNTS, bounded_lateness_stream, clean_lines_stream, late_lines_stream,
                                       latest_totals, weekly_counts_stream)

LINE = "line_id long, created_at timestamp_ntz, loaded_at timestamp_ntz, category_name string, qty_ordered long"


def line(i: int, day: int, arrived: int):
    start = dt.datetime(2023, 1, 2)
    return i, start + dt.timedelta(days=day), start + dt.timedelta(days=arrived), "Toys", 1


def test_files_that_arrive_weeks_late_are_counted_once(spark):
    root = tempfile.mkdtemp(prefix="late-")
    batches = [[line(1, 0, 1), line(2, 1, 1)], [line(3, 40, 41), line(1, 0, 1)], [line(4, 0, 2), line(5, 0, 60), line(4, 0, 2)]]
    for rows in batches:
        spark.createDataFrame(rows, LINE).coalesce(1).write.mode("append").parquet(f"{root}/in")
        source = spark.readStream.schema(LINE).parquet(f"{root}/in")
        bounded_lateness_stream(source, f"{root}/weekly", f"{root}/checkpoint").awaitTermination()
        late_lines_stream(source, f"{root}/late", f"{root}/late-checkpoint").awaitTermination()
    got = {str(r.week): (r.lines, r.dropped_late) for r in latest_totals(spark, f"{root}/weekly", BOUNDED_UNITS).collect()}
    assert got == {"2023-01-02": (3, 1), "2023-02-06": (1, 0)}
    assert [r.line_id for r in spark.read.parquet(f"{root}/late").collect()] == [5]


def test_batch_that_runs_again_after_a_crash_counts_once(spark):
    """The last batch's commit is taken from the checkpoint, as if the job had died right before it."""
    root = tempfile.mkdtemp(prefix="again-")
    Path(f"{root}/in").mkdir()
    source = spark.readStream.schema(LINE + ", status string").parquet(f"{root}/in")

    def run() -> None:
        for query in (weekly_counts_stream(source, f"{root}/weekly", f"{root}/state/weekly"), *clean_lines_stream(
                source, f"{root}/clean", f"{root}/rejected", f"{root}/state")):
            query.awaitTermination()

    assert latest_totals(spark, f"{root}/weekly", WEEKLY_COUNTS).collect() == []
    for rows in ([line(1, 0, 1), line(2, 0, 1)], [line(1, 0, 1), line(3, 0, 9)]):
        spark.createDataFrame(rows, LINE).withColumn("status", F.lit("complete")).coalesce(1).write.mode("append").parquet(f"{root}/in")
        run()
    for commits in Path(f"{root}/state").glob("*/commits"):
        last = max(int(f.name) for f in commits.iterdir() if f.name.isdigit())
        (commits / str(last)).unlink()
        (commits / f".{last}.crc").unlink(missing_ok=True)
    run()
    assert [(r.line_count, r.units) for r in latest_totals(spark, f"{root}/weekly", WEEKLY_COUNTS).collect()] == [(3, 3)]
    assert sorted(r.line_id for r in spark.read.parquet(f"{root}/clean").collect()) == [1, 2, 3]


def test_sparse_product_is_scored_on_what_it_sold(spark):
    start = dt.date(2023, 1, 2)
    weeks = [("often", start + dt.timedelta(weeks=w), 5) for w in range(40)] + [("rare", start + dt.timedelta(weeks=w), 4) for w in (3, 36, 38)]
    got = {r.sku: r for r in keyed_trend_backtest(spark.createDataFrame(weeks, "sku string, week date, lines long"), ["sku"]).collect()}
    assert got["rare"].mae > 1 and got["rare"].train_rows == 31 and got["often"].mae < 1e-9


def test_panels_with_equal_names_keep_their_own_actuals(spark):
    week = dt.date(2023, 1, 2)
    rows = [("a", "Toys", week, 1, "test"), ("b", "Toys", week, 9, "test")]
    steps = held_out_steps(spark.createDataFrame(rows, "panel string, category string, week date, line_count long, split string"), "panel", "category")
    assert {(r.panel, r.step, r.actual) for r in steps.collect()} == {("a", 1, 1.0), ("b", 1, 9.0)}
