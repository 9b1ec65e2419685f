"""Small hand-built inputs for the semantics that are easy to get wrong: week starts, null
keys, ties, the bulk cap, quantiles, scalers, smoothing, splits, windows and metrics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordercast.functions import dates
from ordercast.operators import quantiles, ranking, scaling, series, windows
from ordercast.plans import scrub

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()), T.StructField("category_name", T.StringType()),
    T.StructField("qty_ordered", T.DoubleType()),
])


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (1, ts("2023-01-01 00:00:00"), "complete", "A", 5.0),    # a Sunday: week starts the Monday before
        (2, ts("2023-01-02 00:00:00"), "received", "A", 3.0),
        (3, ts("2023-01-08 23:59:59"), "complete", "A", 99.0),   # just under the bulk cap
        (4, ts("2023-01-03 00:00:00"), "complete", "B", 8.0),
        (5, ts("2023-01-17 00:00:00"), "complete", "B", 2.0),    # leaves the week of 01-09 empty
        (6, ts("2023-01-04 00:00:00"), "complete", "C", 4.0),    # wins the tie for third
        (7, ts("2023-01-04 00:00:00"), "complete", "D", 4.0),    # loses the tie
        (8, ts("2023-01-05 00:00:00"), "complete", "D", 100.0),  # at the cap
        (9, ts("2023-01-05 00:00:00"), "canceled", "D", 50.0),
        (10, ts("2023-01-05 00:00:00"), "Complete", "D", 50.0),  # other case
        (11, ts("2023-01-06 00:00:00"), "complete", None, 60.0),  # a null key must not rank
        (12, ts("2023-01-06 00:00:00"), "complete", "C", None),
        (1, ts("2023-01-01 00:00:00"), "complete", "A", 5.0),    # a re-exported copy
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_scrub_keeps_top_three_with_ties_by_name(lines):
    kept = sorted(r.line_id for r in scrub.scrub_orders(lines).collect())
    assert kept == [1, 2, 3, 4, 5, 6]
    totals = {r.category_name: r.units for r in scrub.category_totals(lines).collect()}
    assert totals == {"A": 107, "B": 10, "C": 4, "D": 4}
    top = [(r.rank, r.category_name) for r in scrub.top_categories(lines).orderBy("rank").collect()]
    assert top == [(1, "A"), (2, "B"), (3, "C")]


def test_weekly_count_and_sum_start_on_monday(lines):
    clean = scrub.scrub_orders(lines)
    counts = {(r.category_name, str(r.week)): r.lines for r in series.weekly_line_count(clean).collect()}
    sums = {(r.category_name, str(r.week)): r.units for r in series.weekly_quantity(clean).collect()}
    assert counts == {("A", "2022-12-26"): 1, ("A", "2023-01-02"): 2, ("B", "2023-01-02"): 1,
                      ("B", "2023-01-16"): 1, ("C", "2023-01-02"): 1}
    assert sums[("A", "2023-01-02")] == 102
    weekly = series.weekly_line_count(clean)
    assert series.densify(weekly, ["category_name"], "lines", "observed").count() == 9
    assert series.densify(weekly, ["category_name"], "lines", "calendar").count() == 12


def test_dates(spark):
    df = spark.createDataFrame([("2023-01-15",), ("7-2016",), ("bad",), (None,), ("13-2022",), (" 7-2016",)], "raw string")
    got = [r.d for r in df.select(dates.parse_month_year("raw").alias("d")).collect()]
    assert got == [dt.date(2023, 1, 15), dt.date(2016, 7, 1), None, None, None, None]
    with pytest.raises(Exception):
        df.select(dates.parse_date_strict("raw")).collect()
    one = spark.createDataFrame([(dt.date(2023, 1, 2), 1)], "w date, s int")
    assert one.select(dates.future_week("w", "s")).first()[0] == dt.date(2023, 1, 9)
    assert one.select(dates.future_week("w", "s", "SUN")).first()[0] == dt.date(2023, 1, 8)


@pytest.fixture(scope="module")
def six(spark):
    rows = [("A", dt.date(2023, 1, 2) + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 100])]
    return spark.createDataFrame(rows, "category string, week date, y double")


def test_quartiles_fences_and_trim(six):
    f = quantiles.iqr_fences(six, ["category"], "y").first()
    assert (f.q1, f.q3, f.lower, f.upper, f.clipped) == (2.25, 4.75, -1.5, 8.5, 1)
    clipped = sorted(r.c for r in quantiles.clip_outliers(six, ["category"], "y", "c").collect())
    assert clipped[-1] == 8.5
    trimmed = quantiles.trim_upper_quantile(six, "y", 0.85)
    assert trimmed.count() == 5 and trimmed.first().cut == pytest.approx(28.75)
    s = quantiles.quantity_summary(six, "y").first()
    assert (s.p25, s.p50, s.p75) == (2.25, 3.5, 4.75)
    assert s.mean == pytest.approx(19.1667, abs=1e-4) and s.std == pytest.approx(39.6253, abs=1e-4)


def test_scalers(six):
    all_train = six.withColumn("split", F.lit("train"))
    robust = [r.y_scaled for r in scaling.robust_per_series(all_train, ["category"], "y").orderBy("week").collect()]
    assert robust == pytest.approx([-1, -0.6, -0.2, 0.2, 0.6, 38.6])
    split = windows.holdout_split(six, ["category"], 1)
    mm = [r.y_scaled for r in scaling.minmax_per_series(split, ["category"], "y").orderBy("week").collect()]
    assert mm == pytest.approx([0, 0.25, 0.5, 0.75, 1, 24.75])


def test_constant_series(spark):
    df = spark.createDataFrame([("A", dt.date(2023, 1, 2) + dt.timedelta(days=7 * i), 7.0) for i in range(3)],
                               "category string, week date, y double").withColumn("split", F.lit("train"))
    assert {r.y_scaled for r in scaling.robust_per_series(df, ["category"], "y").collect()} == {0.0}
    assert {r.y_scaled for r in scaling.minmax_per_series(df, ["category"], "y").collect()} == {0.0}
    assert {r.y_scaled for r in scaling.minmax_global(df, "y").collect()} == {0.0}
    assert quantiles.trim_upper_quantile(df, "y").count() == 0


def test_smoothing(spark):
    rows = [(w, c, float(v)) for w, c, v in [(1, "A", 1), (1, "B", 10), (2, "A", 2), (2, "B", 20), (3, "A", 3), (3, "B", 30)]]
    df = spark.createDataFrame([(c, dt.date(2023, 1, 2) + dt.timedelta(days=7 * (w - 1)), v) for w, c, v in rows],
                               "category string, week date, y double")
    inter = {(r.category, r.week): r.s for r in windows.smooth_interleaved(df, ["week", "category"], "y", 3, "s").collect()}
    per = {(r.category, r.week): r.s for r in windows.smooth_per_series(df, ["category"], "y", 3, "s").collect()}
    order = sorted(inter)
    assert [round(inter[k], 4) for k in sorted(order, key=lambda k: (k[1], k[0]))] == [1, 5.5, 4.3333, 10.6667, 8.3333, 17.6667]
    assert [per[k] for k in sorted(per, key=lambda k: (k[1], k[0]))] == [1, 10, 1.5, 15, 2, 20]


def test_split_windows_and_seed(spark):
    df = spark.createDataFrame([("A", dt.date(2023, 1, 2) + dt.timedelta(days=7 * i), float(i + 1)) for i in range(30)],
                               "category string, week date, y double")
    split = windows.holdout_split(df, ["category"], 6)
    assert sorted(r.y for r in split.where("split = 'test'").collect()) == [25, 26, 27, 28, 29, 30]
    train = split.where("split = 'train'")
    w12 = windows.lag_windows(train, ["category"], "y", 12).orderBy("week").collect()
    assert len(w12) == 12 and w12[0].inputs == [float(v) for v in range(1, 13)] and w12[0].target == 13
    assert windows.lag_windows(train, ["category"], "y", 18).count() == 6
    assert windows.lag_windows(split.where("split = 'test'"), ["category"], "y", 12).count() == 0
    seed = windows.seed_window(split, ["category"], "y", 12).first()
    assert seed.seed == [float(v) for v in range(13, 25)]


def test_winner_is_chosen_after_rounding(spark):
    df = spark.createDataFrame([("x", "CNN", 1.004), ("x", "Additive", 1.001), ("x", "LSTM", 2.0)],
                               "category string, model string, mae double")
    best = ranking.best_model_per_group(ranking.with_mae_2(df), ["category"]).first()
    assert best.model == "CNN"
    assert ranking.with_mae_2(spark.createDataFrame([(1.015,)], "mae double")).first().mae_2 == 1.01


def test_scrub_projection_keeps_the_same_lines(lines):
    full = sorted((r.line_id, r.category_name) for r in scrub.scrub_orders(lines).collect())
    narrow = scrub.scrub_orders(lines, columns=["category_name"])
    assert narrow.columns == ["category_name"]
    assert sorted(r.category_name for r in narrow.collect()) == sorted(c for _, c in full)
    with_id = sorted((r.line_id, r.category_name) for r in scrub.scrub_orders(lines, columns=["line_id", "category_name"]).collect())
    assert with_id == full
