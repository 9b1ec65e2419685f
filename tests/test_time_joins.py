"""Joins by time, spending windows, shared customers, stored summaries and upload versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ordercast.jobs import sales, sales_sql
from ordercast.operators.as_of import as_of_join
from ordercast.operators.customers import bought_together, reach_over_spans, recent_spending, weekly_sketches
from ordercast.operators.series import model_frames
from tests.conftest import data_root
from tests.frames import duck

START = dt.datetime(2023, 1, 1)
HOUR = dt.timedelta(hours=1)


def test_as_of_join_equals_brute_force(spark):
    draw = random.Random(1)
    moments = [None, *(START + HOUR * draw.randrange(1500) for _ in range(60))]
    rows = [(i, draw.choice(["a", "a", "b", None, "only rows"]), draw.choice(moments)) for i in range(300)]
    events = [(draw.choice(["a", "a", "b", None, "only events"]), draw.choice(moments), n, str(n)) for n in range(80)]
    expected = set()
    for i, key, at in rows:
        fit = [(t, n, s) for k, t, n, s in events if None not in (k, t, at) and k == key and t <= at]
        expected.add((i, key, at, *(max(fit) if fit else (None, None, None))))
    left, right = spark.createDataFrame(rows, "id int, k string, at timestamp_ntz"), spark.createDataFrame(events, "k string, t timestamp_ntz, n int, s string")
    for days in (1, 7, 1000):
        assert set(map(tuple, as_of_join(left, right, ["k"], "at", "t", ["n", "s"], days).collect())) == expected
    assert as_of_join(left.where("false"), right, ["k"], "at", "t", ["n", "s"]).collect() == []
    assert {r.n for r in as_of_join(left, right.where("false"), ["k"], "at", "t", ["n", "s"]).collect()} == {None}


def test_pairs_equal_brute_force_up_to_the_hour(spark):
    draw = random.Random(2)
    bought = [(draw.randrange(12), draw.choice("abcd"), START + HOUR * 24 * draw.randrange(90)) for _ in range(150)]
    bought += [(100, "a", START), (100, "b", START + HOUR * 168), (101, "a", START), (101, "c", START + HOUR * 168 + dt.timedelta(microseconds=1))]
    linked = {(min(x[1], y[1]), max(x[1], y[1]), x[0]) for x in bought for y in bought if x[0] == y[0] and x[1] != y[1] and abs(x[2] - y[2]) <= HOUR * 168}
    buyers = {label: len({c for c, other, _ in bought if other == label}) for label in "abcd"}
    expected = {(a, b, len({c for x, y, c in linked if (x, y) == (a, b)}), buyers[a], buyers[b]) for a, b, _ in linked}
    got = bought_together(spark.createDataFrame(bought * 2, "who int, label string, at timestamp_ntz"), "who", "label", "at")
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    assert "CartesianProduct" not in got._jdf.queryExecution().toString() and "BroadcastNestedLoop" not in got._jdf.queryExecution().toString()


def test_spending_before_each_order(spark):
    draw = random.Random(3)
    orders = [(i, draw.randrange(3), START + HOUR * 12 * draw.randrange(300), float(draw.randrange(-5, 90))) for i in range(200)]
    month = HOUR * 24 * 28
    orders += [(900, 9, START, 5.0), (901, 9, START, 7.0), (902, 9, START + month, 1.0), (903, 9, START + month + dt.timedelta(microseconds=1), 2.0)]
    expected = {i: [a for _, other, t, a in orders if other == who and at - month <= t < at] for i, who, at, _ in orders}
    got = recent_spending(spark.createDataFrame(orders, "id int, who int, at timestamp_ntz, amount double"), "who", "at", "amount").collect()
    assert len(got) == len(orders)
    assert all(r.orders_28d == len(expected[r.id]) and r.spent_28d == pytest.approx(sum(expected[r.id])) for r in got)


def test_reach_is_within_five_percent(spark):
    base = f"{data_root()}/sf0.1"
    exact = duck(base).sql(sales_sql.CATEGORY_CUSTOMER_REACH_SQL).fetchall()
    got = {(r.category_name, r.week, r.span_weeks): r.customers for r in sales.category_customer_reach(spark, base).collect()}
    assert len(got) == len(exact)
    for name, week, span, n in exact:
        assert abs(got[name, week, span] - n) <= max(0.05 * n, 1 if n else 0)


def test_many_customers_in_overlapping_sketches(spark):
    week = F.date_add(F.lit("2023-01-02"), (F.col("id") % 3 * 7).cast("int")).cast("timestamp_ntz")
    lines = spark.range(300_000).select(F.lit("a").alias("k"), (F.col("id") % 100_000).alias("who"), week.alias("at"))
    got = {(str(r.week), r.span_weeks): r.customers for r in reach_over_spans(weekly_sketches(lines, "k", "who", "at"), "k", [1, 3]).collect()}
    assert all(abs(n - 100_000) < 5_000 for n in got.values()) and len(got) == 6


def test_reach_store_reads_only_new_lines(spark):
    folder, store = tempfile.mkdtemp(prefix="reach-"), tempfile.mkdtemp(prefix="store-")
    schema = "status string, qty_ordered long, category_name string, created_at timestamp_ntz, loaded_at timestamp_ntz, customer_id long"

    def run(lines, name):
        rows = [("complete", 1, "a", START + HOUR * 24 * day, START + HOUR * 24 * loaded, who) for day, loaded, who in lines]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}/order_lines.parquet")
        return {(str(r.week), r.span_weeks): r.customers for r in sales.category_customer_reach(spark, f"{folder}/{name}", [1, 2], store).collect()}

    assert run([(1, 2, 7), (1, 2, 8)], "first") == {("2023-01-02", 1): 2, ("2023-01-02", 2): 2}
    # The first line is gone from the export and lives on in its summary; the second run adds a late line and a new week.
    assert run([(1, 2, 8), (2, 9, 5), (8, 9, 7), (8, 9, 6)], "second") == {
        ("2023-01-02", 1): 3, ("2023-01-02", 2): 3, ("2023-01-09", 1): 2, ("2023-01-09", 2): 4}


def test_model_frames_choose_and_refuse(spark):
    lines = spark.createDataFrame([("a", "7-2022", 3), ("a", "2022-07-02", -1), ("b", "soon", 1), ("b", None, 1), (None, "soon", 1)],
                                  "category_name string, month_year string, qty_ordered long")
    monday = dt.date(2022, 6, 27)
    assert [tuple(r) for r in model_frames(lines).collect()] == [("a", monday, 2)]
    assert model_frames(lines, ["b"]).collect() == []
    with pytest.raises(ValueError, match="soon"):
        model_frames(lines, ["a"], strict=True)
    assert model_frames(lines.where("category_name = 'a'"), strict=True).count() == 1
    with pytest.raises(ValueError, match="month_year"):
        model_frames(lines.drop("month_year"))
