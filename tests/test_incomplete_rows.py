"""Rows without required values, and dates in several text forms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordercast.functions.dates import parse_date_lenient
from ordercast.operators.clean import drop_incomplete


def test_rows_without_a_required_value_go_and_a_missing_column_fails(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, None, "x"), (3, "", "y")], "id long, name string, note string")
    assert [r.id for r in drop_incomplete(rows, ["id", "name"]).collect()] == [1, 3]
    with pytest.raises(ValueError, match="price"):
        drop_incomplete(rows, ["price"])


def test_first_date_form_that_fits_wins(spark):
    texts = ["2023-01-02 03:04:05", "2023-01-02", "2023-02-30", "soon", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.d for r in rows.select("i", parse_date_lenient(F.col("t")).alias("d")).orderBy("i").collect()]
    assert got == [dt.datetime(2023, 1, 2, 3, 4, 5), dt.datetime(2023, 1, 2), None, None, None]
