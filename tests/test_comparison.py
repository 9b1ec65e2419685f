"""The comparison leaderboard on two series built here (made-up weekly counts for the test):
one row per (series, model), six scored points each, and winners that equal a brute-force
choice over the returned metrics."""

from __future__ import annotations

import dataclasses
import datetime as dt
import math

import numpy as np

from ordercast.models import networks
from ordercast.plans import model_backtests

ORDER = {"CNN": 1, "Prophet": 2, "LSTM": 3}


def _series(spark):
    rows = []
    start = dt.date(2022, 1, 3)
    for cat, base, amp in (("Books", 30.0, 8.0), ("Toys", 12.0, 3.0)):
        n = 44
        for i in range(n):
            count = base + amp * math.sin(2 * math.pi * i / 13) + 0.2 * i
            y = math.log1p(count)
            rows.append((cat, start + dt.timedelta(weeks=i), int(count), y, y, "test" if i >= n - 6 else "train"))
    return spark.createDataFrame(rows, "category string, week date, line_count long, y_log double, y_clip double, split string")


def _round2(x):
    return float(np.rint(x * 100) / 100)


def test_leaderboard_winners_match_brute_force(spark):
    specs = (dataclasses.replace(networks.CNN, epochs=5), "Prophet", dataclasses.replace(networks.LSTM, epochs=5))
    board = model_backtests.compare_models(_series(spark), "category", specs).collect()
    assert sorted((r.category, r.model) for r in board) == sorted(
        (c, m) for c in ("Books", "Toys") for m in ("CNN", "LSTM", "Prophet"))
    assert all(r.points == 6 for r in board)
    assert all(r.mae_2 == _round2(r.mae) and r.model_order == ORDER[r.model] for r in board)
    for cat in ("Books", "Toys"):
        rows = [r for r in board if r.category == cat]
        best = min(rows, key=lambda r: (r.mae_2, ORDER[r.model]))
        assert [r.model for r in rows if r.best_in_category] == [best.model]
    overall = min(board, key=lambda r: (r.mae_2, r.category, ORDER[r.model]))
    assert [(r.category, r.model) for r in board if r.best_overall] == [(overall.category, overall.model)]


def test_series_too_short_for_a_window_get_a_status_row(spark):
    rows = []
    start = dt.date(2022, 1, 3)
    for cat, n in (("Long", 40), ("Short", 10)):
        for i in range(n):
            y = math.log1p(10 + 3 * math.sin(i / 2))
            rows.append((cat, start + dt.timedelta(weeks=i), 10, y, y, "test" if i >= n - 6 else "train"))
    series = spark.createDataFrame(rows, "category string, week date, line_count long, y_log double, y_clip double, split string")
    spec = dataclasses.replace(networks.CNN, epochs=2)
    fc = model_backtests.in_units(model_backtests.network_forecast(series, spec), series)
    out = model_backtests.with_fit_status(fc, series, spec).collect()
    assert sorted((r.category, r.status) for r in out if r.status != "ok") == [("Short", "too_short")]
    short = [r for r in out if r.category == "Short"][0]
    assert short.step is None and short.yhat is None and short.model == "CNN"
    assert sorted(r.step for r in out if r.category == "Long") == [1, 2, 3, 4, 5, 6]
