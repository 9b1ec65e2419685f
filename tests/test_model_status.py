"""Every series and panel has a row, whether or not a model could be fitted; errors equal a brute-force check.
All series are made up."""

from __future__ import annotations

import dataclasses
import datetime as dt
import math

import numpy as np
import pytest

from ordercast.models import networks
from ordercast.plans import model_backtests

START = dt.date(2021, 1, 4)


def panel_rows(panel: str, weeks: int) -> list[tuple]:
    rows = []
    for k, category in enumerate(("Books", "Toys")):
        for i in range(weeks):
            count = round(20 + 5 * k + 4 * math.sin(i / 3 + k))
            rows.append((panel, category, START + dt.timedelta(weeks=i), count, math.log1p(count), "test" if i >= weeks - 6 else "train"))
    return rows


@pytest.fixture(scope="module")
def panels(spark):
    # Values whose forecasts are too large to turn back into units.
    wild = [(*r[:4], 1e300 * (1 + i % 2), r[5]) for i, r in enumerate(panel_rows("wild", 40))]
    rows = panel_rows("fine", 40) + panel_rows("short", 12) + wild
    return spark.createDataFrame(rows, "panel string, category string, week date, line_count long, y_clip double, split string")


@pytest.mark.parametrize("spec, overall", [(networks.PANEL_CNN, "macro"), (networks.PANEL_LSTM, "pooled")])
def test_panels_without_a_forecast_keep_their_rows(panels, spec, overall):
    spec = dataclasses.replace(spec, epochs=3)
    forecasts = model_backtests.panel_forecast(panels, spec).collect()
    status = {(r.panel, r.category): r.status for r in forecasts}
    assert {k: v for k, v in status.items() if k[0] != "wild"} == {
        ("fine", "Books"): "ok", ("fine", "Toys"): "ok", ("short", "Books"): "too_short", ("short", "Toys"): "too_short"}
    assert status["wild", "Books"] == status["wild", "Toys"] == "diverged"

    board = {(r.panel, r.category): r for r in model_backtests.panel_backtest(panels, spec, overall).collect()}
    assert set(board) == {(p, c) for p in ("fine", "short", "wild") for c in ("Books", "Toys", None)}
    assert all((r.mae is None) == (r.status != "ok") for r in board.values())
    fine = [r for r in forecasts if r.panel == "fine"]
    for category in ("Books", "Toys"):
        assert len([r for r in fine if r.category == category]) == 6
        errors = [abs(r.yhat - r.actual) for r in fine if r.category == category]
        assert board["fine", category].mae == pytest.approx(np.mean(errors))
    # Both series have equally many points, so the mean of their errors is the error over all points.
    assert board["fine", None].mae == pytest.approx(np.mean([abs(r.yhat - r.actual) for r in fine]))


def test_stiff_backtest_reports_errors_peak_best_and_short_series(spark):
    def value(name: str, i: int) -> float:
        return 1 + 0.02 * i + (0.3 * (i % 2) if name == "rough" else 0)

    rows = [(name, START + dt.timedelta(weeks=i), value(name, i), "test" if i >= n - 6 else "train")
            for name, n in (("smooth", 60), ("rough", 60), ("short", 7)) for i in range(n)]
    series = spark.createDataFrame(rows, "category string, week date, y_smooth double, split string")
    points = model_backtests.stiff_additive_forecast(series).collect()
    got = {r.category: r for r in model_backtests.backtest_top_series(series).collect()}
    assert {c: r.status for c, r in got.items()} == {"smooth": "ok", "rough": "ok", "short": "too_short"}
    assert (got["short"].points, got["short"].mae, got["short"].peak_week, got["short"].best_series) == (0, None, None, False)
    assert got["smooth"].best_series and not got["rough"].best_series and got["smooth"].mape < 2
    for name in ("smooth", "rough"):
        own = [r for r in points if r.category == name]
        assert got[name].points == len(own) == 6 and got[name].mae == pytest.approx(np.mean([abs(r.y - r.yhat) for r in own]))
        assert got[name].peak_week == max(own, key=lambda r: r.yhat).week
