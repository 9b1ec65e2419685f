"""Model backtests: networks and the additive model on the six held-out weeks of each series.

Every model forecasts on the log scale of the prepared series; Spark then aligns forecasts
with held-out weeks (by step for the networks and the comparison run, by date for the
additive scripts' backtest), returns to units with ``exp(x) - 1`` and scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordercast.functions.metrics import mae, mape_unmasked, metric_aggs, rmse
from ordercast.functions.numeric import inverse_log, round_half_even
from ordercast.models import networks
from ordercast.models.additive import FLEXIBLE_PRIOR, STIFF_PRIOR, forecast_additive
from ordercast.operators import ranking, scaling, windows
from ordercast.operators.results import stack_results
from ordercast.plans.count_path import HORIZON, prepare_weekly
from ordercast.session import checkpointed

# The models of a comparison run, in report order.
SPECS = (networks.CNN, "Prophet", networks.LSTM)
# Which scaler each network family is trained with.
SCALERS = {"cnn": "robust", "lstm": "minmax"}


def scaled_series(series: DataFrame, keys, scaler: str) -> DataFrame:
    """Adds ``y_scaled`` and the parameters ``center`` and ``scale`` that undo it."""
    if scaler == "robust":
        return scaling.robust_per_series(series, keys, "y_clip")
    out = scaling.minmax_per_series(series, keys, "y_clip")
    return out.withColumnRenamed("lo", "center").withColumnRenamed("range", "scale")


def test_steps(series: DataFrame, *keys: str) -> DataFrame:
    """Held-out rows numbered 1..h in week order, so forecasts can be paired by position.

    ``line_count`` is what was really ordered: outliers are clipped for training, not for scoring.
    """
    w = Window.partitionBy(*keys).orderBy("week")
    return (
        series.where(F.col("split") == "test")
        .withColumn("step", F.row_number().over(w).cast("int"))
        .select(*keys, "step", "week", F.col("line_count").cast("double").alias("actual"))
    )


def network_parts(series: DataFrame, spec: networks.NetSpec, key: str = "category"):
    """Scaled series, training windows, seed windows and fitted weights of one family."""
    scaled = scaled_series(series, [key], SCALERS[spec.kind])
    train = scaled.where(F.col("split") == "train")
    wins = windows.lag_windows(train, [key], "y_scaled", spec.length)
    seeds = windows.seed_window(scaled, [key], "y_scaled", spec.length)
    weights = networks.fit_networks(wins, [key], spec)
    return scaled, wins, seeds, weights


def network_forecast(series: DataFrame, spec: networks.NetSpec, key: str = "category",
                     horizon: int = HORIZON) -> DataFrame:
    """Recursive network forecast per series on the log scale: (key, model, step, yhat_log)."""
    scaled, _, seeds, weights = network_parts(series, spec, key)
    fc = networks.recursive_forecast(weights, seeds, [key], spec, horizon)
    params = scaled.groupBy(key).agg(F.first("center").alias("center"), F.first("scale").alias("scale"))
    return fc.join(params, key).select(
        key, "model", "step",
        scaling.inverse_scale(F.col("yhat_scaled")[0], "center", "scale").alias("yhat_log"),
    )


def with_fit_status(forecasts: DataFrame, series: DataFrame, spec: networks.NetSpec, *keys: str) -> DataFrame:
    """Forecast rows marked ``ok``, plus one row per series (``keys``, by default ``category``) the network could not
    forecast: ``too_short`` when its training rows give no lag window, otherwise ``diverged``."""
    keys = keys or ("category",)
    train_rows = series.groupBy(*keys).agg(F.count(F.when(F.col("split") == "train", 1)).alias("_train"))
    missing = train_rows.join(forecasts.select(*keys).distinct(), list(keys), "left_anti")
    status = F.when(F.col("_train") <= spec.length, F.lit("too_short")).otherwise(F.lit("diverged"))
    empty = [F.lit(None).cast(forecasts.schema[c].dataType).alias(c) for c in forecasts.columns if c not in (*keys, "model")]
    filler = missing.select(*keys, F.lit(spec.name).alias("model"), *empty, status.alias("status"))
    return forecasts.withColumn("status", F.lit("ok")).unionByName(filler)


def additive_log_forecast(series: DataFrame, key: str = "category", prior: float = FLEXIBLE_PRIOR) -> DataFrame:
    fc = forecast_additive(series, [key], "y_clip", changepoint_prior=prior, at="test")
    return fc.where(F.col("status") == "ok").select(key, "model", "step", F.col("yhat").alias("yhat_log"))


def log_forecast(series: DataFrame, spec: networks.NetSpec | str, key: str = "category") -> DataFrame:
    """Held-out forecasts of one model, ``"Prophet"`` or a network, on the log scale."""
    return additive_log_forecast(series, key) if spec == "Prophet" else network_forecast(series, spec, key)


def in_units(forecasts: DataFrame, series: DataFrame, key: str = "category") -> DataFrame:
    """Forecasts paired with held-out weeks by step, both in units."""
    return forecasts.join(test_steps(series, key), [key, "step"]).select(
        key, "model", "step", "week", inverse_log("yhat_log").alias("yhat"), "actual")


def compare_models(series: DataFrame, key: str = "category",
                   specs=SPECS) -> DataFrame:
    """Leaderboard of the comparison run: per (series, model) errors in units, MAE rounded
    to two places, the best model per series and the single best row overall.

    Every series has a row for every model.  ``status`` is ``ok``, or says why there are no
    errors: ``too_short`` for the model's training window, or ``diverged``."""
    forecasts = stack_results(*[log_forecast(series, spec, key) for spec in specs])
    # Fitted forecasts are few rows and costly to recompute; the leaderboard reads them three times.
    scored = checkpointed(in_units(forecasts, series, key))
    metrics = ranking.with_mae_2(
        scored.groupBy(key, "model").agg(F.count(F.lit(1)).alias("points"), *metric_aggs("actual", "yhat", empty=0))
    )
    best_cat = ranking.best_model_per_group(metrics, [key]).select(key, F.col("model").alias("_best"))
    overall = ranking.best_row_per_group(metrics.withColumn("_all", F.lit(1)), ["_all"]).select(
        F.col("model").alias("_om"), F.col(key).alias("_oc"))
    length = F.create_map(*[F.lit(x) for s in specs for x in ((s, 1) if s == "Prophet" else (s.name, s.length))])
    train = series.groupBy(key).agg(F.count(F.when(F.col("split") == "train", 1)).alias("_train"))
    grid = train.select(key, "_train", F.explode(F.map_keys(length)).alias("model"))
    missing = F.when(F.col("_train") <= length[F.col("model")], "too_short").otherwise("diverged")
    # ``best_cat`` has one row per series, so its size follows the run: the join is left to
    # adaptive execution, which broadcasts it only when the measured side is small.
    # ``overall`` is a single row.
    board = (
        grid.join(metrics, [key, "model"], "left").join(best_cat, key, "left")
        .join(F.broadcast(overall), F.lit(True), "left")
        .select(
            key, "model", ranking.model_order().alias("model_order"), "points", "mae", "rmse", "mape", "smape", "mae_2",
            F.coalesce(F.col("model") == F.col("_best"), F.lit(False)).alias("best_in_category"),
            F.coalesce((F.col("model") == F.col("_om")) & (F.col(key) == F.col("_oc")), F.lit(False)).alias("best_overall"),
            round_half_even("smape", 2).alias("smape_2"),
            F.when(F.col("points").isNotNull(), "ok").otherwise(missing).alias("status"),
        )
    )
    return board


def panel_series(weekly: DataFrame, panel: str, key: str, value: str = "lines") -> DataFrame:
    """Weekly counts of many panels prepared as the networks read them: a row for every series and
    observed week, logged, clipped to each series' fences, the last weeks held out."""
    named = weekly.select(F.col(panel).alias("panel"), F.col(key).alias("category"), "week", F.col(value).alias("line_count"))
    return prepare_weekly(checkpointed(named), ["panel", "category"])


def panel_forecast(series: DataFrame, spec: networks.NetSpec, key: str = "category", panel: str = "panel",
                   horizon: int = HORIZON) -> DataFrame:
    """One network per panel over all its series jointly; per (panel, series, step) forecasts
    and actuals in units.

    ``status`` is the panel's.  A panel without a usable forecast has one row per series: ``too_short`` for a
    lag window, or ``diverged`` in training or when rolled forward."""
    scaled = scaled_series(series, [panel, key], SCALERS[spec.kind])
    train = scaled.where(F.col("split") == "train")
    wins = windows.panel_lag_windows(train, [panel], key, "y_scaled", spec.length)
    seeds = windows.panel_seed_window(scaled, [panel], key, "y_scaled", spec.length)
    weights = networks.fit_networks(wins.drop("categories"), [panel], spec)
    fc = networks.recursive_forecast(weights, seeds.select(panel, "seed"), [panel], spec, horizon)
    per_series = (
        fc.join(seeds.select(panel, "categories"), panel)
        .select(panel, "model", "step", F.posexplode("yhat_scaled").alias("_i", "yhat_scaled"), "categories")
        .select(panel, "model", "step", F.col("categories")[F.col("_i")].alias(key), "yhat_scaled")
    )
    params = scaled.groupBy(panel, key).agg(F.first("center").alias("center"), F.first("scale").alias("scale"))
    steps = test_steps(series, panel, key)
    forecasts = (
        per_series.join(params, [panel, key])
        .join(steps, [panel, key, "step"])
        .select(panel, key, "model", "step", "week",
                inverse_log(scaling.inverse_scale("yhat_scaled", "center", "scale")).alias("yhat"), "actual")
    )
    lost = F.max(F.isnan("yhat") | (F.abs("yhat") == float("inf"))).over(Window.partitionBy(panel))
    # Fitted forecasts are few rows and costly: kept, because the panels without one are found by comparison.
    usable = checkpointed(forecasts.withColumn("_lost", lost).where(~F.col("_lost")).drop("_lost"))
    return with_fit_status(usable, series, spec, panel, key)


def panel_backtest(series: DataFrame, spec: networks.NetSpec, overall: str, key: str = "category",
                   panel: str = "panel") -> DataFrame:
    """Per-series errors of the panel network plus one row with a null ``key`` for the whole panel.

    The panel's errors are the plain mean of those of its series, skipping undefined ones (``overall`` is ``"macro"``), or
    those over all points of all series at once (``"pooled"``).  ``status`` is the panel's; without ``ok`` all errors are null."""
    fc = checkpointed(panel_forecast(series, spec, key, panel))
    errors = ["mae", "rmse", "mape", "smape"]
    per_series = fc.groupBy(panel, key, "status").agg(*metric_aggs("actual", "yhat"))
    if overall == "macro":
        total = per_series.groupBy(panel, "status").agg(*[F.avg(c).alias(c) for c in errors])
    else:
        total = fc.groupBy(panel, "status").agg(*metric_aggs("actual", "yhat"))
    whole = total.select(panel, F.lit(None).cast("string").alias(key), "status", *errors)
    return per_series.select(panel, key, "status", *errors).unionByName(whole)


def stiff_additive_forecast(series: DataFrame, key: str = "category") -> DataFrame:
    """Near-rigid additive model with forced weekly terms on the smoothed value, predicted
    at each held-out week; the actual is the smoothed value of that week.  A series that is too short to fit
    has one row that says so in ``status``."""
    fc = forecast_additive(series, [key], "y_smooth", changepoint_prior=STIFF_PRIOR, weekly=True, at="test")
    actual = series.where(F.col("split") == "test").select(key, "week", F.col("y_smooth").alias("y"))
    return fc.join(actual, [key, "week"], "left").select(key, "model", "week", "yhat", "y", "status")


def backtest_top_series(series: DataFrame, key: str = "category") -> DataFrame:
    """Per prepared quantity series: errors of the stiff additive forecast on the transformed
    scale (MAPE keeps zero actuals), its peak week and whether the series has the lowest MAPE.
    A series that could not be fitted has its ``status`` and no errors."""
    aligned = checkpointed(stiff_additive_forecast(series, key))
    scores = aligned.groupBy(key, "status").agg(
        F.count("yhat").alias("points"), mae("y", "yhat").alias("mae"), rmse("y", "yhat").alias("rmse"),
        mape_unmasked("y", "yhat").alias("mape"))
    peak = ranking.peak_week(aligned.where("yhat is not null"), [key], "yhat", carry=()).select(
        key, F.col("week").alias("peak_week"), F.col("yhat").alias("peak_yhat"))
    best = ranking.lowest_mape_category(scores.where("points > 0").withColumn("_all", F.lit(1)).withColumnRenamed(key, "category"), ["_all"])
    # ``best`` is a single row.
    return (
        scores.join(peak, key, "left")
        .join(F.broadcast(best.select(F.col("category").alias("_best"))), F.lit(True), "left")
        .select(key, "points", "mae", "rmse", "mape", "peak_week", "peak_yhat",
                F.coalesce(F.col(key) == F.col("_best"), F.lit(False)).alias("best_series"), F.lit("transformed").alias("scale"), "status")
    )
