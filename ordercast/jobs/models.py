"""Forecasting jobs: trend-with-changepoint, convolutional and recurrent models, fitted per
series or per panel in parallel, and their backtests on the six held-out weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.functions.numeric import inverse_log
from ordercast.jobs.cleaning import COUNT_PATH_COLUMNS, QUANTITY_PATH_COLUMNS, scrubbed_lines
from ordercast.models import networks
from ordercast.models.additive import forecast_additive
from ordercast.operators.results import stack_results
from ordercast.operators.series import catalog_weekly_demand
from ordercast.plans import model_backtests
from ordercast.plans.count_path import prepare_count_series
from ordercast.plans.quantity_path import prepare_quantity_series
from ordercast.session import checkpointed
from ordercast.sources import tables


def _count_series(spark: SparkSession, base_dir: str, categories: int | None = None) -> DataFrame:
    # Every category takes part unless the caller asks for the best-selling ones only.
    # One row per (series, week), read by every model branch: materialised once so the
    # branches fit models instead of re-deriving the series from the order lines.
    return checkpointed(prepare_count_series(scrubbed_lines(spark, base_dir, COUNT_PATH_COLUMNS, categories)))


def _quantity_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return checkpointed(prepare_quantity_series(scrubbed_lines(spark, base_dir, QUANTITY_PATH_COLUMNS)))


def additive_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend with changepoints (and yearly terms once two years are seen) per clean category,
    six weeks past the end of training."""
    fc = forecast_additive(_count_series(spark, base_dir), ["category"], "y_clip", at="future")
    return fc.select("category", "model", "step", "week", F.col("yhat").alias("yhat_log"),
                     inverse_log("yhat").alias("yhat"), "status")


def additive_forecast_stiff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-rigid trend with forced weekly terms on each top quantity series, at its held-out weeks."""
    return model_backtests.stiff_additive_forecast(_quantity_series(spark, base_dir))


def backtest_top_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_backtests.backtest_top_series(_quantity_series(spark, base_dir))


def _network_forecast(spark: SparkSession, base_dir: str, spec: networks.NetSpec) -> DataFrame:
    """Six weeks per series in units with the held-out actuals; a series the network could not
    fit gets one status row instead of disappearing."""
    series = _count_series(spark, base_dir)
    # The fitted forecasts are read twice (rows and the series they cover): kept, not refitted.
    fc = checkpointed(model_backtests.in_units(model_backtests.network_forecast(series, spec), series))
    return model_backtests.with_fit_status(fc, series, spec)


def cnn_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _network_forecast(spark, base_dir, networks.CNN)


def lstm_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return _network_forecast(spark, base_dir, networks.LSTM)


def _brand_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared weekly line counts of every catalog category of every brand; a brand is a panel."""
    lines = tables.order_lines(spark, base_dir, ["line_id", "sku", "created_at", "qty_ordered", "status"])
    catalog = tables.product_catalog(spark, base_dir, ["sku", "brand", "category_name"])
    weekly = catalog_weekly_demand(lines, catalog, ["brand", "category_name"])
    return checkpointed(model_backtests.panel_series(weekly, "brand", "category_name"))


def cnn_panel_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_backtests.panel_forecast(_brand_panels(spark, base_dir), networks.PANEL_CNN)


def lstm_panel_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_backtests.panel_forecast(_brand_panels(spark, base_dir), networks.PANEL_LSTM)


def _brand_backtest(spark: SparkSession, base_dir: str, spec: networks.NetSpec, overall: str) -> DataFrame:
    errors = model_backtests.panel_backtest(_brand_panels(spark, base_dir), spec, overall)
    return errors.withColumnsRenamed({"panel": "brand", "category": "category_name"})


def backtest_panel_cnn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of each brand's convolutional network per category, and their mean per brand."""
    return _brand_backtest(spark, base_dir, networks.PANEL_CNN, "macro")


def backtest_panel_lstm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of each brand's recurrent network per category, and over all points of the brand."""
    return _brand_backtest(spark, base_dir, networks.PANEL_LSTM, "pooled")


def compare_models(spark: SparkSession, base_dir: str, categories: int | None = None) -> DataFrame:
    """Leaderboard over every category, or over the ``categories`` best-selling ones."""
    return model_backtests.compare_models(_count_series(spark, base_dir, categories))


def recursive_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted networks of each series rolled forward six weeks from its seed window, on the
    scaled axis (each step feeds the previous prediction back in)."""
    series = _count_series(spark, base_dir)

    def rolled(spec: networks.NetSpec) -> DataFrame:
        _, _, seeds, weights = model_backtests.network_parts(series, spec)
        fc = networks.recursive_forecast(weights, seeds, ["category"], spec, 6)
        return fc.select("category", "model", "step", F.col("yhat_scaled")[0].alias("yhat_scaled"))

    return stack_results(rolled(networks.CNN), rolled(networks.LSTM))


def fitted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-step in-sample predictions of the networks on their training windows."""
    series = _count_series(spark, base_dir)

    def fitted(spec: networks.NetSpec) -> DataFrame:
        _, wins, _, weights = model_backtests.network_parts(series, spec)
        values = networks.fitted_values(weights, wins, ["category"], spec)
        return values.select("category", "model", "week", F.col("fitted")[0].alias("fitted"), F.col("target")[0].alias("target"))

    return stack_results(fitted(networks.CNN), fitted(networks.LSTM))
