"""Jobs building weekly series and the features the forecasters consume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.functions.numeric import log_transform
from ordercast.jobs.cleaning import COUNT_PATH_COLUMNS, QUANTITY_PATH_COLUMNS, scrubbed_lines
from ordercast.models.baselines import linear_trend_forecast as trend_forecast
from ordercast.operators import quantiles, scaling, series, windows
from ordercast.plans import backtests, count_path, quantity_path
from ordercast.sources import tables
from ordercast.session import checkpointed

WEEKLY_INPUT = ["category_name", "created_at", "qty_ordered"]
CATALOG_INPUT = ["line_id", "sku", "status", "created_at", "qty_ordered"]


def _weekly_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.weekly_line_count(tables.order_lines(spark, base_dir, WEEKLY_INPUT))


def _weekly_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.weekly_quantity(tables.order_lines(spark, base_dir, WEEKLY_INPUT))


def weekly_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _weekly_lines(spark, base_dir)


def weekly_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _weekly_units(spark, base_dir)


def densify_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    weekly = checkpointed(_weekly_lines(spark, base_dir))
    dense = series.densify(weekly, ["category_name"], "lines", spine="calendar")
    return dense.select("category_name", "week", "lines", "observed")


def sku_weekly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.sku_weekly_demand(tables.order_lines(spark, base_dir, CATALOG_INPUT))


def clean_category_weekly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = tables.order_lines(spark, base_dir, CATALOG_INPUT)
    catalog = tables.product_catalog(spark, base_dir, ["sku", "category_name"])
    return series.catalog_weekly_demand(lines, catalog, ["category_name"])


def brand_category_weekly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = tables.order_lines(spark, base_dir, CATALOG_INPUT)
    catalog = tables.product_catalog(spark, base_dir, ["sku", "brand", "category_name"])
    return series.catalog_weekly_demand(lines, catalog, ["brand", "category_name"])


def holdout_split(spark: SparkSession, base_dir: str, h: int = 6) -> DataFrame:
    return windows.holdout_split(_weekly_units(spark, base_dir), ["category_name"], h)


def index_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.index_series(_weekly_units(spark, base_dir), ["category_name"]).select("category_name", "week", "idx")


def smooth_interleaved(spark: SparkSession, base_dir: str) -> DataFrame:
    # Positions and values both come from the weekly table: written once, so the lines are read once.
    return windows.smooth_interleaved(checkpointed(_weekly_units(spark, base_dir)), ["week", "category_name"], "units", 3, "smooth")


def smooth_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.smooth_per_series(_weekly_units(spark, base_dir), ["category_name"], "units", 3, "smooth")


def trim_upper_quantile(spark: SparkSession, base_dir: str, q: float = 0.85) -> DataFrame:
    return quantiles.trim_upper_quantile(_weekly_units(spark, base_dir), "units", q)


def approx_trim_quantile(spark: SparkSession, base_dir: str, q: float = 0.85) -> DataFrame:
    return quantiles.trim_upper_quantile_approx(_weekly_units(spark, base_dir), "units", q)


def minmax_global(spark: SparkSession, base_dir: str) -> DataFrame:
    logged = _weekly_units(spark, base_dir).withColumn("y", log_transform("units"))
    return scaling.minmax_global(logged, "y", "y_scaled").select("category_name", "week", "y", "y_scaled")


def clip_outliers(spark: SparkSession, base_dir: str, k: float = 1.5) -> DataFrame:
    logged = _weekly_lines(spark, base_dir).withColumn("y", log_transform("lines"))
    return quantiles.clip_outliers(logged, ["category_name"], "y", "y_clip", k).select("category_name", "week", "y", "y_clip")


# --- the count path of the clean top categories -------------------------------------------

def prepare_count_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_path.prepare_count_series(scrubbed_lines(spark, base_dir, COUNT_PATH_COLUMNS))


def series_iqr_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    return quantiles.iqr_fences(prepare_count_series(spark, base_dir), ["category"], "y_log")


def panel_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.panel_shape(prepare_count_series(spark, base_dir))


def split_boundary(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.split_boundary(prepare_count_series(spark, base_dir), ["category"])


def future_weeks(spark: SparkSession, base_dir: str, periods: int = 6, anchor: str = "MON") -> DataFrame:
    return windows.future_weeks(split_boundary(spark, base_dir), ["category"], periods, anchor)


def training_window(spark: SparkSession, base_dir: str, n: int = 120) -> DataFrame:
    rows = windows.training_window(prepare_count_series(spark, base_dir), ["category"], n)
    return rows.select("category", "week", "line_count", "y_clip", "split")


def minmax_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    scaled = scaling.minmax_per_series(prepare_count_series(spark, base_dir), ["category"], "y_clip")
    return scaled.select("category", "week", "split", "y_scaled", "lo", "range")


def robust_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    scaled = scaling.robust_per_series(prepare_count_series(spark, base_dir), ["category"], "y_clip")
    return scaled.select("category", "week", "split", "y_scaled", "center", "scale")


def lag_windows(spark: SparkSession, base_dir: str, length: int = 12) -> DataFrame:
    train = robust_per_series(spark, base_dir).where(F.col("split") == "train")
    return windows.lag_windows(train, ["category"], "y_scaled", length)


def panel_lag_windows(spark: SparkSession, base_dir: str, length: int = 12) -> DataFrame:
    train = robust_per_series(spark, base_dir).where(F.col("split") == "train")
    return windows.panel_lag_windows(train, [], "category", "y_scaled", length)


def seed_window(spark: SparkSession, base_dir: str, length: int = 12) -> DataFrame:
    return windows.seed_window(robust_per_series(spark, base_dir), ["category"], "y_scaled", length)


def weekly_demand_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week by category matrix of line counts of the clean categories, zero-filled."""
    dense = count_path.prepare_count_series(scrubbed_lines(spark, base_dir, COUNT_PATH_COLUMNS, None))
    return series.demand_matrix(dense, "category", "line_count")


def linear_trend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    fc = trend_forecast(prepare_count_series(spark, base_dir), ["category"])
    return fc.select("category", "week", "yhat_log", "yhat", "actual")


def trend_backtest_top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtests.trend_backtest(prepare_count_series(spark, base_dir))


def last_value_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtests.last_value_backtest(prepare_count_series(spark, base_dir))


def comparison_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtests.comparison_series(prepare_count_series(spark, base_dir))


# --- the quantity path -----------------------------------------------------------------------

def prepare_quantity_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return quantity_path.prepare_quantity_series(scrubbed_lines(spark, base_dir, QUANTITY_PATH_COLUMNS))


def top_series(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    return quantity_path.top_series(quantity_path.smoothed_quantity_series(scrubbed_lines(spark, base_dir, QUANTITY_PATH_COLUMNS)), n)


def brand_category_trend_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend backtest of every (brand, catalog category) weekly line-count series."""
    lines = tables.order_lines(spark, base_dir, CATALOG_INPUT)
    catalog = tables.product_catalog(spark, base_dir, ["sku", "brand", "category_name"])
    weekly = checkpointed(series.catalog_weekly_demand(lines, catalog, ["brand", "category_name"]))
    return backtests.keyed_trend_backtest(weekly, ["brand", "category_name"])


def sku_trend_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend backtest of every product code's weekly line-count series.

    The finest key of the shop: thousands of series, a long tail of sparse ones and a few
    very hot products.  Lines are reduced to (sku, week) counts with a partial aggregation
    before any shuffle, so a hot product adds one row per week, not its lines, to the
    per-series windows.
    """
    weekly = checkpointed(series.sku_weekly_demand(tables.order_lines(spark, base_dir, CATALOG_INPUT)))
    return backtests.keyed_trend_backtest(weekly, ["sku"])


def load_model_frames(spark: SparkSession, base_dir: str, categories: Sequence[str] | None = None, strict: bool = False) -> DataFrame:
    """Weekly units of chosen categories, ready for a forecast; ``strict`` refuses tables with unreadable dates."""
    return series.model_frames(tables.order_lines(spark, base_dir, QUANTITY_PATH_COLUMNS), categories, strict)
