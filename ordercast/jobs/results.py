"""Jobs over stored forecast results and stored forecast points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.functions.dates import monday_on_or_after
from ordercast.functions.metrics import MEASURES, Measure
from ordercast.operators import ranking, results, scoring
from ordercast.operators.as_of import as_of_join
from ordercast.operators.clean import dedupe_lines
from ordercast.session import checkpointed, work_dir
from ordercast.sources import tables
from ordercast.sources.sinks import ResultStore, write_single_csv

ACTUALS_INPUT = ["line_id", "category_name", "created_at", "qty_ordered"]


def current_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest stored row per (run, category, model)."""
    return results.latest_results(tables.model_results(spark, base_dir, results.RESULT_COLUMNS))


def latest_model_results(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Current results per run, category and model, after merging the stored rows into a result store.

    ``store_path`` names a store that earlier runs filled; merging the same rows again changes
    nothing.  Without it the run starts a store of its own.
    """
    stored = tables.model_results(spark, base_dir, results.RESULT_COLUMNS).select(*results.RESULT_COLUMNS)
    store = ResultStore(spark, store_path or work_dir(spark, "result_store"), stored.schema)
    store.commit(results.merge_results(store.current(), stored))
    return results.latest_results(store.current())


def best_model_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = ranking.with_mae_2(results.ok_results(current_results(spark, base_dir)).where(F.col("mae").isNotNull()))
    return ranking.best_model_per_group(rows, ["run_id", "category"]).select("run_id", "category", "model", "mae_2")


def model_win_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each model wins a category of a run, over all stored runs."""
    rows = ranking.with_mae_2(results.ok_results(current_results(spark, base_dir)).where(F.col("mae").isNotNull()))
    return ranking.model_win_rate(rows)


def best_model_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = ranking.with_mae_2(results.ok_results(current_results(spark, base_dir)).where(F.col("mae").isNotNull()))
    return ranking.best_row_per_group(rows, ["run_id"]).select("run_id", "model", "category", "mae_2")


def best_category(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = results.ok_results(current_results(spark, base_dir)).where(F.col("model") == "Prophet")
    return ranking.lowest_mape_category(rows, ["run_id"]).select("run_id", "category", "mape")


def accuracy_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return results.band_results(current_results(spark, base_dir))


def export_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readable report of current results, written as one CSV file with a header."""
    report = results.sorted_report(results.leaderboard_report(current_results(spark, base_dir)))
    path = f"{work_dir(spark, 'leaderboard')}/report.csv"
    write_single_csv(report, path)
    return spark.read.schema(report.schema).option("header", True).csv(path)


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return results.run_summary(current_results(spark, base_dir))


def overall_macro_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return results.macro_metrics(current_results(spark, base_dir)).select(
        "run_id", "model", "categories", "mae", "rmse", "mape", "smape")


def _paired_points(spark: SparkSession, base_dir: str) -> DataFrame:
    points = tables.forecast_points(spark, base_dir, ["result_id", "run_id", "model", "category", "step", "week", "yhat"])
    mondays = points.select(monday_on_or_after("week").alias("week"))
    actuals = scoring.weekly_actuals(tables.order_lines(spark, base_dir, ACTUALS_INPUT), mondays)
    return scoring.pair_with_actuals(points, actuals)


def score_stored_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = scoring.score_points(_paired_points(spark, base_dir), ["result_id", "run_id", "model", "category"])
    return scored.select("result_id", "run_id", "model", "category", "points", "mae", "rmse", "mape", "smape")


def overall_pooled_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    paired = _paired_points(spark, base_dir).where(F.col("f").isNotNull())
    return scoring.score_points(paired, ["run_id", "model"]).select(
        "run_id", "model", "points", "mae", "rmse", "mape", "smape")


def score_custom_metrics(spark: SparkSession, base_dir: str, measures: dict[str, Measure] = MEASURES) -> DataFrame:
    """Every stored forecast by measures of the caller's own, named in ``measures``."""
    scored = scoring.score_measures(_paired_points(spark, base_dir), ["result_id", "run_id", "model", "category"], measures)
    return scored.select("result_id", "run_id", "model", "category", "metric", "value")


def ensemble_stored_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the mean of the models' stored forecasts beats the best single model, per run and category."""
    return scoring.score_ensembles(checkpointed(_paired_points(spark, base_dir)))


def align_forecasts_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    points = tables.forecast_points(spark, base_dir, ["result_id", "category", "step", "week", "yhat"])
    actuals = scoring.weekly_actuals(tables.order_lines(spark, base_dir, ACTUALS_INPUT), points.select("week"))
    return scoring.align_by_date(points, actuals)


def peak_forecast_week(spark: SparkSession, base_dir: str) -> DataFrame:
    points = tables.forecast_points(spark, base_dir, ["result_id", "category", "week", "yhat"])
    return ranking.peak_week(points, ["result_id"])


def trace_lines_to_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order line with the stored model result of its category that was current when it was placed."""
    lines = dedupe_lines(tables.order_lines(spark, base_dir, ["line_id", "category_name", "created_at"]))
    stored = results.ok_results(tables.model_results(spark, base_dir, ["fit_status", "category", "finished_at", "result_id", "model"]))
    return as_of_join(lines, stored.withColumnRenamed("category", "category_name"), ["category_name"], "created_at", "finished_at",
                      ["result_id", "model"]).select("line_id", "category_name", "created_at", "result_id", "model", "finished_at")


def find_stale_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored results with the lines of their weeks, and how many of these reached the export after the fit."""
    stored = tables.model_results(spark, base_dir, ["result_id", "category", "model", "finished_at", "train_weeks"])
    points = tables.forecast_points(spark, base_dir, ["result_id", "week"])
    lines = tables.order_lines(spark, base_dir, ["line_id", "category_name", "created_at", "loaded_at"])
    return scoring.late_lines(stored, points, lines)


def forecast_error_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored predictions that demand missed by unusually much for their category and model."""
    return scoring.unusual_errors(_paired_points(spark, base_dir))
