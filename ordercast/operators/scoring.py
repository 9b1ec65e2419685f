"""Scoring stored forecasts against the units actually ordered.

Actual demand is first reduced to one row per (category, week); only that table meets the
forecast points in a join, so the join never sees raw order lines and a category holding a
large share of lines costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordercast.functions.dates import monday_on_or_after, week_start
from ordercast.functions.metrics import Measure, metric_aggs
from ordercast.operators.clean import dedupe_lines
from ordercast.operators.ranking import model_order
from ordercast.operators.series import weekly_quantity


def weekly_actuals(lines: DataFrame, weeks: DataFrame | None = None) -> DataFrame:
    """Units per exact category label and Monday week, over distinct lines of any status.

    ``weeks`` (a frame with a ``week`` date column), when given, drops lines ordered before
    its earliest week before anything is shuffled.  The bound is a scalar subquery that
    Spark evaluates first and pushes into the Parquet scan, so scoring recent forecasts
    reads and de-duplicates only recent lines, not the whole history.  Weeks after the
    latest one are cut by the join that follows; a second bound is not added because Spark
    merges two subqueries over one table into a single struct-valued one, which is no longer
    pushed into the scan.  Copies of a line share ``created_at``, so filtering first keeps
    de-duplication exact.
    """
    rows = lines.select("line_id", "category_name", "created_at", "qty_ordered")
    if weeks is not None:
        # The subquery returns the bound in the column's own type: an expression wrapped
        # around a subquery would keep the filter out of the scan.
        start = weeks.agg(F.to_date(F.min("week")).cast("timestamp_ntz")).scalar()
        rows = rows.where(F.col("created_at") >= start)
    return weekly_quantity(dedupe_lines(rows))


def pair_with_actuals(points: DataFrame, actuals: DataFrame) -> DataFrame:
    """Each forecast point with the actual of the Monday on or after its week (0 if none).

    A point dated on the Sunday before a Monday week pairs with that week.  NaN predictions
    are kept with a null forecast ``f`` so that they count as no point.
    """
    acts = actuals.select(F.col("category_name").alias("category"), F.col("week").alias("_monday"), "units")
    return (
        points.withColumn("_monday", monday_on_or_after("week"))
        .join(acts, ["category", "_monday"], "left")
        .withColumn("a", F.coalesce(F.col("units"), F.lit(0)).cast("double"))
        .withColumn("f", F.when(~F.isnan("yhat"), F.col("yhat")))
        .drop("units", "_monday")
    )


def score_points(paired: DataFrame, keys) -> DataFrame:
    """Points used and MAE, RMSE, MAPE, SMAPE per group; metrics null with no points."""
    return paired.groupBy(*keys).agg(F.count("f").alias("points"), *metric_aggs("a", "f"))


def align_by_date(points: DataFrame, actuals: DataFrame) -> DataFrame:
    """Inner join of forecast points to observed weekly actuals on equal category and date."""
    acts = actuals.select(F.col("category_name").alias("category"), "week", F.col("units").alias("actual"))
    return points.join(acts, ["category", "week"]).select("result_id", "step", "week", "yhat", "actual")


def score_measures(paired: DataFrame, keys, measures: dict[str, Measure]) -> DataFrame:
    """One row per group and measure: ``metric`` and ``value``, null without points or where undefined.

    A measure gets a group's actual values and forecasts as two arrays in step order.  It may use Spark's
    functions or a user-defined function, and a new one changes no other row.
    """
    point = F.when(F.col("f").isNotNull(), F.struct("step", "a", "f"))
    points = paired.groupBy(*keys).agg(F.sort_array(F.collect_list(point)).alias("points"))
    values = [F.struct(F.lit(name).alias("metric"), F.when(F.size("points") > 0, rule(F.col("points.a"), F.col("points.f"))).cast("double").alias("value"))
              for name, rule in measures.items()]
    scored = points.select(*keys, F.inline(F.array(*values)))
    return scored.withColumn("value", F.when(~F.isnan("value"), F.col("value")))


def score_ensembles(paired: DataFrame) -> DataFrame:
    """Per run and category: the error of the mean of its models' forecasts, and of the best model alone.

    A model takes part with its result of the largest ``result_id``.  Only points that every model forecast
    (same step, same Monday) count.  Categories that one model forecast are left out.
    """
    contest = ["run_id", "category"]
    newest = F.max("result_id").over(Window.partitionBy(*contest, "model"))
    rows = paired.withColumn("newest", newest).where("result_id = newest").withColumn("monday", monday_on_or_after("week"))
    members = rows.groupBy(*contest).agg(F.count_distinct("model").alias("members")).where("members > 1")
    points = rows.groupBy(*contest, "step", "monday").agg(
        F.count("f").alias("n"), F.avg("f").alias("mean"), F.first("a").alias("a"), F.collect_list(F.struct("model", "f")).alias("each"))
    shared = points.join(members, contest).where("n = members")
    combined = shared.groupBy(*contest).agg(F.count("*").alias("points"), F.avg(F.abs(F.col("mean") - F.col("a"))).alias("mae"))
    alone = shared.select(*contest, "a", F.inline("each")).groupBy(*contest, "model").agg(F.avg(F.abs(F.col("f") - F.col("a"))).alias("mae"))
    best = alone.groupBy(*contest).agg(F.min_by(F.struct("model", "mae"), F.struct("mae", model_order(), "model")).alias("best"))
    return members.join(combined, contest, "left").join(best, contest, "left").select(
        *contest, "members", F.coalesce("points", F.lit(0)).alias("points"), "mae",
        F.col("best.model").alias("best_model"), F.col("best.mae").alias("best_mae"))


def unusual_errors(paired: DataFrame, k: float = 1.5) -> DataFrame:
    """Forecast points whose error lies outside the interquartile fences of their category and model.

    The quartiles are taken from one row per distinct error, so a hot category costs little.
    """
    group = ["category", "model"]
    points = paired.where(F.col("f").isNotNull() & (F.abs("f") != float("inf"))).withColumn("error", F.col("a") - F.col("f"))
    frequency = points.groupBy(*group, "error").agg(F.count("*").alias("n"))
    quartiles = frequency.groupBy(*group).agg(F.percentile("error", [0.25, 0.75], F.col("n")).alias("q"))
    reach = k * (F.col("q")[1] - F.col("q")[0])
    fences = quartiles.select(*group, (F.col("q")[0] - reach).alias("lower"), (F.col("q")[1] + reach).alias("upper"))
    unusual = points.join(fences, group).where((F.col("error") < F.col("lower")) | (F.col("error") > F.col("upper")))
    return unusual.select("result_id", "step", "run_id", "model", "category", monday_on_or_after("week").alias("week"), "yhat",
                          F.col("a").cast("bigint").alias("actual"), "error", "lower", "upper",
                          F.when(F.col("error") > F.col("upper"), "above").otherwise("below").alias("direction"))


def late_lines(results: DataFrame, points: DataFrame, lines: DataFrame, task_rows: int = 500_000) -> DataFrame:
    """Per stored result: the lines of its train and predicted weeks, and those that arrived after it was fitted.

    Results ask every week of theirs how many lines had arrived when they finished.  Questions and lines meet per
    category and week in order of time, where a running count answers them all in one pass.  The number of tasks
    follows the number of rows, about ``task_rows`` for each, so that larger tables need more tasks and not larger ones.
    """
    rows = lines.count() + (results.agg(F.sum("train_weeks")).first()[0] or 0)
    tasks = max(rows // task_rows + 1, lines.sparkSession.sparkContext.defaultParallelism)
    weeks = points.groupBy("result_id").agg(*[f(monday_on_or_after("week")).alias(n) for f, n in ((F.min, "first"), (F.max, "to_week"))])
    spans = results.join(weeks, "result_id").withColumn("from_week", F.date_add("first", -7 * F.col("train_weeks")))
    asked = spans.select("result_id", "category", F.explode(F.sequence("from_week", "to_week", F.expr("INTERVAL 7 DAYS"))).alias("week"),
                         F.col("finished_at").alias("at"))
    arrived = dedupe_lines(lines.where("category_name is not null and created_at is not null").repartition(tasks, "line_id")).select(
        F.col("category_name").alias("category"), week_start("created_at").alias("week"), F.col("loaded_at").alias("at"))
    by_time = Window.partitionBy("category", "week").orderBy("at")
    all_rows = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # the same order: sorted once for both
    line = F.col("result_id").isNull().cast("int")  # a window's own rows are questions; the others are lines
    answered = arrived.unionByName(asked, allowMissingColumns=True).repartition(tasks, "category", "week").select(
        "result_id", F.sum(line).over(all_rows).alias("lines"), F.sum(line).over(by_time).alias("in_time")).where("result_id is not null")
    counts = answered.groupBy("result_id").agg(F.sum("lines").alias("lines"), F.sum(F.col("lines") - F.col("in_time")).alias("late_lines"))
    return spans.join(counts, "result_id").select("result_id", "category", "model", "finished_at", "from_week", "to_week", "lines", "late_lines")
