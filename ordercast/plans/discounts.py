"""Whether knowing the discounts improves a trend forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.functions.numeric import inverse_log
from ordercast.plans.count_path import prepare_weekly
from ordercast.session import checkpointed

# Shares of a variance below this are rounding, not a movement of its own.
ROUNDING = 1e-10


def discount_effects(weekly: DataFrame, key: str = "category_name") -> DataFrame:
    """Errors of two least-squares fits on the held-out weeks: demand on time, and on time and discount depth.

    ``weekly`` has ``line_count``, ``discount`` and ``gross`` (sales before discounts) per series and week, and is read several
    times.  ``effect`` is the coefficient of depth.  It and ``discount_mae`` are null where the train weeks do not
    determine it: fewer than three, or a depth that is constant or linear in time.
    """
    depth = F.when(F.col("gross") > 0, F.col("discount") / F.col("gross")).otherwise(0.0)
    prepared = prepare_weekly(weekly, [key]).join(weekly.select(key, "week", depth.alias("depth")), [key, "week"], "left")
    rows = checkpointed(prepared.select(key, "split", F.unix_date("week").cast("double").alias("x"), F.coalesce("depth", F.lit(0.0)).alias("z"),
                                        F.col("y_clip").alias("y")))
    moments = {"xx": F.var_pop("x"), "zz": F.var_pop("z"), "xz": F.covar_pop("x", "z"), "xy": F.covar_pop("x", "y"), "zy": F.covar_pop("z", "y")}
    fit = rows.where("split = 'train'").groupBy(key).agg(
        F.count("*").alias("n"), *[F.avg(c).alias(f"m{c}") for c in "xzy"], *[m.alias(name) for name, m in moments.items()])
    own = F.col("xx") * F.col("zz") - F.col("xz") ** 2
    determined = (F.col("n") >= 3) & (F.col("zz") > ROUNDING * F.col("mz") ** 2) & (own > ROUNDING * F.col("xx") * F.col("zz"))
    fit = fit.select(key, "mx", "mz", "my", F.when(F.col("xx") > 0, F.col("xy") / F.col("xx")).otherwise(0.0).alias("trend"),
                     F.when(determined, (F.col("zy") * F.col("xx") - F.col("xy") * F.col("xz")) / own).alias("effect"),
                     F.when(determined, (F.col("xy") * F.col("zz") - F.col("zy") * F.col("xz")) / own).alias("beside"))
    x, z = F.col("x") - F.col("mx"), F.col("z") - F.col("mz")

    def error(prediction):
        return F.round(F.avg(F.abs(inverse_log(F.col("my") + prediction) - inverse_log("y"))), 6)

    tests = fit.join(rows.where("split = 'test'"), key, "left")
    return tests.groupBy(key).agg(F.round(F.first("effect"), 6).alias("effect"), error(F.col("trend") * x).alias("trend_mae"),
                                  error(F.col("beside") * x + F.col("effect") * z).alias("discount_mae"))
