"""Top-k and best-of choices.

Global top-k runs as ``orderBy(...).limit(n)``, which Spark plans as a per-partition top-k
followed by a merge of n rows per partition (``TakeOrderedAndProject``).  Per-group winners
are ``min_by`` / ``max_by`` aggregates with a struct sort key: they aggregate partially on
each task, so a group holding a large share of the rows never has to be sorted in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordercast.functions.numeric import round_half_even

# Models of a comparison run in report order; unknown names sort after them by name.
MODEL_ORDER = ("CNN", "Prophet", "LSTM")


def model_order(c: str = "model") -> Column:
    expr = None
    for i, name in enumerate(MODEL_ORDER, start=1):
        expr = F.when(F.col(c) == name, F.lit(i)) if expr is None else expr.when(F.col(c) == name, F.lit(i))
    return expr.otherwise(F.lit(len(MODEL_ORDER) + 1))


def top_n(df: DataFrame, score: str, key: str, n: int = 3, rank: str = "rank") -> DataFrame:
    """The ``n`` rows with the largest ``score``, ties broken by ``key`` ascending, ranked from 1."""
    order = [F.col(score).desc(), F.col(key).asc()]
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_n(df: DataFrame, key: str, n: int = 3, position: str = "position") -> DataFrame:
    """The first ``n`` distinct non-null ``key`` values in binary order, numbered from 1."""
    top = df.where(F.col(key).isNotNull()).select(key).distinct().orderBy(key).limit(n)
    return top.select(F.row_number().over(Window.orderBy(key)).cast("int").alias(position), key)


def with_mae_2(df: DataFrame) -> DataFrame:
    """Adds MAE rounded half-even to two places, the value winners are chosen on."""
    return df.withColumn("mae_2", round_half_even("mae", 2))


def best_model_per_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group, the model with the lowest ``mae_2``; ties go to the model order."""
    best = F.min_by(F.struct("model", "mae_2"), F.struct("mae_2", model_order(), "model"))
    return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.model", "_b.mae_2")


def best_row_per_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group, the single (model, category) row with the lowest ``mae_2``.

    Ties go to the category in binary order, then the model order.
    """
    best = F.min_by(F.struct("model", "category", "mae_2"), F.struct("mae_2", "category", model_order(), "model"))
    return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.model", "_b.category", "_b.mae_2")


def lowest_mape_category(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group, the category with the smallest MAPE.

    Finite values first, then +Infinity, then NaN and null last; ties by category.
    """
    missing = F.col("mape").isNull() | F.isnan("mape")
    sort_key = F.struct(missing.cast("int"), F.when(~missing, F.col("mape")), F.col("category"))
    best = F.min_by(F.struct("category", "mape"), sort_key)
    return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.category", "_b.mape")


def peak_week(df: DataFrame, keys: Sequence[str], value: str = "yhat", carry: Sequence[str] = ("category",)) -> DataFrame:
    """Per group, the week with the largest non-NaN ``value``; ties go to the earliest week."""
    rows = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    best = F.max_by(F.struct(*carry, "week", value), F.struct(F.col(value), -F.unix_date("week")))
    return rows.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[f"_b.{c}" for c in carry], "_b.week", f"_b.{value}")


def model_win_rate(scored: DataFrame, contest: Sequence[str] = ("run_id", "category")) -> DataFrame:
    """Per model: the contests (by default a category of a run) it was scored in, how many it
    won (lowest ``mae_2``, ties to the model order) and the share it won.

    Winners are one row per contest; they meet the scored rows (a few models per contest) in
    a join on the contest key, so no contest is ever gathered into one place.
    """
    contest = list(contest)
    winners = best_model_per_group(scored, contest).select(*contest, F.col("model").alias("_winner"))
    return (
        scored.select(*contest, "model")
        .join(winners, contest)
        .groupBy("model")
        .agg(F.count(F.lit(1)).alias("contests"), F.count(F.when(F.col("model") == F.col("_winner"), 1)).alias("wins"))
        .select("model", "contests", "wins", (F.col("wins") / F.col("contests")).alias("win_share"))
    )
