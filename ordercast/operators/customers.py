"""What customers buy together, how much they spent lately, and how many a category reaches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordercast.functions.dates import wall_micros, week_start

DAY = 86_400_000_000  # microseconds
# Registers of a distinct-count sketch, as a power of two: a standard error of about 0.8%.
SKETCH_SIZE = 14


def bought_together(purchases: DataFrame, who: str, label: str, at: str, days: int = 7) -> DataFrame:
    """Pairs of labels that a customer bought within ``days`` of each other, with the number of such customers.

    Time is cut into buckets of ``days``.  Purchases in one bucket are always close enough; between
    neighbouring buckets the last purchase of the one and the first of the other decide; all others are too
    far apart.  So two times per customer, label and bucket hold all that the join needs, however many
    purchases there are.  Returns ``label_a``, ``label_b`` (in binary order), ``customers``, ``customers_a``, ``customers_b``.
    """
    bucket = F.floor(F.unix_date(F.to_date(at)) / days).alias("bucket")
    spans = purchases.groupBy(F.col(who).alias("who"), F.col(label).alias("label"), bucket).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    later = spans.select("who", F.col("label").alias("other"), F.col("first").alias("other_first"), F.col("bucket").alias("other_bucket"),
                         F.explode(F.array("bucket", F.col("bucket") - 1)).alias("bucket"))
    near = (F.col("other_bucket") == F.col("bucket")) | (F.col("other_first") - F.col("last") <= F.expr(f"INTERVAL {days} DAYS"))
    pairs = spans.join(later, ["who", "bucket"]).where((F.col("label") != F.col("other")) & near)
    linked = pairs.select("who", F.least("label", "other").alias("label_a"), F.greatest("label", "other").alias("label_b")).distinct()
    buyers = spans.select("who", "label").distinct().groupBy("label").agg(F.count("*").alias("n"))
    return (linked.groupBy("label_a", "label_b").agg(F.count("*").alias("customers"))
            .join(buyers.select(F.col("label").alias("label_a"), F.col("n").alias("customers_a")), "label_a")
            .join(buyers.select(F.col("label").alias("label_b"), F.col("n").alias("customers_b")), "label_b")
            .select("label_a", "label_b", "customers", "customers_a", "customers_b"))


def recent_spending(orders: DataFrame, who: str, at: str, amount: str, days: int = 28) -> DataFrame:
    """``orders`` with the number and sum of the same customer's orders in the ``days`` before each.

    An order exactly ``days`` earlier counts, one at the same moment does not.  Every order is also copied
    into the next slice of ``days``, so a customer's slices are worked on apart, and the two running
    totals whose difference is wanted take one pass each, however many orders fall into the time.
    """
    number = F.floor(F.unix_date(F.to_date(at)) / days)
    copies = orders.withColumn("_slice", F.explode(F.array(number, number + 1))).withColumn("_own", F.col("_slice") == number)
    by_time = Window.partitionBy(who, "_slice").orderBy(wall_micros(at))
    before, too_old = (by_time.rangeBetween(Window.unboundedPreceding, -last) for last in (1, days * DAY + 1))
    count = F.count(amount).over(before) - F.count(amount).over(too_old)
    spent = F.sum(amount).over(before) - F.coalesce(F.sum(amount).over(too_old), F.lit(0.0))
    return copies.withColumn(f"orders_{days}d", count).withColumn(
        f"spent_{days}d", F.when(F.col(f"orders_{days}d") > 0, spent).otherwise(0.0)).where("_own").drop("_slice", "_own")


def weekly_sketches(lines: DataFrame, key: str, who: str, at: str) -> DataFrame:
    """A distinct-count sketch of the customers of each key and week: a few kilobytes, however many lines."""
    return lines.groupBy(key, week_start(at).alias("week")).agg(F.hll_sketch_agg(who, SKETCH_SIZE).alias("sketch"))


def reach_over_spans(sketches: DataFrame, key: str, spans: Sequence[int]) -> DataFrame:
    """About how many customers each key had in the ``span_weeks`` weeks up to every week, from sketches alone.

    A key and week may have several sketches.  All keys have a row for every Monday between the first
    and last week of any; customers who are in several sketches count once.
    """
    ends = sketches.agg(F.min("week").alias("low"), F.max("week").alias("high")).select(
        F.sequence("low", "high", F.expr("INTERVAL 7 DAYS")).alias("weeks")).scalar()
    merged = sketches.groupBy(key, "week").agg(F.hll_union_agg("sketch").alias("sketch"))
    weeks = sketches.select(key).distinct().select(key, F.explode(ends).alias("week")).join(merged, [key, "week"], "left")
    recent = Window.partitionBy(key).orderBy("week")

    def customers(span: int):
        frame = recent.rowsBetween(1 - span, 0)
        some = F.count("sketch").over(frame) > 0
        return F.when(some, F.hll_sketch_estimate(F.hll_union_agg("sketch").over(frame))).otherwise(0).cast("bigint")

    answers = F.array(*[F.struct(F.lit(span).alias("span_weeks"), customers(span).alias("customers")) for span in spans])
    return weeks.select(key, "week", answers.alias("answers")).select(key, "week", F.inline("answers"))
