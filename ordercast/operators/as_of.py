"""As-of join: for each row, the latest row of another table at that moment.

Rows of both tables meet in slices of time, so a key that holds a large share of all rows is spread
over many tasks.  What was current when a slice began is carried into it as one extra row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def as_of_join(rows: DataFrame, events: DataFrame, keys: Sequence[str], at: str, event_at: str, values: Sequence[str],
               slice_days: int = 7) -> DataFrame:
    """``rows`` with ``event_at`` and ``values`` of the latest event with equal ``keys`` that is not after ``at``.

    Events at the same moment are ranked by ``values`` in their order, the largest winning.  Rows without such
    an event, and those with a null key or time, get nulls; no row is lost or repeated.  Columns of ``rows``
    must not have the names of ``event_at`` or ``values``.
    """
    keys, found = list(keys), [event_at, *values]
    known = F.lit(True)
    for c in keys:
        known = known & F.col(c).isNotNull()

    def sliced(time: str) -> Column:
        return F.floor(F.unix_date(F.to_date(time)) / slice_days).alias("_slice")

    event = events.where(known & F.col(event_at).isNotNull()).select(*keys, sliced(event_at), F.struct(*found).alias("_event"))
    dated = known & F.col(at).isNotNull()
    wanted = rows.where(dated).select(*keys, sliced(at)).distinct()
    latest = event.groupBy(*keys, "_slice").agg(F.max("_event").alias("_event"))
    # One row per key and slice: what the slices before it left behind.
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (latest.unionByName(wanted, allowMissingColumns=True).groupBy(*keys, "_slice").agg(F.max("_event").alias("_event"))
               .withColumn("_event", F.last("_event", ignorenulls=True).over(earlier)).where(F.col("_event").isNotNull()))

    asked = rows.where(dated).withColumn("_slice", sliced(at)).withColumn("_asks", F.lit(True))
    both = asked.unionByName(event.unionByName(carried), allowMissingColumns=True)
    moment = F.coalesce(F.col(at), F.col(f"_event.{event_at}"))
    so_far = (Window.partitionBy(*keys, "_slice").orderBy(moment, F.col("_asks").asc_nulls_first(), "_event")
              .rowsBetween(Window.unboundedPreceding, 0))
    joined = both.withColumn("_event", F.last("_event", ignorenulls=True).over(so_far)).where(F.col("_asks"))
    answered = joined.select(*rows.columns, *[F.col(f"_event.{c}").alias(c) for c in found])
    undated = rows.where(~dated).select(*rows.columns, *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in found])
    return answered.unionByName(undated)
