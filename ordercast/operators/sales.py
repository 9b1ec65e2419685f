"""Sales totals at several levels at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def totals_at_all_levels(sales: DataFrame, levels: Sequence[str], marks: Sequence[str], who: str = "customer_id") -> DataFrame:
    """Lines, units and distinct customers by every combination of ``levels``, from all of them to none.

    ``sales`` has ``lines`` and ``units`` per combination and customer, or finer.  The boolean columns named by
    ``marks``, one for each level, tell a total over all values from the group of rows with an unknown value; both
    have null there.  Customers count once in every row, so they do not add up.
    """
    cube = sales.cube(*levels).agg(*[F.grouping(level).alias(mark) for level, mark in zip(levels, marks)],
                                   F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.count_distinct(who).alias("customers"))
    return cube.select(*levels, *[(F.col(mark) == 1).alias(mark) for mark in marks], "lines", "units", "customers")
