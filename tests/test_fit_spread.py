"""Fits of many small series run in many tasks, whatever the steps before them did."""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext

from ordercast.session import grouped_for_fits


def test_groups_are_spread_when_the_input_is_partitioned_by_the_same_key(spark):
    def task_of(series: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"task": [TaskContext.get().partitionId()]})

    counted = spark.range(64).selectExpr("cast(id as string) as series").groupBy("series").count()
    tasks = grouped_for_fits(counted, ["series"]).applyInPandas(task_of, "task int").collect()
    assert len(tasks) == 64 and len({r.task for r in tasks}) > 4
