"""Session set-up and the shared work folder.

Jobs that write tables (clean lines, quarantines, result stores, stream checkpoints) put
them under the folder named by ``spark.checkpoint.dir``.  On a cluster that setting names a
shared file system; the library never invents a machine-local folder.  Each run takes a
fresh sub-folder, so a job never overwrites or deletes output it did not create itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed around: adaptive execution re-plans joins and splits
# skewed shuffle partitions at run time, ANSI mode makes bad casts fail loudly, a fixed
# session zone keeps zone-less timestamps stable, and checkpoint files are removed by
# Spark once nothing references them (jobs checkpoint small tables on every run).
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ordercast", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder for job output")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ordercast/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` under the shared checkpoint folder and cut its lineage.

    Used for small results that are expensive to recompute (fitted forecasts, weekly tables
    derived from all order lines) and are read more than once: every reader then sees the
    same rows, a lost executor re-reads files instead of refitting models or rescanning the
    lines, and unlike a cached plan the copy belongs to this call, so a later run over
    changed input never reads it.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/ordercast/checkpoints")
    return df.checkpoint(eager=True)


def fit_partitions(spark: SparkSession) -> int:
    """How many partitions per-series model fits are spread over.

    Fit inputs are a few kilobytes per series but take seconds of CPU each.  Adaptive
    execution sizes partitions by bytes, so a plain shuffle on the series key gets merged
    into very few tasks and the fits run one after another (see ``grouped_for_fits``).  The count is the session's shuffle partition count, and never fewer than
    the cores the application has.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def grouped_for_fits(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> GroupedData:
    """``df`` grouped by ``keys``, its groups spread over ``partitions`` tasks (``fit_partitions`` by default).

    Spark drops a repartition by columns that its input is already partitioned by, and adaptive execution may
    then merge the earlier shuffle.  So the groups are spread by a hash of their own, ``_slot``, that no earlier
    step can have partitioned by.
    """
    slotted = df.withColumn("_slot", F.xxhash64(*keys))
    return slotted.repartition(partitions or fit_partitions(df.sparkSession), "_slot").groupBy("_slot", *keys)
