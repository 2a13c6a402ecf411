"""Session settings and work folders.

Every job needs UTC as the session zone (bars are bucketed by UTC month) and writes Parquet with
microsecond timestamps. Jobs that need scratch space take it from the shared folder named by
``spark.checkpoint.dir``, so that the same code is safe on a cluster, where a machine-local folder
would be lost with its executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SCRATCH_SUBDIR = "barlake-work"
#: Tasks per core that list the folders of a table with many partitions.
LISTING_TASKS_PER_CORE = 4


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the bar jobs rely on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    # A vendor reply that repeats a key is still valid JSON; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark would start a task for every series folder just to list it.
    lists = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(lists))
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder (``spark.checkpoint.dir``).

    Only a local session may fall back to a fresh temporary folder; on a cluster an unset setting
    is an error, because executors cannot share a machine-local path.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            folder = None
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="barlake-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/{_SCRATCH_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"
