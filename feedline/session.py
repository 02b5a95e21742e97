"""Session settings and the shared working folder.

Every job that writes (a published table, a checkpoint, an export) writes
under the folder that the cluster names in ``spark.checkpoint.dir``. That
folder must be shared storage (HDFS, object store), never a machine-local
temporary folder, so that lost executors and restarted drivers see the same
files. Jobs read the setting from the session; only tests set their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings the library relies on: UTC for every date derived from a time,
# adaptive execution for runtime join and skew decisions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}
#: Tasks for each core that list folders.
LISTING_TASKS_PER_CORE = 4


def build_session(master: str | None = None, app_name: str = "feedline", **conf: str) -> SparkSession:
    """Create or get a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def on_local_disk(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is on a machine's own disk. A path without a scheme
    belongs to the cluster's default file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getScheme() == "file"


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder: the session's checkpoint directory.

    When the session names none, the library sets one inside the session's
    warehouse folder (``spark.sql.warehouse.dir``). On a cluster a warehouse on
    the local disk is refused, as executors wouldn't see each other's files.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if on_local_disk(spark, warehouse) and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set spark.checkpoint.dir to a shared folder; {warehouse} is on a local disk")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_feedline_checkpoints")
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared working folder for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/feedline/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List many folders in a few tasks for each core while files are opened.

    Spark starts a task for each folder, up to 10,000, and each sends the driver
    kilobytes of metrics besides the files that it found.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def run_time_text(now: datetime | None = None) -> str:
    """A run's processing time as ISO 8601 UTC text with six fraction digits."""
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
