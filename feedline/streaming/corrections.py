"""Corrections: files that are written again at the same path.

A raw bucket holds one object for each path, and whoever writes it again
replaces it. So a run must notice not only new paths but new content under a
known one, and publish the date again.

* :func:`start_tick_ingest` follows the daily ticks and tries, at each, every
  drop that is new or was written again since the tick before.
* :func:`ingest_changed_files` does the same for real files in a folder, by
  their modification times.

Both keep a log of what they tried next to the table. It is also their memory,
so a restart neither repeats nor skips a version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedline.contract import PARTITION_COLUMN, published_schema
from feedline.functions.dates import base_name, drop_date_of
from feedline.plans.events import SCHEDULE
from feedline.session import run_time_text
from feedline.sinks.tables import path_exists
from feedline.sources import drops
from feedline.sources.files import read_csv
from feedline.streaming.sinks import overwrite_partitions, stream_id

#: One row for each version tried. ``previous_file_id``: whose rows the date held before.
TRIED = (
    "event_id bigint, received_at timestamp, bucket string, partition_date date, file_id bigint, uploaded_at timestamp, "
    "published boolean, records bigint, previous_file_id bigint"
)
TICKS = "received_at timestamp"
FILES = "partition_date date, path string, modified timestamp, length bigint"


def _earlier(spark: SparkSession, path: str, schema: str, stream: str, batch_id: int) -> DataFrame:
    """What other batches than this one have written to ``path``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, stream string, batch_id bigint").option("basePath", path).parquet(path)
    return rows.where((F.col("stream") != stream) | (F.col("batch_id") != batch_id)).drop("stream", "batch_id")


def versions_at_ticks(uploads: DataFrame, ticks: list, since) -> DataFrame:
    """The drops that are new at one of ``ticks`` (rows of time in microseconds
    and id, in order): each path's current version at the first tick after it
    was written, if that was after ``since``. Only names and times are read."""
    last = ticks[-1][0]
    listed = F.array(*[F.struct(F.lit(at).cast("long").alias("at"), F.lit(event).cast("long").alias("event_id")) for at, event in ticks])
    named = drops.root_drops(uploads.select("file_id", "bucket", "object_key", "uploaded_at"))
    written = F.unix_micros("uploaded_at")
    new = named.where((written <= last) & (written > since if since is not None else F.lit(True)))
    seen = new.withColumn("tick", F.get(F.filter(listed, lambda t: t["at"] >= written), F.lit(0)))
    current = seen.groupBy("bucket", PARTITION_COLUMN, "tick").agg(F.max(F.struct("uploaded_at", "file_id")).alias("version"))
    return current.select("bucket", PARTITION_COLUMN, "tick.*", "version.*")


def _tick_batch(uploads: Callable[[], DataFrame], contract: T.StructType, target: str, checkpoint: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = stream_id(spark, checkpoint)
        # Ticks come once a day, so a batch has few.
        ticks = batch.where(F.col("event_source") == SCHEDULE).select(F.unix_micros("received_at"), "event_id").collect()
        if not ticks:
            return

        def write(df: DataFrame, path: str) -> None:
            named = df.withColumns({"stream": F.lit(stream), "batch_id": F.lit(batch_id).cast("long")})
            overwrite_partitions(named, f"{target}/{path}", ["stream", "batch_id"])

        since = _earlier(spark, f"{target}/ticks", TICKS, stream, batch_id).agg(F.unix_micros(F.max("received_at"))).first()[0]
        log = uploads()
        new = versions_at_ticks(log, sorted(ticks), since)
        parsed = drops.parse_uploads(log.select("file_id", "content").join(new, "file_id"), contract).persist()
        try:
            order = Window.partitionBy("bucket", PARTITION_COLUMN).orderBy("uploaded_at", "file_id")
            good = F.when(drops.publishable(parsed), F.col("file_id"))
            light = parsed.select("bucket", PARTITION_COLUMN, "at", "event_id", "uploaded_at", "file_id", "n_records", good.alias("good"))
            held = _earlier(spark, f"{target}/tried", TRIED, stream, batch_id).where("published")
            held = held.groupBy("bucket", PARTITION_COLUMN).agg(F.max(F.struct("uploaded_at", "file_id"))["file_id"].alias("held"))
            before = F.last("good", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
            tried = light.withColumn("before", before).join(held, ["bucket", PARTITION_COLUMN], "left")
            tried = tried.select(
                "event_id", F.timestamp_micros("at").alias("received_at"), "bucket", PARTITION_COLUMN, "file_id", "uploaded_at",
                F.col("good").isNotNull().alias("published"),
                F.when(F.col("good").isNotNull(), F.col("n_records")).otherwise(0).cast("long").alias("records"),
                F.coalesce("before", "held").alias("previous_file_id"),
            )
            last = light.where("good IS NOT NULL").groupBy("bucket", PARTITION_COLUMN).agg(F.max(F.struct("uploaded_at", "file_id"))["file_id"].alias("file_id"))
            rows = drops.stamped_rows(parsed.join(last.select("file_id"), "file_id", "left_semi"), contract, run_time_text(), keep=["bucket"])
            overwrite_partitions(rows, f"{target}/rows", ["bucket", PARTITION_COLUMN])
            write(tried, "tried")
        finally:
            parsed.unpersist()
        # Written last: until then, a repeated batch starts from the same tick.
        write(spark.createDataFrame([(max(ticks)[0],)], "at long").select(F.timestamp_micros("at").alias("received_at")), "ticks")

    return publish


def start_tick_ingest(
    events: DataFrame, uploads: Callable[[], DataFrame], contract: T.StructType, target: str, checkpoint: str
) -> StreamingQuery:
    """At each daily tick in ``events``, publish every date whose drop is new
    or was written again since the tick before; a drop that can't be published
    changes nothing. ``uploads`` reads the landing log as it stands. Versions
    that were overwritten between two ticks are never seen."""
    writer = events.writeStream.foreachBatch(_tick_batch(uploads, contract, target, checkpoint))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_tried(spark: SparkSession, target: str) -> DataFrame:
    """Every version tried so far, and whether it was published."""
    return spark.read.schema(TRIED).parquet(f"{target}/tried").select(*[c.split()[0] for c in TRIED.split(", ")])


def read_corrected(spark: SparkSession, target: str, contract: T.StructType) -> DataFrame:
    """The published table: each bucket's rows of every date."""
    schema = T.StructType([T.StructField("bucket", T.StringType()), *published_schema(contract).fields])
    return spark.read.schema(schema).option("basePath", f"{target}/rows").parquet(f"{target}/rows").select(*schema.names)


def ingest_changed_files(spark: SparkSession, raw_root: str, contract: T.StructType, target: str) -> int:
    """Publish the dates whose file in ``raw_root`` is new or was written again
    since the last call, and return how many. Run it on a schedule.

    A file counts as changed if its modification time or length differ from
    those in the log, so its content is read only then. Other dates stay as
    they are; a file with a repeated header name changes nothing.
    """
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "sns_advertisement_*.csv").load(raw_root)
    found = listed.select(
        drop_date_of(base_name("path")).alias(PARTITION_COLUMN), "path", F.col("modificationTime").alias("modified"), "length"
    ).where(F.col(PARTITION_COLUMN).isNotNull())
    log = f"{target}/files"
    if path_exists(spark, log):
        known = spark.read.schema(FILES).option("basePath", log).parquet(log).drop("path")
        found = found.join(known, [PARTITION_COLUMN, "modified", "length"], "left_anti")
    changed = found.select(*[c.split()[0] for c in FILES.split(", ")]).collect()  # one row for each new file
    if changed:
        days = spark.createDataFrame([(r.path.rsplit("/", 1)[-1], r[PARTITION_COLUMN]) for r in changed], f"_name string, {PARTITION_COLUMN} date")
        rows = read_csv(spark, [r.path for r in changed], contract, source_column="_path", skip_repeated_headers=True)
        stamped = rows.withColumn("_name", base_name("_path")).join(days, "_name").select(
            *contract.names, PARTITION_COLUMN, F.lit(run_time_text()).alias("processed_at")
        )
        overwrite_partitions(stamped, f"{target}/rows", [PARTITION_COLUMN])
        overwrite_partitions(spark.createDataFrame(changed, FILES), log, [PARTITION_COLUMN])
    return len(changed)
