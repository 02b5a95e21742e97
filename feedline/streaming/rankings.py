"""The most viewed rows of each bucket, kept up to date while drops stream in.

A correction can take ranked rows away and bring back lower ones. So the
stream keeps the first rows of every version of every date. The first rows of
the table as it stood on any day are among those of the versions that it held
then, and no older drop is ever read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedline.contract import PARTITION_COLUMN
from feedline.functions.dates import utc_date
from feedline.operators.partitioning import spread
from feedline.operators.ranking import top_k_per_group
from feedline.sources import drops
from feedline.streaming.sinks import overwrite_partitions, stream_id

TOP = 10
KEPT = (
    "bucket string, partition_date date, file_id bigint, uploaded_at timestamp, "
    "video_title string, views bigint, channel_name string"
)


def _order() -> list[Column]:
    return [
        F.col("views").desc_nulls_last(), F.col("video_title").asc_nulls_last(), F.col("channel_name").asc_nulls_last(), F.col(PARTITION_COLUMN)
    ]


def _keep_tops(contract: T.StructType, target: str, checkpoint: str):
    def keep(batch: DataFrame, batch_id: int) -> None:
        parsed = drops.root_drops(drops.parse_uploads(spread(batch), contract))
        rows = drops.stamped_rows(parsed.where(drops.publishable(parsed)), contract, "", keep=["bucket", "file_id", "uploaded_at"])
        # A drop of one upload is never split, so its first rows come from one task.
        tops = top_k_per_group(rows, ["file_id"], _order(), TOP).select(*[c.split()[0] for c in KEPT.split(", ")])
        named = tops.withColumns({"stream": F.lit(stream_id(batch.sparkSession, checkpoint)), "batch_id": F.lit(batch_id).cast("long")})
        overwrite_partitions(named, f"{target}/tops", ["stream", "batch_id"])

    return keep


def start_rankings(uploads: DataFrame, contract: T.StructType, target: str, checkpoint: str) -> StreamingQuery:
    """Keep the first rows of each drop in a stream of uploads."""
    writer = uploads.writeStream.foreachBatch(_keep_tops(contract, target, checkpoint))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def daily_rankings(tops: DataFrame) -> DataFrame:
    """Each bucket's first rows at the end of each day (UTC) on which one of
    its drops was published: ``bucket``, ``as_of``, ``rank`` and the row."""
    dated = tops.withColumn("day", utc_date("uploaded_at"))
    version = F.struct("uploaded_at", "file_id")
    # The last version of a date that arrived on a day holds until the day of the next one.
    held = dated.groupBy("bucket", PARTITION_COLUMN, "day").agg(F.max(version)["file_id"].alias("file_id"))
    until = F.lead("day").over(Window.partitionBy("bucket", PARTITION_COLUMN).orderBy("day"))
    held = held.withColumn("until", until)
    days = held.groupBy("bucket").agg(F.collect_set("day").alias("days"))
    spans = held.join(days, "bucket").select(
        "file_id", F.explode(F.filter("days", lambda d: (d >= F.col("day")) & (F.col("until").isNull() | (d < F.col("until"))))).alias("as_of")
    )
    # A version's rows count on many days. Each day is sorted on its own, not all that a task has joined.
    rows = tops.join(spans, "file_id").repartition("bucket", "as_of")
    return top_k_per_group(rows, ["bucket", "as_of"], _order(), TOP).select(
        "bucket", "as_of", "rank", "video_title", "views", "channel_name", PARTITION_COLUMN
    )


def read_rankings(spark: SparkSession, target: str) -> DataFrame:
    """The rankings of all days so far."""
    return daily_rankings(spark.read.schema(KEPT).parquet(f"{target}/tops").select(*[c.split()[0] for c in KEPT.split(", ")]))
