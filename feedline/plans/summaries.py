"""Small summaries kept for each published date, which answer questions about
any range of dates without reading its rows again.

A summary holds a row count, a HyperLogLog sketch of the date's videos and a
KLL sketch of its views. Sketches merge: a video that stands on several dates
counts once, and quantiles are those of all rows together. When a date is
published again, only its own summary is renewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.contract import PARTITION_COLUMN
from feedline.session import job_dir
from feedline.sources.tables import read_table

SUMMARY = "partition_date date, rows bigint, videos binary, views binary"
#: Sketch sizes: a standard error of 0.8 % for distinct videos, and ranks within 0.3 % nearly always.
HLL_LOG_SIZE = 14
KLL_SIZE = 1200


def summarise(published: DataFrame) -> DataFrame:
    """One summary for each date in ``published``. Tasks combine their rows
    first, so a date with very many rows sends a few kilobytes for each task."""
    named = F.col("video_title").isNotNull() & F.col("channel_name").isNotNull()
    return published.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(F.when(named, F.xxhash64("video_title", "channel_name")), HLL_LOG_SIZE).alias("videos"),
        F.kll_sketch_agg_bigint("views", KLL_SIZE).alias("views"),
    )


def store_summaries(published: DataFrame, folder: str) -> None:
    """Write the summaries of the dates in ``published``; those of other dates stay."""
    (
        summarise(published)
        .hint("coalesce", 1)  # a few kilobytes for each date
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(folder)
    )


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(folder)


def estimates(summaries: DataFrame, ranges: list[str]) -> DataFrame:
    """For each value of the columns ``ranges``, what its summaries say
    together: ``rows``, ``approx_videos``, and the median and 90th percentile
    of views as ``p50`` and ``p90`` (null without any)."""
    merged = summaries.groupBy(*ranges).agg(
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("videos")).alias("approx_videos"),
        F.kll_merge_agg_bigint("views", KLL_SIZE).alias("views"),
    )
    filled = F.kll_sketch_get_n_bigint("views") > 0
    quantiles = {f"p{q}": F.when(filled, F.kll_sketch_get_quantile_bigint("views", F.lit(q / 100))) for q in (50, 90)}
    return merged.withColumns(quantiles).select(*ranges, "rows", F.coalesce("approx_videos", F.lit(0)).alias("approx_videos"), *quantiles)


def rolling_estimates(summaries: DataFrame, lengths: tuple[int, ...] = (7, 28)) -> DataFrame:
    """:func:`estimates` for the ranges of so many days that end with each
    date that has a summary."""
    later = F.explode(F.array(*[F.lit(n) for n in lengths]))
    spans = summaries.select("*", later.alias("days"))
    spans = spans.select("rows", "videos", "views", "days", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("_ahead"), PARTITION_COLUMN)
    ends = spans.withColumn(PARTITION_COLUMN, F.date_add(PARTITION_COLUMN, F.col("_ahead")))
    known = ends.join(summaries.select(PARTITION_COLUMN), PARTITION_COLUMN, "left_semi")
    return estimates(known, [PARTITION_COLUMN, "days"])


def rolling_video_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct videos and view quantiles of the week and the four weeks that
    end with each published date, from stored summaries."""
    folder = job_dir(spark, "summaries")
    store_summaries(read_table(spark, tables_dir, "video_ads"), folder)
    return rolling_estimates(read_summaries(spark, folder))
