"""Ingest jobs: one date of one bucket (the daily job) and a bucket's whole
history (the backfill).

Both read the landing log of uploads, parse the chosen drops against the
contract by header name, stamp each row with the drop's date and the run's
time, and publish through :mod:`feedline.sinks.tables`, so a failed run never
damages the table already published.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.contract import PARTITION_COLUMN, load_contract, published_schema
from feedline.functions.dates import DROP_PREFIX, DROP_SUFFIX, HIDDEN_PREFIX
from feedline.plans.runs import DUPLICATE_HEADER, HIDDEN_INPUT, KEY_INVALID, KEY_REQUIRED, NO_RECORDS, NOT_FOUND
from feedline.session import job_dir, run_time_text
from feedline.sinks.tables import publish_named, read_published, read_tables, replace_table, replace_tables
from feedline.sources import drops

log = logging.getLogger(__name__)


class IngestError(RuntimeError):
    """A daily run that stops before publishing; the message names the cause."""


def validate_date_key(key: str | None) -> str:
    """Check a run's date key before anything is read; return it as
    ``yyyy-mm-dd``. Raises ``ValueError`` for a missing or invalid key."""
    from datetime import datetime

    if key is None or key == "":
        raise ValueError(KEY_REQUIRED)
    if len(key) != 8 or not key.isascii() or not key.isdigit():
        raise ValueError(f"{KEY_INVALID}: {key!r}, expected yyyymmdd")
    try:
        return datetime.strptime(key, "%Y%m%d").date().isoformat()
    except ValueError:
        raise ValueError(f"{KEY_INVALID}: {key!r} is not a calendar date") from None


@dataclass
class DailyRun:
    """The outcome of a daily run: the version written and the rows read."""

    bucket: str
    date_key: str
    file_id: int
    records: int
    version: str
    table_root: str


def find_drop(uploads: DataFrame, bucket: str, date_key: str) -> int:
    """The upload a daily run reads: the latest version of the root drop
    ``sns_advertisement_<key>.csv``; a lone ``_<key>.csv`` is refused as a
    hidden file and no file at all as not found."""
    named = f"{DROP_PREFIX}{date_key}{DROP_SUFFIX}"
    hidden = f"{HIDDEN_PREFIX}{date_key}{DROP_SUFFIX}"
    candidates = (
        uploads.where((F.col("bucket") == bucket) & F.col("object_key").isin(named, hidden))
        .groupBy("object_key")
        .agg(F.max(F.struct("uploaded_at", "file_id"))["file_id"].alias("file_id"))
        .collect()
    )
    by_path = {row.object_key: row.file_id for row in candidates}
    if named in by_path:
        return by_path[named]
    if hidden in by_path:
        raise IngestError(f"{HIDDEN_INPUT}: {bucket}/{hidden} is skipped by Spark's file listing")
    raise IngestError(f"{NOT_FOUND}: {bucket}/{named}")


def ingest_daily_run(
    spark: SparkSession,
    uploads: DataFrame,
    contract: T.StructType,
    bucket: str,
    date_key: str | None,
    table_root: str,
    processed_at: str | None = None,
) -> DailyRun:
    """The daily job: validate the key, find the drop, parse it against the
    contract, stamp it and replace the bucket's whole published table."""
    day = validate_date_key(date_key)
    file_id = find_drop(uploads, bucket, date_key)
    drop = uploads.where(F.col("file_id") == file_id)
    summary = drops.parse_uploads(drop.select("file_id", "content")).select("n_records", "duplicate_header").first()
    if summary.duplicate_header:
        raise IngestError(f"{DUPLICATE_HEADER} in {bucket} upload {file_id}")
    if summary.n_records == 0:
        raise IngestError(f"{NO_RECORDS} in {bucket} upload {file_id}")
    dated = drop.withColumn(PARTITION_COLUMN, F.lit(day).cast("date"))
    rows = drops.published_rows(dated, contract, processed_at or run_time_text())
    version = replace_table(rows, table_root, partition_by=[PARTITION_COLUMN])
    return DailyRun(bucket, date_key, file_id, summary.n_records, version, table_root)


def default_daily_target(uploads: DataFrame, contract: T.StructType) -> tuple[str, str]:
    """A bucket and date key to run when none is given: the first bucket by
    name and its latest date whose newest version is publishable.

    Names alone give each bucket's newest versions; texts are read for one
    bucket at a time, nearly always the first alone."""
    named = drops.root_drops(uploads.select("file_id", "bucket", "object_key", "uploaded_at"))
    newest = named.groupBy("bucket", PARTITION_COLUMN).agg(
        F.max(F.struct("uploaded_at", "file_id"))["file_id"].alias("file_id")
    )
    for (bucket,) in newest.select("bucket").distinct().orderBy("bucket").toLocalIterator():
        own = uploads.where(F.col("bucket") == bucket)
        versions = own.join(newest.where(F.col("bucket") == bucket).select("file_id"), "file_id", "left_semi")
        parsed = drops.root_drops(drops.parse_uploads(versions.select("file_id", "object_key", "content")))
        day = parsed.where(drops.publishable(parsed)).agg(F.max(PARTITION_COLUMN)).first()[0]
        if day is not None:
            return bucket, day.strftime("%Y%m%d")
    raise IngestError("no publishable drop in any bucket")


def ingest_daily(
    spark: SparkSession,
    tables_dir: str,
    bucket: str | None = None,
    date_key: str | None = None,
    processed_at: str | None = None,
    table_root: str | None = None,
) -> DataFrame:
    """Run the daily job and return the published table as it now stands.
    Without a bucket and key it runs the first bucket's latest drop."""
    contract = load_contract(spark, tables_dir)
    uploads = drops.read_uploads(spark, tables_dir)
    if bucket is None and date_key is None:
        bucket, date_key = default_daily_target(uploads, contract)
    table_root = table_root or f"{job_dir(spark, 'published')}/{bucket}"
    run = ingest_daily_run(spark, uploads, contract, bucket, date_key, table_root, processed_at)
    return read_published(spark, run.table_root, published_schema(contract))


def backfill_rows(uploads: DataFrame, contract: T.StructType, processed_at: str) -> DataFrame:
    """Every bucket's full history: each date's current drop, bound by name
    and stamped, with ``bucket`` first."""
    current = drops.current_drops(uploads.select(*drops.UPLOAD_COLUMNS), contract)
    return drops.published_rows(current, contract, processed_at, keep=["bucket"])


def ingest_backfill(
    spark: SparkSession,
    tables_dir: str,
    processed_at: str | None = None,
    table_root: str | None = None,
) -> DataFrame:
    """Publish every raw bucket's history in one job: a table for each
    bucket (``published/bucket=<name>``) with one partition per date. Dates
    that are skipped are written next to them as ``skipped``, with the reason.
    Returns the published rows of all buckets."""
    from feedline.plans.drops import missing_drop_dates

    contract = load_contract(spark, tables_dir)
    uploads = drops.read_uploads(spark, tables_dir)
    table_root = table_root or job_dir(spark, "backfill")
    rows = backfill_rows(uploads, contract, processed_at or run_time_text())
    replace_tables(rows, f"{table_root}/published", "bucket", [PARTITION_COLUMN])
    missing_drop_dates(spark, tables_dir).write.mode("overwrite").parquet(f"{table_root}/skipped")
    return read_tables(spark, f"{table_root}/published", "bucket", published_schema(contract))


def query_named_table(spark: SparkSession, tables_dir: str, database: str = "feed") -> DataFrame:
    """Publish every raw bucket's history as table ``video_advertisement`` of
    ``database`` and answer the saved top-ten query by that name."""
    uploads = drops.read_uploads(spark, tables_dir)
    rows = backfill_rows(uploads, load_contract(spark, tables_dir), run_time_text())
    publish_named(rows, database, "video_advertisement", f"{job_dir(spark, 'named')}/video_advertisement", [PARTITION_COLUMN])
    return spark.sql(
        f"SELECT video_title, views, channel_name FROM `{database}`.video_advertisement "
        "ORDER BY views DESC NULLS LAST, video_title NULLS LAST, channel_name NULLS LAST LIMIT 10"
    )


def ingest_daily_files(
    spark: SparkSession,
    raw_root: str,
    date_key: str | None,
    contract: T.StructType,
    table_root: str,
    processed_at: str | None = None,
    bind: str = "name",
    database: str = "feed",
    name: str = "video_advertisement",
) -> int:
    """The daily job over real files: validate the key, find the date's file
    under ``raw_root``, read it against the contract, stamp it and replace the
    table at ``table_root``, which SQL reads as ``database.name``. Zero rows
    are refused. Returns the number of rows and logs it."""
    from feedline.operators.conform import stamp
    from feedline.sources.files import find_dated_file, read_csv

    day = validate_date_key(date_key)
    path = find_dated_file(spark, raw_root, date_key)
    rows = stamp(read_csv(spark, path, contract, bind=bind), day, processed_at or run_time_text())
    records = publish_named(rows, database, name, table_root, [PARTITION_COLUMN])
    log.info("%s: %d records published as %s.%s", path, records, database, name)
    return records
