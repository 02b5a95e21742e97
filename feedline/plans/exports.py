"""Jobs that write results: exports, the quarantine table and the legacy
external table over published files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedline.contract import load_contract
from feedline.plans.drops import quarantine_bad_rows as quarantine_rows
from feedline.plans.published import top_videos
from feedline.session import job_dir
from feedline.sinks.external import register_parquet_table
from feedline.sinks.tables import export_csv, read_exported_csv, read_published, replace_table


def export_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the top-videos result as CSV with a header in a new results
    folder and return what reads back from it."""
    result = top_videos(spark, tables_dir)
    folder = export_csv(result, f"{job_dir(spark, 'results')}/top_videos")
    return read_exported_csv(spark, folder, result.schema)


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the malformed records of the published drops to their own
    table and return that table."""
    root = f"{job_dir(spark, 'quarantine')}/bad_rows"
    rows = quarantine_rows(spark, tables_dir)
    # A feed with no malformed record publishes an empty table, schema kept.
    replace_table(rows, root, allow_empty=True)
    return read_published(spark, root, rows.schema)


def register_legacy_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expose the published Parquet files as an external table under the old
    declared column list (``video_ads_legacy_parquet``) and scan them in place."""
    declared = load_contract(spark, tables_dir, "video_ads_legacy_parquet")
    files = f"{tables_dir.rstrip('/')}/video_ads.parquet"
    return register_parquet_table(spark, "video_ads_legacy", files, declared).select(*declared.names)
