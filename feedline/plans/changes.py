"""What each upload changes in the published history.

Consumers of the published table can follow its corrections row by row instead
of reading whole dates again. An upload that replaces a date is compared with
the one before it as multisets of rows: rows that come more often are inserts,
rows that come less often are deletes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.contract import PARTITION_COLUMN, load_contract
from feedline.operators.compare import successive_changes
from feedline.sources import drops


def published_versions(uploads: DataFrame) -> DataFrame:
    """Every upload that replaces a date of its bucket's table: ``file_id``,
    ``bucket``, ``partition_date`` and ``next_file_id``, the upload that
    replaces it in turn (null for the current one). Only ids are sorted, so a
    path with many versions stays light."""
    parsed = drops.root_drops(drops.parse_uploads(uploads.select("file_id", "bucket", "object_key", "uploaded_at", "content")))
    order = Window.partitionBy("bucket", PARTITION_COLUMN).orderBy("uploaded_at", "file_id")
    light = parsed.where(drops.publishable(parsed)).select("file_id", "bucket", PARTITION_COLUMN, "uploaded_at")
    return light.withColumn("next_file_id", F.lead("file_id").over(order)).drop("uploaded_at")


def upload_changes(uploads: DataFrame, contract: T.StructType) -> DataFrame:
    """The row changes of every upload in ``uploads``; see
    :func:`published_change_feed`."""
    versions = published_versions(uploads)
    files = uploads.select("file_id", "content").join(versions, "file_id")
    rows = drops.published_rows(files, contract, "", keep=["file_id", "next_file_id", "bucket"])
    return successive_changes(rows, "file_id", "next_file_id", ["bucket", PARTITION_COLUMN, *contract.names]).select(
        "file_id", "bucket", PARTITION_COLUMN, "change", "n", *contract.names
    )


def published_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row changes that each upload makes to the published history: for
    each distinct row whose count changes, ``change`` ('insert' or 'delete')
    and by how much (``n``). An upload that brings the same rows again, in any
    order, changes nothing. :func:`feedline.operators.compare.apply_changes`
    applies them to a copy of the table."""
    return upload_changes(drops.read_uploads(spark, tables_dir), load_contract(spark, tables_dir))
