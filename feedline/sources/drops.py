"""Uploads of daily drops, parsed against a contract.

An *upload* is one row of the landing log (``feed_files``): ``file_id``,
``bucket``, ``object_key``, ``uploaded_at``, ``size_bytes`` and the whole
file as ``content``. Parsing works in two levels so that nothing is shuffled
that need not be:

* file level (:func:`parse_uploads`): the records of each file, its header,
  its record count and whether the header names a column twice. One row per
  upload, computed where the upload is read;
* record level (:func:`explode_records`): one row per data record with its
  number, source text and fields, generated from the file row in the same task.

Binding a record to the contract works by position (as Spark's CSV reader
does with a schema: field ``i`` fills column ``i``) or by name (header names
match contract columns ignoring case and surrounding spaces; other header
columns are dropped; absent contract columns are null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.contract import PARTITION_COLUMN, PROCESSED_COLUMN
from feedline.functions import csvtext
from feedline.functions.dates import drop_date_of
from feedline.operators.partitioning import spread
from feedline.sources.tables import read_table

UPLOAD_COLUMNS = ["file_id", "bucket", "object_key", "uploaded_at", "size_bytes", "content"]


def read_uploads(spark, tables_dir: str) -> DataFrame:
    """The landing log (``feed_files``), spread over the cluster when it
    arrives in fewer partitions than there are cores: each row is a whole
    file, and parsing is the heavy part of every job that reads it."""
    return spread(read_table(spark, tables_dir, "feed_files"))


def parse_uploads(uploads: DataFrame, contract: T.StructType | None = None) -> DataFrame:
    """Add file-level parse columns to each upload.

    ``records`` (source text of every record, header first), ``header`` (its
    field values), ``n_records`` (data records after the header),
    ``duplicate_header`` (a header name given twice, ignoring case and
    surrounding spaces) and, with a contract, ``_at_<column>``: the 1-based
    header position bound to each contract column, 0 when absent.
    """
    # The records come out of a one-row generator so that they are computed
    # once per file: Catalyst substitutes projected expressions into later
    # filters, which would otherwise rerun the regular expression over the
    # whole file once for each reference.
    parsed = uploads.select("*", F.explode(F.array(csvtext.split_records("content"))).alias("records"))
    header = F.when(F.size("records") > 0, csvtext.split_fields(F.col("records")[0])).otherwise(
        F.array().cast("array<string>")
    )
    parsed = parsed.withColumns(
        {
            "header": header,
            "n_records": F.greatest(F.size("records") - 1, F.lit(0)),
        }
    )
    names = F.transform("header", csvtext.normalize_name)
    parsed = parsed.withColumn("_names", names).withColumn(
        "duplicate_header", F.size("_names") != F.size(F.array_distinct("_names"))
    )
    if contract is not None:
        parsed = parsed.withColumns(
            {
                f"_at_{field.name}": F.array_position("_names", field.name.lower()).cast("int")
                for field in contract.fields
            }
        )
    return parsed.drop("_names")


def publishable(parsed: DataFrame) -> Column:
    """A drop the daily job publishes: some data record and no repeated header name."""
    return (parsed["n_records"] > 0) & ~parsed["duplicate_header"]


def explode_records(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per data record: ``record_no`` (1 = first data record), ``raw``
    (source text without its line ending), ``fields`` (values) and
    ``n_fields``; plus the columns named in ``keep`` and the header bindings."""
    keep = list(keep or [])
    bound = [c for c in parsed.columns if c.startswith("_at_")]
    carried = keep + [c for c in bound if c not in keep] + ["header"]
    data = F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0)))
    # Each record is split into fields inside the generator, so ``fields`` is
    # a column of the generated rows and filters on it never repeat the split.
    split = F.transform(data, lambda r: F.struct(r.alias("raw"), csvtext.split_fields(r).alias("fields")))
    rows = parsed.select(*carried, F.posexplode(split).alias("_pos", "_rec"))
    return rows.select(
        *carried,
        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        F.col("_rec.raw").alias("raw"),
        F.col("_rec.fields").alias("fields"),
    ).withColumn("n_fields", F.size("fields"))


def bind_by_position(records: DataFrame, contract: T.StructType) -> list[Column]:
    """Contract columns from fields by position: field ``i`` fills column ``i``."""
    return [
        csvtext.typed(csvtext.field_at("fields", i + 1), field.dataType).alias(field.name)
        for i, field in enumerate(contract.fields)
    ]


def raw_by_name(contract: T.StructType) -> dict[str, Column]:
    """Each contract column's field text as bound by header name (null if absent)."""
    return {
        field.name: F.when(F.col(f"_at_{field.name}") > 0, csvtext.field_at("fields", F.col(f"_at_{field.name}")))
        for field in contract.fields
    }


def bind_by_name(records: DataFrame, contract: T.StructType) -> list[Column]:
    """Contract columns from fields by header name (see :func:`parse_uploads`)."""
    raw = raw_by_name(contract)
    return [csvtext.typed(raw[field.name], field.dataType).alias(field.name) for field in contract.fields]


def root_drops(parsed_or_uploads: DataFrame) -> DataFrame:
    """Uploads named ``sns_advertisement_<K>.csv`` at a bucket's root with K a
    real date, with that date as ``partition_date``."""
    dated = parsed_or_uploads.withColumn(PARTITION_COLUMN, drop_date_of("object_key"))
    return dated.where(F.col(PARTITION_COLUMN).isNotNull())


def current_drops(uploads: DataFrame, contract: T.StructType) -> DataFrame:
    """For each bucket and date, the upload that the backfill publishes: the
    latest (then larger ``file_id``) publishable upload of the date's root path.

    Returns the uploads' own rows with ``partition_date``. The choice is an
    aggregation over a light file summary (partial aggregation, so a hot path
    cannot overload one task), and the winners select the heavy rows through a
    semi-join, which adaptive execution turns into a broadcast when the winner
    list is small.
    """
    summary = root_drops(parse_uploads(uploads.select(*UPLOAD_COLUMNS), contract))
    summary = summary.where(publishable(summary))
    winners = summary.groupBy("bucket", PARTITION_COLUMN).agg(
        F.max(F.struct("uploaded_at", "file_id"))["file_id"].alias("file_id")
    )
    return uploads.join(winners.select("file_id", PARTITION_COLUMN), "file_id", "inner")


def published_rows(
    uploads: DataFrame,
    contract: T.StructType,
    processed_at: str | Column,
    keep: list[str] | None = None,
) -> DataFrame:
    """Rows of the given uploads bound by name and stamped: the contract
    columns, ``partition_date`` (must be a column of ``uploads``) and
    ``processed_at``; ``keep`` names columns to put first."""
    return stamped_rows(parse_uploads(uploads, contract), contract, processed_at, keep)


def stamped_rows(
    parsed: DataFrame,
    contract: T.StructType,
    processed_at: str | Column,
    keep: list[str] | None = None,
) -> DataFrame:
    """:func:`published_rows` for uploads already parsed with the contract."""
    keep = list(keep or [])
    records = explode_records(parsed, keep=keep + [PARTITION_COLUMN])
    stamp = processed_at if isinstance(processed_at, Column) else F.lit(processed_at)
    return records.select(
        *keep,
        *bind_by_name(records, contract),
        F.col(PARTITION_COLUMN),
        stamp.cast("string").alias(PROCESSED_COLUMN),
    )
