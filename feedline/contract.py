"""Schema contracts: the declared, ordered source columns of a feed.

A contract is a plain ``StructType`` of nullable fields. The published table
adds two metadata columns after the source columns: ``partition_date`` (the
date of the drop) and ``processed_at`` (the run's time as text).

Contracts are configuration, a handful of rows per contract, so loading one
onto the driver as a ``StructType`` is the normal way to pass it to jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.sources.tables import read_table

PARTITION_COLUMN = "partition_date"
PROCESSED_COLUMN = "processed_at"
METADATA_COLUMNS = (PARTITION_COLUMN, PROCESSED_COLUMN)

# Type names a changeset may use for an added column, as Spark spells them.
TYPE_NAMES = {
    "StringType": T.StringType(),
    "LongType": T.LongType(),
    "DoubleType": T.DoubleType(),
    "IntegerType": T.IntegerType(),
    "BooleanType": T.BooleanType(),
    "DateType": T.DateType(),
    "TimestampType": T.TimestampType(),
}

# The feed's own contract, for callers that have no contract table at hand.
VIDEO_ADS = T.StructType(
    [
        T.StructField("video_title", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("channel_subscribers", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("video_duration_minutes", T.DoubleType()),
        T.StructField("video_category", T.StringType()),
    ]
)


def type_name(data_type: T.DataType) -> str:
    """The ``...Type`` name of a Spark type, as contracts spell it."""
    for name, known in TYPE_NAMES.items():
        if known == data_type:
            return name
    return type(data_type).__name__


def contract_rows(contract_fields: DataFrame) -> DataFrame:
    """Contract rows with copies removed: one row per contract and position."""
    return contract_fields.dropDuplicates(["contract_name", "position"])


def load_contract(spark: SparkSession, tables_dir: str, name: str = "video_ads") -> T.StructType:
    """Load contract ``name`` from the ``contract_fields`` table as a StructType."""
    # A contract is a handful of rows: gather them and drop repeated
    # positions (copies) here rather than with a shuffle.
    found = (
        read_table(spark, tables_dir, "contract_fields")
        .where(F.col("contract_name") == name)
        .select("position", "field_name", "spark_type", "nullable")
        .collect()
    )
    rows = sorted({row.position: row for row in found}.values(), key=lambda row: row.position)
    if not rows:
        raise ValueError(f"no contract named {name!r}")
    fields = []
    for row in rows:
        if row.spark_type not in TYPE_NAMES:
            raise ValueError(f"contract {name!r} uses unknown type {row.spark_type!r}")
        fields.append(T.StructField(row.field_name, TYPE_NAMES[row.spark_type], bool(row.nullable)))
    return T.StructType(fields)


def published_schema(contract: T.StructType) -> T.StructType:
    """The published table's schema: the source columns, then the metadata."""
    return T.StructType(
        list(contract.fields)
        + [
            T.StructField(PARTITION_COLUMN, T.DateType()),
            T.StructField(PROCESSED_COLUMN, T.StringType()),
        ]
    )
