"""Expose Parquet files that already exist as a catalog table, in place.

The table is declared with a column list. Declared columns that the files
lack read as null; a declared type that differs from the stored one (a long
declared where a double is stored, as an old table definition may do) is read
as stored and cast to the declared type with ``try_cast`` in a view, because
the Parquet reader cannot convert between them. Partition folders are
registered with ``recoverPartitions`` so the scan sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_parquet_table(
    spark: SparkSession,
    name: str,
    location: str,
    declared: T.StructType,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Register ``location`` as external table ``<name>_files`` and a view
    ``name`` with exactly the ``declared`` columns; returns the view."""
    partition_by = list(partition_by or [])
    stored = {f.name: f.dataType for f in spark.read.parquet(location).schema.fields}
    table_fields = []
    for field in declared.fields:
        if field.name in partition_by:
            continue
        table_fields.append(T.StructField(field.name, stored.get(field.name, field.dataType)))
    for column in partition_by:
        table_fields.append(T.StructField(column, stored.get(column, T.StringType())))
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in table_fields)
    files_table = f"{name}_files"
    spark.sql(f"DROP TABLE IF EXISTS {_quote(files_table)}")
    partitioned = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE {_quote(files_table)} ({columns}) USING parquet{partitioned} LOCATION '{location}'"
    )
    if partition_by:
        spark.catalog.recoverPartitions(files_table)
    types = {f.name: f.dataType for f in table_fields}
    view = spark.table(files_table).select(
        *[
            (F.col(f.name) if types[f.name] == f.dataType else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in declared.fields
        ]
    )
    view.createOrReplaceTempView(name)
    return spark.table(name)
