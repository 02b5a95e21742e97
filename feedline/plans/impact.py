"""What a requested schema change would do to the published values.

Deleting a column loses its values, giving it another type loses those that
don't fit, and adding one may bring in values that drops already carry. All of
this is known before anyone approves the change: the current drops are read
once, and each column's values are counted under every type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.contract import TYPE_NAMES, load_contract
from feedline.functions import csvtext
from feedline.operators.evolve import contract_array
from feedline.plans.schema import accepted_contracts
from feedline.sources import drops


def changed_columns(contracts: DataFrame, before: Column) -> DataFrame:
    """The columns in which each contract (``changeset_id``, ``cols``) differs
    from ``before`` in presence or type: ``column_name``, ``type_before`` and
    ``type_after``, null where the column is absent."""

    def type_in(cols: Column) -> Column:
        return F.get(F.filter(cols, lambda c: c["name"] == F.col("column_name")), F.lit(0))["type"]

    names = F.array_union(F.transform("before", lambda c: c["name"]), F.transform("cols", lambda c: c["name"]))
    listed = contracts.withColumn("before", before).select("*", F.explode(names).alias("column_name"))
    typed = listed.select(
        "changeset_id", "column_name", type_in(F.col("before")).alias("type_before"), type_in(F.col("cols")).alias("type_after")
    )
    return typed.where(~F.col("type_before").eqNullSafe(F.col("type_after")))


def values_by_type(parsed: DataFrame, columns: DataFrame) -> DataFrame:
    """For each header name in ``columns`` (``header_name``), how many values of
    the parsed drops are filled when read as each type: ``values``, a map from
    type name to count. Each file sends one row for each such column."""
    at = F.transform("header", lambda name, i: F.struct(csvtext.normalize_name(name).alias("header_name"), (i + 1).alias("at")))
    found = parsed.select("records", F.explode(at).alias("column")).select("records", "column.*")
    found = found.join(columns, "header_name", "left_semi")
    texts = F.transform(
        F.slice("records", 2, F.size("records")), lambda r: csvtext.field_at(csvtext.split_fields(r), F.col("at"))
    )
    # The one-row generator keeps the split from being repeated for each type.
    split = found.select("header_name", F.explode(F.array(texts)).alias("texts"))

    def filled(kind: T.DataType) -> Column:
        return F.sum(F.size(F.filter("texts", lambda text: csvtext.typed(text, kind).isNotNull())))

    counts = [part for name, kind in TYPE_NAMES.items() for part in (F.lit(name), filled(kind))]
    return split.groupBy("header_name").agg(F.create_map(*counts).alias("values"))


def changeset_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each acceptable changeset and column that it adds, deletes or gives
    another type: the published values before and after it. Nothing is
    published or changed."""
    contract = load_contract(spark, tables_dir)
    changed = changed_columns(accepted_contracts(spark, tables_dir), contract_array(contract))
    changed = changed.withColumn("header_name", F.lower("column_name"))
    current = drops.current_drops(drops.read_uploads(spark, tables_dir), contract)
    values = values_by_type(drops.parse_uploads(current.select("content")), changed.select("header_name").distinct())

    def count(kind: str) -> Column:
        return F.coalesce(F.try_element_at("values", F.col(kind)), F.lit(0)).cast("bigint")

    change = F.when(F.col("type_before").isNull(), "added").when(F.col("type_after").isNull(), "deleted").otherwise("retyped")
    return changed.join(values, "header_name", "left").select(
        "changeset_id",
        "column_name",
        change.alias("change"),
        count("type_before").alias("values_before"),
        count("type_after").alias("values_after"),
    )
