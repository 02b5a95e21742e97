"""Schema change requests (``schema_changes``) against the declared
contracts (``contract_fields``), and evolving the published table.

Changesets are checked by Spark: the changes of each changeset are gathered
in ``change_id`` order (a changeset is one request, a few changes) and folded
with :func:`feedline.operators.evolve.fold_changes`. The history of versions
is a fold over all changesets in request order; it is inherently sequential,
and its size is the number of schema requests, not of data.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.contract import METADATA_COLUMNS, PARTITION_COLUMN, TYPE_NAMES, contract_rows, load_contract, published_schema, type_name
from feedline.functions import csvtext
from feedline.operators.evolve import NAME_PATTERN, Change, apply_changeset, contract_array, evolve_frame, fold_changes
from feedline.session import job_dir
from feedline.sinks.tables import path_exists, read_published, replace_table
from feedline.sources import drops
from feedline.sources.tables import read_table

_CHANGE = ["change_id", "action", "column_name", "spark_type", "after_column"]


def _changesets(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes = read_table(spark, tables_dir, "schema_changes")
    return changes.groupBy("changeset_id").agg(
        F.min("requested_at").alias("requested_at"),
        F.array_sort(F.collect_list(F.struct(*_CHANGE))).alias("changes"),
    )


def _assessed(spark: SparkSession, tables_dir: str) -> DataFrame:
    contract = load_contract(spark, tables_dir)
    sets = _changesets(spark, tables_dir)
    return sets.withColumn("_result", fold_changes(contract_array(contract), F.col("changes")))


def validate_changesets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested changeset accepted, or rejected with its first reason."""
    assessed = _assessed(spark, tables_dir)
    return assessed.select(
        "changeset_id",
        F.size("changes").cast("int").alias("changes"),
        F.col("_result.reason").isNull().alias("accepted"),
        F.col("_result.reason").alias("reason"),
        F.col("_result.failed").alias("failed_change_id"),
    )


def _explode_contract(df: DataFrame, cols: str, keep: list[str]) -> DataFrame:
    rows = df.select(*keep, F.posexplode(cols).alias("_pos", "_f"))
    return rows.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_f.name").alias("field_name"),
        F.col("_f.type").alias("spark_type"),
    )


def accepted_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns (``cols``, an array of name and type) that each acceptable
    changeset makes from the current contract."""
    assessed = _assessed(spark, tables_dir).where(F.col("_result.reason").isNull())
    return assessed.select("changeset_id", F.col("_result.cols").alias("cols"))


def evolve_changeset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract each accepted changeset makes from the current one."""
    return _explode_contract(accepted_contracts(spark, tables_dir), "cols", ["changeset_id"])


def changeset_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract version, applying accepted changesets one after
    another in request order, each assessed against the version before it."""
    contract = load_contract(spark, tables_dir)
    sets = _changesets(spark, tables_dir)
    ordered = sets.agg(F.array_sort(F.collect_list(F.struct("requested_at", "changeset_id", "changes"))).alias("sets"))
    start = contract_array(contract)
    version_type = "struct<version:int,changeset_id:bigint,cols:array<struct<name:string,type:string>>>"
    zero = F.struct(
        start.alias("cols"),
        F.array(
            F.struct(F.lit(0).alias("version"), F.lit(None).cast("bigint").alias("changeset_id"), start.alias("cols"))
        )
        .cast(f"array<{version_type}>")
        .alias("versions"),
    )

    def step(state, changeset):
        result = fold_changes(state["cols"], changeset["changes"])
        accepted = result["reason"].isNull()
        version = F.struct(
            F.size(state["versions"]).cast("int").alias("version"),
            changeset["changeset_id"].alias("changeset_id"),
            result["cols"].alias("cols"),
        )
        return F.when(
            accepted,
            F.struct(result["cols"].alias("cols"), F.concat(state["versions"], F.array(version)).alias("versions")),
        ).otherwise(state)

    history = ordered.select(F.explode(F.aggregate("sets", zero, step)["versions"]).alias("v"))
    return _explode_contract(history.select("v.*"), "cols", ["version", "changeset_id"])


def contract_versions(spark: SparkSession, tables_dir: str) -> list[tuple[int | None, T.StructType]]:
    """Every contract version with the time from which it holds, as
    microseconds since 1970 (None for the first). Versions are as few as the
    requested changesets."""
    times = _changesets(spark, tables_dir).select("changeset_id", F.unix_micros("requested_at").alias("since"))
    rows = changeset_history(spark, tables_dir).join(times, "changeset_id", "left").orderBy("version", "position").collect()
    since = {row.version: row.since for row in rows}
    return [
        (time, T.StructType([T.StructField(r.field_name, TYPE_NAMES[r.spark_type]) for r in rows if r.version == version]))
        for version, time in since.items()
    ]


def contract_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of declared contracts compared column by column."""
    rows = contract_rows(read_table(spark, tables_dir, "contract_fields")).select(
        "contract_name", "field_name", "position", "spark_type"
    )
    # Pairs of contract names a < b, built from the sorted list of names (a
    # few declared contracts) with array functions rather than a self-join.
    names = rows.agg(F.array_sort(F.collect_set("contract_name")).alias("n"))
    pair_list = F.flatten(
        F.transform(
            "n",
            lambda a, i: F.transform(
                F.filter("n", lambda b, j: j > i), lambda b: F.struct(a.alias("contract_a"), b.alias("contract_b"))
            ),
        )
    )
    pairs = names.select(F.explode(pair_list).alias("p")).select("p.*")
    side_a = rows.select(
        F.col("contract_name").alias("contract_a"),
        "field_name",
        F.col("position").alias("position_a"),
        F.col("spark_type").alias("type_a"),
    )
    side_b = rows.select(
        F.col("contract_name").alias("contract_b"),
        "field_name",
        F.col("position").alias("position_b"),
        F.col("spark_type").alias("type_b"),
    )
    left = pairs.join(side_a, "contract_a")
    right = pairs.join(side_b, "contract_b")
    both = left.join(right, ["contract_a", "contract_b", "field_name"], "full")
    status = (
        F.when(F.col("position_b").isNull(), "only_a")
        .when(F.col("position_a").isNull(), "only_b")
        .when(F.col("type_a") != F.col("type_b"), "type_changed")
        .when(F.col("position_a") != F.col("position_b"), "moved")
        .otherwise("same")
    )
    return both.select(
        "contract_a",
        "contract_b",
        "field_name",
        status.alias("status"),
        F.col("position_a").cast("int"),
        "type_a",
        F.col("position_b").cast("int"),
        "type_b",
    )


def contract_version_rows(spark: SparkSession, contract: T.StructType, version: int) -> DataFrame:
    """A contract as rows ``version, position, field_name, spark_type``."""
    rows = [(version, i + 1, f.name, type_name(f.dataType)) for i, f in enumerate(contract.fields)]
    return spark.createDataFrame(rows, "version int, position int, field_name string, spark_type string")


def evolve_table(
    spark: SparkSession,
    published: DataFrame,
    contract: T.StructType,
    changes: list[Change],
    table_root: str,
) -> tuple[DataFrame, T.StructType]:
    """Validate ``changes`` in full, rewrite the published table under the new
    contract (partitioned by date, as before) and record the contract
    version. Nothing is written when validation fails."""
    evolved = apply_changeset(contract, changes)
    # One shuffle by date writes a few files for each date instead of one for each task and date.
    rows = evolve_frame(published, evolved).hint("rebalance", PARTITION_COLUMN)
    replace_table(rows, f"{table_root}/table", partition_by=[PARTITION_COLUMN])
    contract_version_rows(spark, evolved, next_version(spark, f"{table_root}/contracts")).write.mode("append").parquet(f"{table_root}/contracts")
    return read_published(spark, f"{table_root}/table", published_schema(evolved)), evolved


def next_version(spark: SparkSession, contracts: str) -> int:
    """One more than the highest version recorded in a folder of contracts."""
    if not path_exists(spark, contracts):
        return 1
    return 1 + (spark.read.parquet(contracts).agg(F.max("version")).first()[0] or 0)


def _evolve_published(spark: SparkSession, tables_dir: str, changes: list[Change], name: str) -> DataFrame:
    contract = load_contract(spark, tables_dir)
    published = read_table(spark, tables_dir, "video_ads")
    df, _ = evolve_table(spark, published, contract, changes, job_dir(spark, name))
    return df


def evolve_add_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add ``comment_count`` (LongType) after ``likes`` to the published table."""
    return _evolve_published(spark, tables_dir, [Change("add", "comment_count", "LongType", "likes")], "evolve_add")


def evolve_drop_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete ``video_duration_minutes`` from the contract and the table."""
    return _evolve_published(spark, tables_dir, [Change("delete", "video_duration_minutes")], "evolve_drop")


def evolve_published_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One changeset: add ``ad_slot`` (StringType) at the end and delete
    ``video_duration_minutes``, then rewrite the table."""
    changes = [Change("add", "ad_slot", "StringType"), Change("delete", "video_duration_minutes")]
    return _evolve_published(spark, tables_dir, changes, "evolve_changeset")


def propose_new_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns that drops already carry but the contract lacks, each with
    the narrowest type (LongType, DoubleType, StringType) under which all its
    values are valid.

    Only files whose header names a contract column and no column twice take
    part, so a file without a header proposes nothing. Each file sends one row
    for each such column: how many values are filled, and how many are valid
    under each type. Adding these up gives the type for all files, whatever
    their number and order.
    """
    contract = load_contract(spark, tables_dir)
    uploads = drops.read_uploads(spark, tables_dir).select("file_id", "uploaded_at", "content")
    parsed = drops.parse_uploads(uploads, contract)
    matched = F.greatest(F.lit(0), *[F.col(f"_at_{name}") for name in contract.names]) > 0
    known = F.array(*[F.lit(name.lower()) for name in contract.names])
    extra = F.filter(
        F.transform("header", lambda h, i: F.struct((i + 1).alias("at"), h.alias("name"))),
        lambda h: ~F.array_contains(known, csvtext.normalize_name(h["name"])),
    )
    found = parsed.where(matched & ~F.col("duplicate_header")).select("uploaded_at", "records", F.explode(extra).alias("column"))

    trimmed = F.regexp_replace("column.name", r"^\s+|\s+\z", "")
    name = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    values = F.transform(F.slice("records", 2, F.size("records")), lambda r: csvtext.field_at(csvtext.split_fields(r), F.col("column.at")))
    filled = found.select("uploaded_at", name.alias("column_name"), F.explode(F.array(F.filter(values, lambda v: v != ""))).alias("values"))
    filled = filled.where(F.col("column_name").rlike(rf"^{NAME_PATTERN}\z") & ~F.col("column_name").isin(*METADATA_COLUMNS))

    def valid(kind: T.DataType) -> Column:
        return F.sum(F.size(F.filter("values", lambda v: csvtext.typed(v, kind).isNotNull())))

    total = filled.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.size("values")).alias("filled"),
        F.min("uploaded_at").alias("first_seen"),
        valid(T.LongType()).alias("longs"),
        valid(T.DoubleType()).alias("doubles"),
    )
    kind = (
        F.when(F.col("filled") == 0, "StringType")
        .when(F.col("longs") == F.col("filled"), "LongType")
        .when(F.col("doubles") == F.col("filled"), "DoubleType")
        .otherwise("StringType")
    )
    return total.select("column_name", kind.alias("spark_type"), "files", "filled", "first_seen")
