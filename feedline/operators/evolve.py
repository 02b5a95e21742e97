"""Schema evolution: add and delete source columns, validated in full
before anything is written.

A changeset is an ordered list of changes; each change sees the contract as
changed so far. The first change that fails decides the reason, checked in
this order:

``bad_action``  action not exactly ``add`` or ``delete``;
``bad_name``    name not matching ``[a-z][a-z0-9_]*``;
``reserved``    a metadata column (``partition_date``, ``processed_at``);
``exists``      add of a name already present, ignoring case;
``unknown``     delete of a name not present exactly;
``bad_type``    add with a type other than the supported ``...Type`` names;
``bad_anchor``  ``after`` neither null nor a present source column.

An add inserts a nullable column right after ``after`` (after the last
source column when null); a delete removes the column. Metadata columns
always follow the source columns.

Two forms share these rules: :func:`apply_changeset` checks one changeset on
the driver's ``StructType`` before a table is rewritten, and
:func:`fold_changes` is the same step as a Spark higher-order expression, so
whole tables of requested changes are assessed by Spark itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.contract import METADATA_COLUMNS, TYPE_NAMES, type_name

NAME_PATTERN = "[a-z][a-z0-9_]*"
ACTIONS = ("add", "delete")


@dataclass(frozen=True)
class Change:
    """One requested change: ``add`` a typed column (after ``after``) or
    ``delete`` one."""

    action: str
    column: str
    spark_type: str | None = None
    after: str | None = None


class ChangesetError(ValueError):
    """A changeset that fails validation; ``reason`` and the failing change."""

    def __init__(self, reason: str, index: int, change: Change):
        super().__init__(f"change {index + 1} ({change.action} {change.column!r}) rejected: {reason}")
        self.reason = reason
        self.index = index
        self.change = change


def change_reason(fields: list[tuple[str, str]], change: Change) -> str | None:
    """Why ``change`` cannot apply to the source ``fields``, or None."""
    names = [n for n, _ in fields]
    if change.action not in ACTIONS:
        return "bad_action"
    if not re.fullmatch(NAME_PATTERN, change.column):
        return "bad_name"
    if change.column in METADATA_COLUMNS:
        return "reserved"
    if change.action == "add" and change.column.lower() in {n.lower() for n in names}:
        return "exists"
    if change.action == "delete" and change.column not in names:
        return "unknown"
    if change.action == "add" and change.spark_type not in TYPE_NAMES:
        return "bad_type"
    if change.after is not None and change.after not in names:
        return "bad_anchor"
    return None


def _apply(fields: list[tuple[str, str]], change: Change) -> list[tuple[str, str]]:
    if change.action == "delete":
        return [f for f in fields if f[0] != change.column]
    at = len(fields) if change.after is None else [n for n, _ in fields].index(change.after) + 1
    return fields[:at] + [(change.column, change.spark_type)] + fields[at:]


def apply_changeset(contract: T.StructType, changes: list[Change]) -> T.StructType:
    """The contract after ``changes``; raises :class:`ChangesetError` on the
    first change that fails, before anything is touched."""
    fields = [(f.name, type_name(f.dataType)) for f in contract.fields]
    for index, change in enumerate(changes):
        reason = change_reason(fields, change)
        if reason is not None:
            raise ChangesetError(reason, index, change)
        fields = _apply(fields, change)
    return T.StructType([T.StructField(n, TYPE_NAMES[t], True) for n, t in fields])


def evolve_frame(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Project ``df`` onto an evolved contract: kept columns keep their
    values, added ones are typed nulls, deleted ones are gone; metadata
    columns present in ``df`` follow the source columns."""
    present = set(df.columns)
    source = [
        F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in contract.fields
    ]
    metadata = [F.col(c) for c in METADATA_COLUMNS if c in present]
    return df.select(*source, *metadata)


# The same rules as Spark expressions over a state struct
# ``{cols: array<{name, type}>, reason, failed}``.

def contract_array(contract: T.StructType) -> Column:
    """A contract as an ``array<struct<name, type>>`` literal."""
    return F.array(
        *[F.struct(F.lit(f.name).alias("name"), F.lit(type_name(f.dataType)).alias("type")) for f in contract.fields]
    )


def _step(state: Column, change: Column) -> Column:
    cols = state["cols"]
    names = F.transform(cols, lambda c: c["name"])
    lowered = F.transform(cols, lambda c: F.lower(c["name"]))
    action, name = change["action"], change["column_name"]
    spark_type, after = change["spark_type"], change["after_column"]
    reason = (
        F.when(~F.coalesce(action.isin(*ACTIONS), F.lit(False)), F.lit("bad_action"))
        .when(~F.coalesce(name.rlike(rf"^{NAME_PATTERN}\z"), F.lit(False)), F.lit("bad_name"))
        .when(name.isin(*METADATA_COLUMNS), F.lit("reserved"))
        .when((action == "add") & F.array_contains(lowered, F.lower(name)), F.lit("exists"))
        .when((action == "delete") & ~F.array_contains(names, name), F.lit("unknown"))
        .when((action == "add") & ~F.coalesce(spark_type.isin(*TYPE_NAMES), F.lit(False)), F.lit("bad_type"))
        .when(after.isNotNull() & ~F.coalesce(F.array_contains(names, after), F.lit(False)), F.lit("bad_anchor"))
    )
    at = F.when(after.isNull(), F.size(cols)).otherwise(F.array_position(names, after).cast("int"))
    added = F.concat(
        F.filter(cols, lambda c, i: i < at),
        F.array(F.struct(name.alias("name"), spark_type.alias("type"))),
        F.filter(cols, lambda c, i: i >= at),
    )
    removed = F.filter(cols, lambda c: c["name"] != name)
    applied = F.when(action == "add", added).otherwise(removed)
    failed = F.struct(cols.alias("cols"), reason.alias("reason"), change["change_id"].alias("failed"))
    passed = F.struct(
        applied.alias("cols"), F.lit(None).cast("string").alias("reason"), F.lit(None).cast("bigint").alias("failed")
    )
    return F.when(state["reason"].isNotNull(), state).when(reason.isNotNull(), failed).otherwise(passed)


def fold_changes(start: Column, changes: Column) -> Column:
    """Apply ``changes`` (an array of change structs sorted by ``change_id``
    with ``change_id, action, column_name, spark_type, after_column``) to the
    contract array ``start``. Returns ``{cols, reason, failed}``: the final
    columns, and the first failure's reason and change id (null if none)."""
    zero = F.struct(
        start.alias("cols"), F.lit(None).cast("string").alias("reason"), F.lit(None).cast("bigint").alias("failed")
    )
    return F.aggregate(changes, zero, _step)
