"""Compare two tables as multisets of rows.

Both sides are unioned with a side marker and grouped on every compared
column, so one aggregation (with map-side combine) counts each distinct row on
both sides; no join is needed. Grouping treats null as equal to null, NaN as
equal to NaN and -0.0 as 0.0, and text compares exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff(actual: DataFrame, expected: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose counts differ: ``side`` ('unexpected' when the actual table
    has more copies, else 'missing'), ``n`` (the difference), then ``columns``."""
    tagged = actual.select(*columns, F.lit(1).alias("_a"), F.lit(0).alias("_e")).unionByName(
        expected.select(*columns, F.lit(0).alias("_a"), F.lit(1).alias("_e"))
    )
    counts = tagged.groupBy(*columns).agg(F.sum("_a").alias("_a"), F.sum("_e").alias("_e"))
    return counts.where(F.col("_a") != F.col("_e")).select(
        F.when(F.col("_a") > F.col("_e"), "unexpected").otherwise("missing").alias("side"),
        F.abs(F.col("_a") - F.col("_e")).cast("bigint").alias("n"),
        *columns,
    )


def successive_changes(rows: DataFrame, version: str, following: str, columns: list[str]) -> DataFrame:
    """How each version of a table differs from the one before it.

    ``rows`` holds the rows of all versions; ``version`` says which one a row
    belongs to and ``following`` which one replaces that (null for the last).
    Each row counts for its own version and against the next, so one
    aggregation compares all versions at once. Returns ``version``, ``change``
    ('insert' or 'delete'), ``n`` and ``columns`` where counts differ.
    """
    sides = F.array(F.struct(F.col(version).alias("v"), F.lit(1).alias("n")), F.struct(F.col(following).alias("v"), F.lit(-1).alias("n")))
    sided = rows.select(*columns, F.explode(sides).alias("_side")).where("_side.v IS NOT NULL")
    counts = sided.groupBy(F.col("_side.v").alias(version), *columns).agg(F.sum("_side.n").alias("_n"))
    return counts.where("_n != 0").select(
        version, F.when(F.col("_n") > 0, "insert").otherwise("delete").alias("change"), F.abs("_n").alias("n"), *columns
    )


def apply_changes(rows: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` after ``changes`` (``change``, ``n`` and ``columns``), in any
    order. Deleting more copies than there are is an error."""
    signed = F.when(F.col("change") == "insert", F.col("n")).otherwise(-F.col("n"))
    counts = rows.select(*columns, F.lit(1).cast("long").alias("_n")).unionByName(changes.select(*columns, signed.alias("_n")))
    left = counts.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    copies = F.when(F.col("_n") > 0, F.sequence(F.lit(1).cast("long"), F.col("_n"))).otherwise(
        F.raise_error(F.lit("the changes delete rows that the table doesn't have"))
    )
    return left.select(*columns, F.explode(copies).alias("_copy")).drop("_copy")
