"""Conform a DataFrame to a contract and stamp it with run metadata."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.contract import PARTITION_COLUMN, PROCESSED_COLUMN


def fill_missing_columns(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Add each contract column the frame lacks as a typed null; row count kept."""
    present = {c.lower() for c in df.columns}
    missing = {f.name: F.lit(None).cast(f.dataType) for f in contract.fields if f.name.lower() not in present}
    return df.withColumns(missing) if missing else df


def project_contract(df: DataFrame, contract: T.StructType, extra: list[str] | None = None) -> DataFrame:
    """Exactly the contract's columns, in its order (then ``extra``)."""
    return df.select(*[F.col(f.name) for f in contract.fields], *(extra or []))


def conform(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Fill absent columns with typed nulls, then keep the contract's columns."""
    return project_contract(fill_missing_columns(df, contract), contract)


def stamp(df: DataFrame, partition_date: date | str | Column, processed_at: str | Column) -> DataFrame:
    """Append ``partition_date`` (a date) and ``processed_at`` (text), the
    same on every row of a run; source columns are left untouched."""
    if isinstance(partition_date, Column):
        day = partition_date.cast("date")
    else:
        day = F.lit(str(partition_date)).cast("date")
    processed = processed_at if isinstance(processed_at, Column) else F.lit(processed_at)
    return df.withColumns({PARTITION_COLUMN: day, PROCESSED_COLUMN: processed.cast("string")})
