"""Pick one row per group by a sort order, with partial aggregation.

``first_by`` turns "the first row of each group under ORDER BY ..." into a
``min`` over a struct whose fields encode the order. ``min`` combines on the
map side, so a group holding a third of all rows costs one small buffer per
task instead of one huge sort in one task, which a window would need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Key:
    """One sort key: a column, its direction, and where nulls go."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def _encode(key: Key, data_type: T.DataType) -> list[Column]:
    c = F.col(key.column)
    # Nulls first or last: a flag that sorts the null rows to the chosen end.
    flag = c.isNull() if key.nulls_last else c.isNotNull()
    if not key.descending:
        return [flag, c]
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return [flag, F.bitwise_not(c)]
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        # Spark orders NaN above every number, so descending puts it first.
        return [flag, ~F.isnan(c), -c]
    if isinstance(data_type, T.DateType):
        return [flag, F.bitwise_not(F.unix_date(c))]
    if isinstance(data_type, T.TimestampType):
        return [flag, F.bitwise_not(F.unix_micros(c))]
    raise TypeError(f"descending order on {data_type.simpleString()} is not supported by first_by")


def first_by(df: DataFrame, group: list[str], order: list[Key], payload: list[str]) -> DataFrame:
    """The first row of each group under ``order``: ``group`` columns plus
    ``payload`` columns of that row. Ties left by ``order`` go to the
    smallest payload."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for i, key in enumerate(order):
        for j, part in enumerate(_encode(key, types[key.column])):
            fields.append(part.alias(f"_k{i}_{j}"))
    packed = F.struct(*fields, F.struct(*[F.col(p) for p in payload]).alias("_row"))
    picked = df.groupBy(*group).agg(F.min(packed).alias("_first"))
    return picked.select(*group, *[F.col(f"_first._row.{p}").alias(p) for p in payload])
