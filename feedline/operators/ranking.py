"""Top-k, globally and per group.

Global top-k is ``orderBy(...).limit(k)``, which Spark runs as
``TakeOrderedAndProject``: every task keeps its own k best rows and only
those meet on one task. Per-group top-k is ``row_number() <= k`` over a
window; Spark adds a partial ``WindowGroupLimit`` before the shuffle, so each
map task sends at most k rows per group and a hot group stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k(df: DataFrame, order: list[Column], k: int, rank: str | None = None) -> DataFrame:
    """The first ``k`` rows under ``order``; with ``rank``, numbered 1..k."""
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    # The window sees only the k rows kept by the limit.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window).cast("int")).where(F.col(rank) <= k)
