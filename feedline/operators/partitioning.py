"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a small input over the cluster before heavy per-row work.

    A landing log with few, large rows (whole files) can arrive as one
    partition; parsing it would then run in one task. When the input has fewer
    partitions than the default parallelism, rows are dealt round-robin; a
    large input, which already has many partitions, is left as it is.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input as it is.
        return df
    return df if current >= target else df.repartition(target)
