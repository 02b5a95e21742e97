"""Groups of rows inside tasks, and connected components across them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.storage import kept_table


#: Rows that a task holds arrays for at once.
PART_ROWS = 2000


def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work that takes much more memory
    than the rows themselves."""
    for batch in batches:
        for start in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(start, PART_ROWS)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Neighbouring rows with the same first ``keys`` columns, for partitions
    that are sorted by them: the key and the rest of each row."""
    last, rows = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[:keys] != last:
                if rows:
                    yield last, rows
                last, rows = row[:keys], []
            rows.append(row[keys:])
    if rows:
        yield last, rows


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node, as ``component``, for each node in ``edges``
    (a, b).

    Each round ties every node's neighbours to the smallest node that it knows,
    first the larger neighbours, then the others. The edges shrink to stars
    around the smallest nodes in about as many rounds as the logarithm of the
    graph's size. Nodes with very many neighbours are combined before the
    shuffle and split by adaptive execution in the join.
    """

    def tied(links: DataFrame, larger: bool) -> DataFrame:
        both = links.union(links.select("b", "a")) if larger else links
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = both.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return moved.select(F.col("b").alias("a"), "m").union(least).where("a > m").toDF("a", "b").distinct()

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = kept_table(links, "links")
    while True:
        moved = kept_table(tied(tied(links, larger=True), larger=False), "links")
        # Every link points to a smaller node. Nothing moves once the links are stars.
        if moved.exceptAll(links).isEmpty() and links.exceptAll(moved).isEmpty():
            break
        links = moved
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
