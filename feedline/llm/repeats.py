"""Find which keys occur more than once in a corpus, and where.

A task first compares the keys of its own batch. A key that repeats there is
settled at once: all its places are known to repeat, so they travel on spread
evenly, and one witness row tells other tasks that the key exists. No key
therefore sends more than one row per batch to the task that compares it,
however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``row`` and ``place`` say where a key occurs; both are null in a witness.
PLACES = "key long, check int, row long, place int, known boolean"

#: Slots of a ``maybe_in`` filter: 8 MB whatever the number of keys.
FILTER_SLOTS = 1 << 26


def row_key(doc_id: str, text: str) -> Column:
    """A key for a row by its content. Rows that repeat id and text share it,
    and so share all that is found about them."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def place_rows(keys: np.ndarray, checks: np.ndarray, rows: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One batch of ``PLACES`` from the keys (64 bits) and checks (32 more)
    of one task's batch."""
    order = np.argsort(keys, kind="stable")
    keys, checks, rows, places = keys[order], checks[order], rows[order], places[order]
    same = (keys[1:] == keys[:-1]) & (checks[1:] == checks[:-1])
    after, before = np.append(same, False), np.append(False, same)
    known = after | before
    witness = after & ~before
    # Settled places get a key of their own, which spreads them evenly.
    own = (rows.astype(np.uint64) ^ (places.astype(np.uint64) << np.uint64(40))) * np.uint64(0xD6E8FEB86659FD93)
    sent = np.where(known, own ^ (own >> np.uint64(32)), keys)
    n = int(witness.sum())
    nothing = np.concatenate([np.zeros(len(keys), bool), np.ones(n, bool)])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([sent, keys[witness]]).view(np.int64)),
            pa.array(np.concatenate([checks, checks[witness]]).astype(np.uint32).view(np.int32)),
            pa.array(np.concatenate([rows, np.zeros(n, np.int64)]), mask=nothing),
            pa.array(np.concatenate([places, np.zeros(n, np.int64)]).astype(np.int32), mask=nothing),
            pa.array(np.concatenate([known, np.ones(n, bool)])),
        ],
        [c.split()[0] for c in PLACES.split(", ")],
    )


def repeated_places(found: DataFrame) -> DataFrame:
    """``row`` and its ``places`` whose key occurs anywhere else too."""
    same = Window.partitionBy("key", "check")
    repeats = found.select(
        "row", "place", (F.max("known").over(same) | (F.count(F.lit(1)).over(same) > 1)).alias("repeats")
    )
    return repeats.where("repeats AND row IS NOT NULL").groupBy("row").agg(F.collect_list("place").alias("places"))


def maybe_member(keys: DataFrame):
    """A test on an array of longs inside tasks: false only for values that
    aren't in ``keys``.

    The filter behind it has a fixed size. With very many keys it lets more
    other values through, which costs time but changes no result, as the join
    behind it decides.
    """

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros(1 << 12, np.uint8)
            for part in range(batch.num_rows):
                bits[:] = 0
                bits[np.asarray(batch.column(1)[part].values)] = 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part : part + 1], pa.array([np.packbits(bits).tobytes()])], ["part", "bits"]
                )

    slot = F.pmod(keys[keys.columns[0]], F.lit(FILTER_SLOTS))
    parts = keys.select(F.shiftright(slot, 12).cast("int").alias("part"), slot.bitwiseAND(4095).cast("int").alias("slot"))
    found = parts.groupBy("part").agg(F.collect_set("slot").alias("slots")).mapInArrow(marks, "part int, bits binary")
    table = np.zeros((FILTER_SLOTS >> 12, 512), np.uint8)
    for part, bits in found.toLocalIterator():
        table[part] = np.frombuffer(bytes(bits), np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(table.reshape(-1))

    def test(values: np.ndarray) -> np.ndarray:
        slots = values % FILTER_SLOTS
        return (shared.value[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)

    return test


def column_test(member):
    """A test from :func:`maybe_member` for a long column. A null is treated as -1."""

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        return pd.Series(member(values.to_numpy(np.int64)))

    return lambda column: test(F.coalesce(F.col(column), F.lit(-1)))


def maybe_in(keys: DataFrame):
    """:func:`maybe_member` for a long column. A null is treated as -1."""
    return column_test(maybe_member(keys))


def texts_with(found: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``_row`` is a ``row`` of ``found``, with its columns.

    They are shuffled even when ``found`` is small. The filter and what is done
    with the texts then run in different stages, so that a core never keeps two
    Python processes, whose memory stays taken in later steps.
    """
    return texts.where(maybe_in(found.select("row"))("_row")).join(found.hint("merge"), F.col("_row") == found["row"])
