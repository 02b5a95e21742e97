"""Store token ids of a corpus bit-packed, in document order.

A store is a folder of Parquet files, so any Hadoop file system can hold it
and Spark's commit protocol covers lost tasks. Each row is one block: the ids
of neighbouring documents, every id in the fewest bits that the vocabulary
needs, with the offsets of its documents. A block unpacks with a few numpy
operations, in whole or from any id to any other.

``shard`` numbers the files in document order and ``block`` the blocks within
one. A shard's first token has a corpus-wide number, its ``start``, which is
the sum of all earlier shards; ``read_documents`` adds it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.encoding import vocabulary_size, word_encoder

#: A block is closed once it has this many ids; a longer document has a block alone.
BLOCK_TOKENS = 1 << 18

BLOCKS = (
    "shard int, block int, bits int, shard_offset long, n_tokens long, "
    "doc_ids array<bigint>, doc_offsets array<bigint>, packed binary"
)


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as consecutive little-endian fields of ``bits`` bits.

    Eight fields fill ``bits`` whole bytes, so each of the eight positions in
    such a group is written for all groups at once.
    """
    groups = -(-len(ids) // 8)
    fields = np.zeros(groups * 8, np.uint64)
    fields[: len(ids)] = ids
    fields = fields.reshape(groups, 8)
    out = np.zeros((groups, bits + 8), np.uint8)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        value = (fields[:, k] << np.uint64(shift)).astype("<u8")
        out[:, first : first + 8] |= value.view(np.uint8).reshape(groups, 8)
    return out[:, :bits].tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (excluded) of a packed block, and no others."""
    if stop <= start:
        return np.empty(0, np.uint32)
    first = start * bits // 8
    data = np.frombuffer(packed[first : (stop * bits + 7) // 8] + b"\0" * 8, np.uint8)
    places = np.arange(start, stop, dtype=np.int64) * bits - first * 8
    byte = places >> 3
    words = np.zeros(stop - start, np.uint64)
    for k in range((bits + 14) // 8):
        words |= data[byte + k].astype(np.uint64) << np.uint64(8 * k)
    mask = np.uint64((1 << bits) - 1)
    return ((words >> (places & 7).astype(np.uint64)) & mask).astype(np.uint32)


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text and write the store at ``path``.

    Documents follow one another in ascending ``doc_id``, nulls first; each
    ends with ``end_id``. A null or empty text is ``end_id`` alone. Rows that
    repeat a ``doc_id`` are all written, next to each other. An empty table
    makes a store without blocks.
    """
    bits = bits_for(max(vocabulary_size(tokenizer), end_id + 1))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        names = [c.split()[0] for c in BLOCKS.split(", ")]
        number = before = size = 0
        doc_ids: list = []
        parts: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            ends = np.cumsum([len(p) for p in parts])
            values = [shard, number, bits, before, size, doc_ids, [0, *ends.tolist()], pack(np.concatenate(parts), bits)]
            types = [pa.int32()] * 3 + [pa.int64()] * 2 + [pa.list_(pa.int64())] * 2 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        with word_encoder(tokenizer) as encoder:
            for batch in batches:
                for key, ids in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                    doc_ids.append(key)
                    parts.append(np.append(ids, np.uint32(end_id)))
                    size += len(parts[-1])
                    if size >= BLOCK_TOKENS:
                        yield close()
                        number, before, size, doc_ids, parts = number + 1, before + size, 0, [], []
        if parts:
            yield close()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The ids are packed as tightly as their range allows; compressing them again gains little.
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The store's blocks with ``start``, the number of ids before each."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One small row for each partition of the writing job, which bounds what is broadcast.
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shard_start"))
    return blocks.join(F.broadcast(starts), "shard").withColumn("start", F.col("shard_start") + F.col("shard_offset"))


def read_documents(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` over its ids as little-endian
    32-bit integers and, if asked for, the ids as ``token_ids``."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids array<int>" * with_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                bits, start, doc_ids, offsets, packed = (batch.column(k)[row].as_py() for k in range(5))
                ids = unpack(packed, bits, 0, offsets[-1])
                parts = [ids[a:b] for a, b in zip(offsets, offsets[1:])]
                columns = [
                    pa.array(doc_ids, pa.int64()),
                    pa.array([start + a for a in offsets[:-1]], pa.int64()),
                    pa.array([len(p) for p in parts], pa.int64()),
                    pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in parts], pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    blocks = read_blocks(spark, path)
    return blocks.select("bits", "start", "doc_ids", "doc_offsets", "packed").mapInArrow(documents, schema)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Ids number ``start`` to ``stop`` (excluded) of the whole corpus.

    Only blocks that overlap the range are read, and of them only the ids in
    it are unpacked. The result is returned to the caller, who sets its size.
    """
    inside = read_blocks(spark, path).where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))
    parts = [
        unpack(bytes(r.packed), r.bits, max(0, start - r.start), min(r.n_tokens, stop - r.start))
        for r in inside.select("bits", "start", "n_tokens", "packed").orderBy("start").toLocalIterator()
    ]
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)
