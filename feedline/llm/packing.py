"""Pack documents into as few fixed-length training sequences as possible.

Texts become pieces of at most ``capacity`` tokens. A grouping genetic
algorithm then deals the pieces into bins (sequences). A solution is a list of
bins; crossover puts a parent's best-filled bins whole into the other parent,
drops the bins that held the same pieces, and best-fits the displaced pieces
into the room that is left.

Pieces are dealt at random into groups of bounded size, which are solved
independently, so the work grows with their number alone. Several islands
evolve each group. An epoch lasts until crossovers stop bringing better
solutions; then each island's elite moves to the next island through a shuffle.
Epochs go on while they save a bin. Bins that end up poorly filled are
dissolved, and their pieces are dealt and packed again across groups.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.encoding import word_encoder
from feedline.llm.storage import kept_table

#: Pieces in a group, islands of a group, solutions that an island starts with.
GROUP_PIECES = 2000
ISLANDS = 2
POPULATION = 6
#: An epoch ends when this many crossovers in a row brought no better solution.
PATIENCE = 20
#: A bin filled below this share is dissolved and its pieces are packed anew.
DISSOLVE_BELOW = 0.995

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: How full each bin is, and the pieces in it.
Bins = list[tuple[int, list[int]]]


def cut_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of every whole text's ids, closed by ``end_id``. Only texts
    longer than ``capacity`` are cut; their last piece may be shorter."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with word_encoder(tokenizer) as encoder:
            for batch in batches:
                rows = []
                for key, found in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                    ids = np.append(found, np.uint32(end_id)).astype("<u4")
                    for number, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        rows.append((key, number, start, len(part), zlib.crc32(part.tobytes())))
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(frame[c], t, from_pandas=True) for c, t in zip(frame, types)], list(frame)
                )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(pieces, PIECES)


def best_fit(bins: Bins, items: list[int], lengths: list[int], capacity: int) -> Bins:
    """Add ``items`` to ``bins``, longest first, each where the least room remains."""
    room = sorted((capacity - filled, k) for k, (filled, _) in enumerate(bins))
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        at = bisect_left(room, (length, -1))
        if at < len(room):
            left, k = room.pop(at)
            bins[k] = (bins[k][0] + length, [*bins[k][1], item])
        else:
            left, k = capacity, len(bins)
            bins.append((length, [item]))
        if left > length:
            insort(room, (left - length, k))
    return bins


def fitness(bins: Bins, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among equals, uneven filling, as it leaves room together."""
    return -len(bins), sum(filled * filled for filled, _ in bins) / capacity**2


def crossover(one: Bins, other: Bins, lengths: list[int], capacity: int, rng: np.random.Generator) -> Bins:
    """A child of ``one`` that takes well-filled bins of ``other`` whole."""
    filled = sorted(other, key=itemgetter(0), reverse=True)
    best = filled[: max(1, len(filled) * 2 // 3)]
    taken = [best[k] for k in rng.choice(len(best), max(1, len(best) // 2), replace=False)]
    inside = {i for _, items in taken for i in items}
    intact, displaced = [], []
    for b in one:
        if inside.isdisjoint(b[1]):
            intact.append(b)
        else:
            displaced += [i for i in b[1] if i not in inside]
    # The emptiest bins that stayed whole are opened too, to mix their pieces with the displaced ones.
    intact.sort(key=itemgetter(0), reverse=True)
    keep = len(intact) - len(intact) // 10
    displaced += [i for _, items in intact[keep:] for i in items]
    return best_fit(taken + intact[:keep], displaced, lengths, capacity)


def first_solution(lengths: list[int], capacity: int, rng: np.random.Generator) -> Bins:
    """Best fit over the pieces, longest first but slightly shuffled."""
    noise = rng.normal(0, capacity / 50, len(lengths))
    order = np.argsort(-(np.array(lengths) + noise))
    bins: Bins = []
    for part in np.array_split(order, 4):
        best_fit(bins, part.tolist(), lengths, capacity)
    return bins


def best_possible(lengths: list[int], capacity: int) -> tuple[int, float]:
    """A fitness that no solution exceeds: all bins full but the last."""
    full, rest = divmod(sum(lengths), capacity)
    return -full - (rest > 0), full + (rest / capacity) ** 2


def evolve(population: list[Bins], lengths: list[int], capacity: int, rng: np.random.Generator) -> list[Bins]:
    """The population after one epoch, best solution first. Each better child
    takes the place of the worst solution."""
    rated = sorted(((fitness(b, capacity), b) for b in population), key=lambda r: r[0], reverse=True)
    limit, idle = best_possible(lengths, capacity), 0
    while idle < PATIENCE and len(rated) > 1 and rated[0][0] < limit:
        one, other = rng.choice(len(rated), 2, replace=False)
        child = crossover(rated[one][1], rated[other][1], lengths, capacity, rng)
        value = fitness(child, capacity)
        idle = 0 if value > rated[0][0] else idle + 1
        if value > rated[-1][0] and all(value != known for known, _ in rated):
            rated[-1] = (value, child)
            rated.sort(key=lambda r: r[0], reverse=True)
    return [b for _, b in rated]


def island_epoch(epoch: int, capacity: int, seed: int):
    """One epoch of one island: from the second on it starts with the elite
    that came from the island before it. Its own elite moves on to the next."""

    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        grp, number = int(key[0]), int(key[1])
        frame = frame.sort_values("item", kind="stable", ignore_index=True)
        lengths = frame["length"].tolist()
        rng = np.random.default_rng([seed, grp, number, epoch])
        population = [first_solution(lengths, capacity, rng) for _ in range(POPULATION - 1)]
        if epoch:
            elite = [b.tolist() for b in frame.groupby("elite").indices.values()]
            population.append([(sum(lengths[i] for i in b), b) for b in elite])
        else:
            population.append(best_fit([], list(range(len(lengths))), lengths, capacity))
        place = np.empty(len(lengths), np.int32)
        for k, (_, items) in enumerate(evolve(population, lengths, capacity, rng)[0]):
            place[items] = k
        return frame.assign(elite=place, island=np.int32((number + 1) % ISLANDS))

    return run


def pack_groups(pieces: DataFrame, capacity: int, seed: int) -> DataFrame:
    """Deal ``pieces`` (item, length) into groups and pack each.

    Returns item, length, and the bin as (grp, bin) with its filling.
    """
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    dealt = pieces.select(
        "item", "length", F.pmod(F.xxhash64("item", F.lit(seed)), F.lit(groups)).alias("grp")
    )
    islands = dealt.select("*", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    state = islands.withColumn("elite", F.lit(None).cast("int"))
    schema = "item long, length long, grp long, island int, elite int"

    least = dealt.groupBy("grp").agg(F.ceil(F.sum("length") / capacity).alias("n")).agg(F.sum("n")).first()[0] or 0
    epoch, before, bins = 0, None, None
    while epoch == 0 or (bins > least and (before is None or bins < before)):
        state = state.groupBy("grp", "island").applyInPandas(island_epoch(epoch, capacity, seed), schema)
        state = kept_table(state, "islands")
        solved = state.groupBy("grp", "island").agg(F.max("elite").alias("last"))
        winner = solved.groupBy("grp").agg(F.min(F.struct("last", "island")).alias("best"))
        epoch, before, bins = epoch + 1, bins, winner.agg(F.sum(F.col("best.last") + 1)).first()[0] or 0
    return state.join(winner, "grp").where("island = best.island").select("item", "length", "grp", F.col("elite").alias("bin"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every sequence holds at
    most ``capacity`` tokens, without gaps. Columns of ``pieces`` stay."""
    keyed = kept_table(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    open_pieces = keyed.select("item", "length").where(F.col("length") < capacity)
    packed = kept_table(pack_groups(open_pieces, capacity, 1), "packed")
    filling = F.sum("length").over(Window.partitionBy("grp", "bin"))
    marked = packed.withColumn("full", filling >= F.lit(DISSOLVE_BELOW * capacity))
    again = kept_table(pack_groups(kept_table(marked.where("NOT full").select("item", "length"), "open"), capacity, 2), "repacked")

    def named(df: DataFrame, step: int) -> DataFrame:
        return df.select("item", F.lit(step).alias("step"), F.col("grp").cast("long").alias("grp"), F.col("bin").cast("long").alias("bin"))

    whole = keyed.where(F.col("length") == capacity).select(
        "item", F.lit(0).alias("step"), F.col("item").alias("grp"), F.lit(0).cast("long").alias("bin")
    )
    places = whole.union(named(marked.where("full"), 1)).union(named(again, 2))
    sequence = Window.partitionBy("step", "grp", "bin")
    before = sequence.orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.join(places, "item")
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .withColumn("sequence_id", F.min("item").over(sequence))
        .drop("item", "step", "grp", "bin")
    )
