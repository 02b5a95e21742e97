"""Link documents whose sets of word n-grams are similar, exactly.

Two sets whose Jaccard similarity reaches the threshold differ in few members,
at most H for their sizes. So the universe of members is dealt by hash into
more than H segments: the two sets then agree in a whole segment. Sets are put
in bands by size, as H depends on it, and the members that a set has in each
segment are indexed under one key.

How a band spends its H is chosen by cost. Long sets use many segments and
index the larger ones. Short sets would get segments of one or two members,
which agree by chance; they use half as many segments and also index each with
one member deleted, which finds segments that differ in one member.

Sets that share a key are candidates. Texts that only have a passage in common
often share one too, and would tie most of a corpus into one group of
candidates. So the sets under a key are first told apart by small sketches,
which never part two linked sets. The groups that remain are compared exactly
inside tasks, which return for each document only the group that it is in and
how many links it has, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.groups import connected_components, parts_of, sorted_groups
from feedline.llm.repeats import maybe_in, maybe_member, row_key
from feedline.llm.storage import free_shuffles, kept_table
from feedline.llm.words import text_bytes, window_hashes, word_hashes

#: A band holds sizes that grow by this factor at least.
BAND = 1.5
#: What a segment that agrees by chance costs, in index rows.
CHANCE_COST = 10
#: Documents that are compared in one task; larger candidate groups are split into pairs of blocks.
BLOCK = 1500
#: Slots for each member of an average set when the overlap is estimated from above.
SLOTS = 16

#: Bits of the longest sketch. Those of shorter sets have three to six for each member.
SKETCH_BITS = 1 << 15

SETS = "doc long, n_shingles long, print1 long, print2 long, sketch binary"
LINKED = "doc long, nearest long, n_links long"


@dataclass(frozen=True)
class Scheme:
    """How the sets of one size band are indexed.

    ``segments`` in all; each set leaves out its ``spare`` smallest ones.
    """

    number: int
    segments: int
    spare: int
    deletions: bool


@lru_cache(maxsize=None)
def band_starts(percent: int) -> np.ndarray:
    """The smallest size of each band. A set's partners are in its own band or
    one next to it."""
    starts = [1]
    while starts[-1] < 1 << 31:
        starts.append(int(starts[-1] * max(BAND, 100 / percent)) + 1)
    return np.array(starts)


@lru_cache(maxsize=None)
def scheme(number: int, percent: int) -> Scheme:
    """The cheapest way to index pairs whose larger set is in band ``number``."""
    low, high = band_starts(percent)[number : number + 2].tolist()
    differ = (100 - percent) * 2 * (high - 1) // (100 + percent)
    if differ == 0:
        return Scheme(number, 1, 0, False)
    size = (low + high) / 2
    exact, spare = differ + 1, 1 + differ // 4
    halved = (differ + 2) // 2
    cost_exact = exact + CHANCE_COST * (exact + spare) * 2 ** (-size / (exact + spare))
    cost_halved = size + halved + CHANCE_COST * halved * 2 ** (1 - size / halved)
    if cost_halved < cost_exact:
        return Scheme(number, halved, 0, True)
    return Scheme(number, exact + spare, spare, False)


def mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """Another hash of each hash."""
    values = (values ^ np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingles(text: str | None, n: int) -> np.ndarray:
    """The set of the text's lower-cased n-grams as sorted hashes. A shorter
    text is one shingle; one without words has none."""
    words = word_hashes(text_bytes(text).lower().split())
    if 0 < len(words) < n:
        return mixed(window_hashes(words, len(words)), len(words))
    return np.unique(window_hashes(words, n))


def segment_keys(members: np.ndarray, plan: Scheme) -> np.ndarray:
    """The index keys of one set."""
    places = (mixed(members, 2 * plan.number + 1) >> np.uint64(20)) % np.uint64(plan.segments)
    values = mixed(members, 2)
    order = np.argsort(places, kind="stable")
    places, values = places[order].astype(np.int64), values[order]
    sizes = np.bincount(places, minlength=plan.segments)
    ends = np.cumsum(values)  # wraps around, as do the differences
    ends = np.concatenate([[np.uint64(0)], ends])[np.concatenate([[0], np.cumsum(sizes)])]
    sums = ends[1:] - ends[:-1]
    salts = mixed(np.arange(plan.segments, dtype=np.uint64), 3 + plan.number)
    keys = mixed(sums + salts, 4)
    if plan.deletions:
        return np.concatenate([keys, mixed(sums[places] - values + salts[places], 4)])
    # Of the segments in which two similar sets agree, the largest is left out by neither,
    # as more than ``spare`` agree and both sets order them alike.
    return keys[np.lexsort((np.arange(plan.segments), sizes))[plan.spare :]]


def index_keys(members: np.ndarray, percent: int) -> np.ndarray:
    """Keys for pairs whose larger set is in this set's band or in the next."""
    if not len(members):
        return np.empty(0, np.uint64)
    starts = band_starts(percent)
    band = int(np.searchsorted(starts, len(members), "right")) - 1
    keys = [segment_keys(members, scheme(band, percent))]
    if 100 * len(members) >= percent * starts[band + 1]:
        keys.append(segment_keys(members, scheme(band + 1, percent)))
    return np.unique(np.concatenate(keys))


def set_rows(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Each document's set size, a 128-bit print of the set and its sketch."""
    for batch in parts_of(batches):
        sets = [shingles(text.as_py(), n) for text in batch.column(1)]
        prints = [[int(mixed(s, salt).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets] for salt in (5, 6)]
        columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(p, pa.int64()) for p in prints)]
        columns.append(pa.array([sketch(s) for s in sets], pa.binary()))
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SETS.split(", ")])


def key_rows(batches: Iterator[pa.RecordBatch], n: int, percent: int, wanted=None) -> Iterator[pa.RecordBatch]:
    """One row (key, doc) for each index key of the documents that pass ``wanted``."""
    for batch in parts_of(batches):
        if wanted:
            batch = batch.filter(pa.array(wanted(batch.column(0).to_numpy(zero_copy_only=False))))
        if not batch.num_rows:
            continue
        found = [index_keys(shingles(text.as_py(), n), percent).view(np.int64) for text in batch.column(1)]
        docs = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(k) for k in found])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(docs)], ["key", "doc"])


def sketch(members: np.ndarray) -> bytes:
    """A bit for each slot that a member falls in. The number of slots is a
    power of two, so a longer sketch can be folded to the length of a shorter one."""
    slots = min(SKETCH_BITS, 1 << max(6, (3 * len(members) - 1).bit_length()))
    bits = np.zeros(slots, bool)
    bits[(members % np.uint64(slots)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def maybe_linked_groups(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """For each set the first one of its group. Linked sets are always in one
    group: two sets differ in at least as many members as their sketches in bits."""
    width = min(map(len, sketches)) // 8
    table = np.array([np.bitwise_or.reduce(np.frombuffer(s, np.uint64).reshape(-1, width)) for s in sketches])
    first = np.arange(len(sizes))
    left = first.copy()
    while len(left):
        start, left = left[0], left[1:]
        reached = [start]
        while reached and len(left):
            one = reached.pop()
            differ = np.bitwise_count(table[left] ^ table[one]).sum(axis=1, dtype=np.int64)
            near = differ * (100 + percent) <= (sizes[left] + sizes[one]) * (100 - percent)
            first[left[near]] = start
            reached += left[near].tolist()
            left = left[~near]
    return first


def candidate_rows(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Ties (a, b) between the documents of each list that may be linked."""
    for _, rows in sorted_groups(batches, 1):
        docs, sizes, sketches = zip(*rows)
        docs = np.array(docs)
        first = docs[maybe_linked_groups(np.array(sizes), sketches, percent)]
        tied = docs != first
        if tied.any():
            yield pa.RecordBatch.from_arrays([pa.array(docs[tied]), pa.array(first[tied])], ["a", "b"])


def candidate_ties(found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Ties (a, b) that join all documents which share a key in ``found`` and may be linked.

    Near copies share many keys, so equal lists of documents are looked at once.
    Lists of more than ``BLOCK`` documents stay whole.
    """
    shared = found.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1")
    lists = shared.groupBy("key").agg(F.array_sort(F.collect_set("doc")).alias("docs")).select("docs").distinct()
    lists = kept_table(lists.where(F.size("docs") > 1), "lists")
    free_shuffles(found.sparkSession)  # the index is much larger than what it found
    short = F.size("docs") <= BLOCK
    # Two lists with one hash would only be looked at together.
    members = lists.where(short).select(F.xxhash64("docs").alias("list"), F.explode("docs").alias("doc"))
    told_apart = (
        members.join(sets.where("n_shingles > 0").select("doc", "n_shingles", "sketch"), "doc")
        .select("list", "doc", "n_shingles", "sketch")
        .repartition("list")
        .sortWithinPartitions("list")
        .mapInArrow(lambda batches: candidate_rows(batches, percent), "a long, b long")
    )
    return told_apart.union(lists.where(~short).select(F.explode("docs").alias("a"), F.col("docs")[0].alias("b")))


def smallest_reached(numbers: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest number that each row reaches through links, its own included."""
    nearest = numbers.copy()
    while True:
        spread = np.array([min(own, nearest[others].min(initial=own)) for own, others in zip(nearest, linked)])
        if (spread == nearest).all():
            return nearest
        nearest = spread


def possible_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets may be linked, as a square of booleans. None that are linked
    is missing: members are counted in a few slots, and the product of two sets'
    counts is at least the number of members that they share."""
    sizes = np.array([len(s) for s in sets])
    slots = SLOTS * (int(sizes.mean()) + 1)
    owner = np.repeat(np.arange(len(sets)), sizes)
    slot = (np.concatenate(sets) % np.uint64(slots)).astype(np.int64)
    order = np.argsort(slot, kind="stable")
    owner, slot = owner[order], slot[order]
    most = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for low in range(0, slots, width):
        a, b = np.searchsorted(slot, [low, low + width])
        part = np.bincount(owner[a:b] * width + slot[a:b] - low, minlength=len(sets) * width)
        part = part.reshape(len(sets), width).astype(np.float32)
        most += part @ part.T
    # One more than the sum, and a little, covers its rounding.
    return (most * 1.001 + 1) * (100 + percent) >= percent * (sizes[:, None] + sizes)


def links_in(sets: list[np.ndarray], sides: np.ndarray, apart: bool, percent: int) -> np.ndarray:
    """Which sets are linked, as a square of booleans; with ``apart``, only
    sets of different sides are.

    Sets that may be linked, directly or through others, are compared exactly.
    They have most members in common, so few members take part at a time.
    """
    possible = possible_links(sets, percent)
    if apart:
        possible &= sides[:, None] != sides[None, :]
    groups = smallest_reached(np.arange(len(sets)), possible)
    linked = np.zeros(possible.shape, bool)
    order = np.argsort(groups, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
        if len(own) > 1:
            linked[np.ix_(own, own)] = exact_links([sets[i] for i in own], sides[own], apart, percent)
    return linked


def exact_links(sets: list[np.ndarray], sides: np.ndarray, apart: bool, percent: int) -> np.ndarray:
    """:func:`links_in` by counting the common members of all pairs."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, member, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[member] > 1
    owner, member = owner[shared], member[shared]
    member = np.unique(member, return_inverse=True)[1]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for low in range(0, int(member[-1]) + 1 if len(member) else 0, width):
        a, b = np.searchsorted(member, [low, low + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], member[a:b] - low] = 1
        common += part @ part.T
    linked = np.empty(common.shape, bool)
    for row in range(len(sets)):  # in 64 bits, as the products are exact there
        linked[row] = common[row].astype(np.int64) * (100 + percent) >= percent * (sizes[row] + sizes)
    if apart:
        linked &= sides[:, None] != sides[None, :]
    np.fill_diagonal(linked, False)
    return linked


def linked_rows(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the documents of each candidate group (or pair of its blocks)."""
    for (_, *blocks), rows in sorted_groups(batches, 5):
        docs = np.array([r[0] for r in rows])
        linked = links_in([shingles(r[2], n) for r in rows], np.array([r[1] for r in rows]), blocks[:2] != blocks[2:], percent)
        nearest = smallest_reached(docs, linked)
        found = linked.any(axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[found]), pa.array(nearest[found]), pa.array(linked.sum(axis=1)[found])],
            [c.split()[0] for c in LINKED.split(", ")],
        )


def compared_blocks(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The tasks in which each document of a candidate group is compared:
    ``node``, the two blocks that meet there, and its ``side``.

    A group of up to ``BLOCK`` documents is one block. In a larger one, only
    sets of similar size can be linked. So documents are put in bands by size,
    these are cut into blocks, and blocks meet in their own band and the next.
    """
    ratio = max(1.25, 100.01 / percent)  # linked sets are in one band or two neighbouring ones
    sized = candidates.join(sets.where("n_shingles > 0").select(F.col("doc").alias("node"), "n_shingles").distinct(), "node")
    band = F.floor(F.log("n_shingles") / float(np.log(ratio))).cast("int")
    large = candidates.groupBy("component").count().where(F.col("count") > BLOCK).select("component", F.lit(True).alias("large"))
    banded = sized.join(large, "component", "left").select("component", "node", F.when(F.col("large"), band).otherwise(0).alias("band")).distinct()
    counts = banded.groupBy("component", "band").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    # A group has few bands: their number grows with the logarithm of the longest text.
    counts = counts.groupBy("component").agg(F.map_from_entries(F.collect_list(F.struct("band", "blocks"))).alias("blocks"))

    def meeting(step: int):
        """The tasks with the blocks of the band ``step`` further on."""
        own, other = F.struct(F.col("band").alias("band"), F.col("block").alias("block")), F.col("band") + step
        number = F.try_element_at("blocks", other)

        def task(k):
            them = F.struct(other.alias("band"), k.alias("block"))
            return F.struct(F.least(own, them).alias("one"), F.greatest(own, them).alias("two"), (own > them).alias("side"))

        return F.when(number.isNotNull(), F.transform(F.sequence(F.lit(0), F.coalesce(number, F.lit(1)) - 1), task))

    dealt = banded.join(counts, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.element_at("blocks", F.col("band"))).cast("int"))
    tasks = F.flatten(F.filter(F.array(*[meeting(step) for step in (-1, 0, 1)]), lambda found: found.isNotNull()))
    return dealt.select("component", "node", F.explode(tasks).alias("task")).select(
        "component", "node", F.col("task.one.band").alias("band1"), F.col("task.one.block").alias("block1"),
        F.col("task.two.band").alias("band2"), F.col("task.two.block").alias("block2"), "task.side",
    )


def similar_groups(
    docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and
    ``n_links``.

    Two documents are linked if 100 times the common n-grams reach ``percent``
    times all their n-grams. ``component_id`` is the smallest id reachable by
    links, its own included; ``n_links`` counts linked documents with another
    set, and documents with equal sets count once. Documents without words
    (null texts too) are linked with nothing. A document without an id isn't
    linked and has no component. Rows that repeat an id count as one document
    with several texts.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    sets = kept_table(rows.mapInArrow(lambda batches: set_rows(batches, n), SETS), "sets")
    # Documents with equal sets are represented by the smallest.
    prints = ["print1", "print2"]
    equal = kept_table(
        sets.where("doc IS NOT NULL AND n_shingles > 0").groupBy(prints).agg(F.min("doc").alias("first")), "equal"
    )
    firsts = equal.select(F.col("first").alias("doc")).distinct()
    # The filter may let others through, which can only join groups of candidates; they leave below.
    # It runs where the keys are made, so that a task needs one Python process, not two.
    wanted = maybe_member(firsts)
    found = rows.where("doc IS NOT NULL").mapInArrow(lambda batches: key_rows(batches, n, percent, wanted), "key long, doc long")
    groups = connected_components(candidate_ties(found, sets, percent))
    candidates = kept_table(groups.join(firsts, groups["node"] == firsts["doc"], "left_semi"), "candidates")
    free_shuffles(rows.sparkSession)

    tasks = compared_blocks(candidates, sets, percent)
    texts = rows.where(maybe_in(candidates.select("node"))("doc"))
    block = ["component", "band1", "block1", "band2", "block2"]
    compared = (
        texts.join(tasks, texts["doc"] == tasks["node"])
        .select(*block, "node", "side", "text")
        .repartition(*block)
        .sortWithinPartitions(*block)
        .mapInArrow(lambda batches: linked_rows(batches, n, percent), LINKED)
    )
    linked = kept_table(compared, "linked")
    groups = connected_components(linked.select(F.col("doc").alias("a"), F.col("nearest").alias("b")))
    links = linked.groupBy("doc").agg(F.sum("n_links").alias("n_links"))
    known = equal.join(groups, equal["first"] == groups["node"], "left").join(links, equal["first"] == links["doc"], "left")
    known = known.select(*prints, F.coalesce("component", "first").alias("group"), "n_links")
    return sets.join(known, prints, "left").select(
        F.col("doc").alias("doc_id"),
        "n_shingles",
        F.when(F.col("doc").isNotNull(), F.coalesce("group", "doc")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def without_repeated_rows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one of the rows that repeat both id and text. Rows without
    words all stay."""
    words = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = docs.withColumn("_row", row_key(doc_id, text))
    repeated = kept_table(keyed.where(words).groupBy("_row").count().where("count > 1").select("_row"), "repeated")
    if repeated.isEmpty():
        return docs
    maybe = words & maybe_in(repeated)("_row")
    once = keyed.where(maybe).dropDuplicates([doc_id, text])
    return keyed.where(~maybe).unionByName(once).drop("_row")


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of rows that are linked,
    directly or through others: the one with the smallest id. Rows that repeat
    an id, or have none, are told apart by their texts. Columns and rows
    without words stay as they are."""
    keyed = without_repeated_rows(docs, doc_id, text).withColumn("_row", row_key(doc_id, text))
    groups = kept_table(similar_groups(keyed, n, percent, "_row", text).select(F.col("doc_id").alias("_row"), "component_id").distinct(), "groups")
    order = F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.col("_row").alias("row"))
    first = keyed.select("_row", doc_id).join(groups, "_row").groupBy("component_id").agg(F.min(order)["row"].alias("_row"))
    gone = kept_table(groups.select("_row").join(first, "_row", "left_anti"), "copies")
    maybe = maybe_in(gone)("_row")
    left = keyed.where(maybe).join(gone, "_row", "left_anti")
    return keyed.where(~maybe).unionByName(left).select(docs.columns)
