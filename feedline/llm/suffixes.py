"""Remove long byte strings that occur more than once in a corpus.

A first pass gives each window of ``LENGTH`` bytes its anchor, the smallest
hash of the short strings inside it. Equal windows have equal anchors, so only
windows whose anchor occurs elsewhere can repeat. Those are cut into stretches
of up to ``STRETCH`` windows at fixed distances from the anchor. All windows of
a stretch share their middle, its core. A core that occurs once settles that no
window there repeats; if every text around a core is the same, all windows
repeat. Only where texts around a core differ are windows compared one by one.

No text is sent to be compared, only hashes, and a task sends a hash once
however often it has it. So a string that stands in very many texts, with other
text around it in each, makes no large group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.passages import CHUNK, cut_rows, hash_rows
from feedline.llm.repeats import PLACES, repeated_places, row_key, texts_with
from feedline.llm.storage import kept_table
from feedline.llm.words import SECOND_MULTIPLIER, text_bytes, window_hashes

LENGTH = 400
#: Bytes in the short strings that serve as anchors.
GRAM = 32
#: Most windows in a stretch.
STRETCH = 32

#: A stretch's first window and number of windows; ``row`` is null in a witness. ``repeats``: all its
#: windows are known to repeat; ``mixed``: its core is known to have different text around it.
STRETCHES = "core long, whole long, row long, start long, windows long, repeats boolean, mixed boolean"
ADDED = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"

#: A random number for each byte value, the same in every run.
BYTE_CODES = np.random.default_rng(2).integers(0, 1 << 64, 256, np.uint64)


def byte_hashes(data: bytes, length: int) -> np.ndarray:
    """A hash of each string of ``length`` bytes."""
    return window_hashes(BYTE_CODES[np.frombuffer(data, np.uint8)], length)


def minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    count = len(values) - width + 1
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[: len(values) - size], values[size:])
        size *= 2
    return np.minimum(values[:count], values[width - size : width - size + count])


def anchor_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows with the same anchor: anchors, first windows, and
    whether the anchor's string occurs again in this text."""
    if len(data) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool)
    grams = byte_hashes(data, GRAM)
    smallest = minima(grams, length - GRAM + 1)
    first = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    anchors = smallest[first]
    low = np.sort(grams[grams <= anchors.max()])
    again = np.searchsorted(low, anchors, "right") - np.searchsorted(low, anchors) > 1
    return anchors, first, again


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text's runs, each with its first window as the place.
    One that occurs again is given twice, so that it counts as repeated."""
    keys, places, again = anchor_runs(data, length)
    keys, places = np.append(keys, keys[again]), np.append(places, places[again])
    return keys, np.zeros(len(keys), np.uint32), places


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, in one array."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def stretches(data: bytes, places: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The stretches in the runs that begin at ``places``: hashes of the core
    and of the whole text, first windows, and numbers of windows."""
    keys, first, _ = anchor_runs(data, length)
    sizes = np.diff(np.append(first, len(data) - length + 1))
    chosen = np.searchsorted(first, np.unique(places))
    windows = ranges(first[chosen], sizes[chosen])
    # Where each window's anchor first stands in it.
    grams, names = byte_hashes(data, GRAM), np.unique(keys[chosen])
    name = np.minimum(np.searchsorted(names, grams), len(names) - 1)
    found = np.flatnonzero(names[name] == grams)
    known = np.sort((name[found] << 32) + found)
    wanted = (np.repeat(np.searchsorted(names, keys[chosen]), sizes[chosen]) << 32) + windows
    anchor = known[np.searchsorted(known, wanted)] & 0xFFFFFFFF

    # The last place at which a window of the same stretch can start; the core starts there.
    core = anchor - (anchor - windows) // STRETCH * STRETCH
    new = np.append(True, (core[1:] != core[:-1]) | (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1))
    begins = np.flatnonzero(new)
    counts = np.diff(np.append(begins, len(windows)))
    starts = windows[begins]
    full = byte_hashes(data, length)
    whole = full[starts] * np.uint64(0x9FB21C651E98DF25) + full[starts + counts - 1] + counts.astype(np.uint64)
    return byte_hashes(data, length - STRETCH + 1)[core[begins]], whole, starts, counts


def stretch_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``STRETCHES`` of the marked runs in (row, text, places), about ``CHUNK``
    at a time."""
    found: list[tuple] = []
    size = 0
    for batch in batches:
        for row, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            parts = stretches(text_bytes(text.as_py()), places.values.to_numpy(), length)
            found.append((*parts, np.full(len(parts[0]), row, np.int64)))
            size += len(parts[0])
            if size >= CHUNK:
                yield compared(*map(np.concatenate, zip(*found)))
                found, size = [], 0
    if size:
        yield compared(*map(np.concatenate, zip(*found)))


def compared(core: np.ndarray, whole: np.ndarray, starts: np.ndarray, counts: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """A batch of ``STRETCHES`` that has each core once. What these stretches
    settle among themselves goes on under keys of its own."""
    order = np.lexsort((whole, core))
    core, whole, starts, counts, rows = (v[order] for v in (core, whole, starts, counts, rows))
    new_core = np.append(True, core[1:] != core[:-1])
    new = new_core | np.append(True, whole[1:] != whole[:-1])
    repeats = ~new | ~np.append(new[1:], True)
    group = np.cumsum(new_core) - 1
    mixed = (np.bincount(group, new) > 1)[group]

    # The first stretch of each text stands for its copies, which need no further look.
    copies = np.flatnonzero(~new)
    copies = copies[np.lexsort((starts[copies], rows[copies]))]
    row, start, end = rows[copies], starts[copies], starts[copies] + counts[copies]
    apart = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] > end[:-1]))[: len(copies)])
    last = np.append(apart[1:], len(copies))[: len(apart)] - 1
    row, start, end = row[apart], start[apart], end[last]

    witness = new_core & mixed
    own = (rows.view(np.uint64) ^ (starts.astype(np.uint64) << np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    own_copies = (row.view(np.uint64) ^ (start.astype(np.uint64) << np.uint64(32))) * np.uint64(0xA0761D6478BD642F)
    sizes = [int(new.sum()), int(witness.sum()), len(row)]
    nothing = np.zeros(sizes[1], np.int64)
    columns = [
        np.concatenate([np.where(mixed, own, core)[new], core[witness], own_copies]).view(np.int64),
        np.concatenate([whole[new], whole[witness], own_copies]).view(np.int64),
        pa.array(np.concatenate([rows[new], nothing, row]), mask=np.repeat([False, True, False], sizes)),
        np.concatenate([starts[new], nothing, start]),
        np.concatenate([counts[new], nothing, end - start]),
        np.concatenate([repeats[new], np.repeat([False, True], sizes[1:])]),
        np.concatenate([mixed[new], np.repeat([True, False], sizes[1:])]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in STRETCHES.split(", ")])


def windows_in(data: bytes, starts: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the windows in some stretches of a text."""
    places = np.unique(ranges(starts, counts))
    checks = window_hashes(BYTE_CODES[np.frombuffer(data, np.uint8)], length, SECOND_MULTIPLIER)[places] >> np.uint64(32)
    return byte_hashes(data, length)[places], checks, places


def cut_bytes(text: str | None, spans: np.ndarray | None, length: int) -> tuple[str | None, int, int, int, str]:
    """The text without the bytes in ``spans``, and the ``ADDED`` values.

    A character that is cut in part goes whole from the text; the hash is over
    the bytes that remain.
    """
    data = text_bytes(text)
    if spans is None:
        return text, len(data), 0, 0, hashlib.sha256(data).hexdigest()
    steps = np.zeros(len(data) + 1, np.int64)
    np.add.at(steps, spans >> 32, 1)
    np.add.at(steps, (spans >> 32) + (spans & 0xFFFFFFFF), -1)
    gone = np.cumsum(steps[:-1]) > 0
    runs = int((gone & ~np.append(False, gone[:-1])).sum())
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return kept.decode("utf-8", "ignore"), len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every byte of a repeated string of ``length`` bytes cut
    from ``text``, and the columns of ``ADDED``.

    Strings are judged on the input, so all copies go; they may overlap, and
    never cross texts. A null text stays null and counts as empty. Rows that
    repeat id and text count as copies of each other. Columns of ``docs`` with
    an added column's name are replaced.
    """
    if length < 2 * GRAM:
        raise ValueError(f"repeats need {2 * GRAM} bytes or more")
    keyed = docs.withColumn("_row", row_key(doc_id, text))
    short = keyed.select("_row", text).mapInArrow(lambda batches: hash_rows(batches, lambda data: anchors(data, length)), PLACES)
    marks = kept_table(repeated_places(short), "anchors")
    marked = texts_with(marks, keyed.select("_row", text))
    parts = marked.select("_row", text, "places").mapInArrow(lambda batches: stretch_rows(batches, length), STRETCHES)
    same = Window.partitionBy("core")
    mixed = F.max("mixed").over(same) | (F.min("whole").over(same) != F.max("whole").over(same))
    judged = parts.select("row", "start", "windows", "repeats", mixed.alias("mixed"), (F.count(F.lit(1)).over(same) > 1).alias("again"))
    judged = judged.withColumn("repeats", F.expr("repeats OR again AND NOT mixed")).drop("again")
    judged = kept_table(judged.where("row IS NOT NULL AND (repeats OR mixed)"), "stretches")

    unsure = judged.where("mixed").groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("counts"))
    texts = texts_with(unsure, keyed.select("_row", text))
    single = texts.select("_row", text, F.struct("starts", "counts").alias("stretches")).mapInArrow(
        lambda batches: hash_rows(
            batches,
            lambda data, found: windows_in(data, *(np.array(found[c].as_py(), np.int64) for c in ("starts", "counts")), length),
        ),
        PLACES,
    )
    span = F.shiftleft("start", 32) + F.col("windows") + (length - 1)
    spans = judged.where("repeats").groupBy("row").agg(F.collect_list(span).alias("spans"))
    alone = repeated_places(single).select("row", F.transform("places", lambda p: F.shiftleft(p.cast("long"), 32) + length).alias("spans"))
    found = kept_table(spans.union(alone).groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans")), "repeats")
    return cut_rows(keyed, found, text, ADDED, lambda value, spans: cut_bytes(value, spans, length))
