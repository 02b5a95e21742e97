"""Remove passages of words that occur more than once in a corpus.

A passage repeats if its ``WINDOW`` words, in order, also start anywhere else,
in the same text included. Comparing every window is costly, so a first pass
hashes shorter windows, and only where their position modulo ``PERIOD`` is in
a difference cover. For any two positions there is a step below ``PERIOD``
that takes both onto the cover, so two equal passages always share an anchor.
Around the anchors that repeat, the second pass extends to full windows and
compares those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.repeats import PLACES, column_test, maybe_member, place_rows, repeated_places, row_key, texts_with
from feedline.llm.storage import kept_table
from feedline.llm.words import SECOND_MULTIPLIER, covered, text_bytes, window_hashes, word_hashes

WINDOW = 35
#: Every number from 1 to 20 is a difference of two members, modulo 21.
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
#: Keys that a task compares and sends on at once.
CHUNK = 1 << 19

ADDED = "n_words long, n_removed long"
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def hash_rows(batches: Iterator[pa.RecordBatch], windows) -> Iterator[pa.RecordBatch]:
    """``place_rows`` over batches of (row, text, ...), ``CHUNK`` keys or so at a
    time; ``windows`` gives a text's keys, checks and places."""
    found: list[tuple] = []
    size = 0
    for batch in batches:
        others = [batch.column(k) for k in range(2, batch.num_columns)]
        for n, (row, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
            keys, checks, places = windows(text_bytes(text.as_py()), *(c[n] for c in others))
            found.append((keys, checks, np.full(len(keys), row, np.int64), places))
            size += len(keys)
            if size >= CHUNK:
                yield place_rows(*map(np.concatenate, zip(*found)))
                found, size = [], 0
    if size:
        yield place_rows(*map(np.concatenate, zip(*found)))


def anchors(data: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the short windows that start on the cover."""
    hashes = window_hashes(word_hashes(data.split()), window - PERIOD + 1)
    places = np.arange(len(hashes))
    places = places[np.isin(places % PERIOD, COVER)]
    return hashes[places], np.zeros(len(places), np.uint32), places


def extended(data: bytes, marks: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the full windows that hold a repeated anchor."""
    words = word_hashes(data.split())
    count = max(0, len(words) - window + 1)
    seen = np.zeros(count + PERIOD, np.int64)
    seen[np.minimum(marks, count + PERIOD - 1)] = 1
    total = np.concatenate([[0], np.cumsum(seen)])
    starts = np.flatnonzero(total[PERIOD : PERIOD + count] > total[:count])
    checks = window_hashes(words, window, SECOND_MULTIPLIER)[starts] >> np.uint64(32)
    return window_hashes(words, window)[starts], checks, starts


def cut_words(text: str | None, starts: np.ndarray | None, window: int) -> tuple[str | None, int, int]:
    """The text without the words in windows from ``starts``, its number of
    words, and how many went. White space before a removed run stays."""
    data = text_bytes(text)
    n_words = len(data.split())
    if starts is None:
        return text, n_words, 0
    gone = covered(starts, window, n_words)
    letters = ~_SPACE[np.frombuffer(data, np.uint8)]
    begins = np.flatnonzero(letters & ~np.append(False, letters[:-1]))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    begins = np.append(begins, len(data))
    parts, at = [], 0
    for first, last in edges.reshape(-1, 2).tolist():
        parts.append(data[at : begins[first]])
        at = begins[last]
    parts.append(data[at:])
    return b"".join(parts).decode("utf-8", "surrogatepass"), n_words, int(gone.sum())


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with every word in a repeated window cut from ``text``, and the
    columns of ``ADDED``.

    Windows are judged on the input, so all copies of a passage go. A null text
    stays null and has no words; a text shorter than the window keeps all its
    words. Rows that repeat id and text count as copies of each other. Columns
    of ``docs`` with an added column's name are replaced.
    """
    if window < PERIOD + 4:
        raise ValueError(f"a window needs {PERIOD + 4} words or more")
    keyed = docs.withColumn("_row", row_key(doc_id, text))
    short = keyed.select("_row", text).mapInArrow(
        lambda batches: hash_rows(batches, lambda data: anchors(data, window)), PLACES
    )
    marks = kept_table(repeated_places(short), "anchors")
    anchored = texts_with(marks, keyed.select("_row", text))
    full = anchored.select("_row", text, "places").mapInArrow(
        lambda batches: hash_rows(
            batches, lambda data, places: extended(data, np.asarray(places.values), window)
        ),
        PLACES,
    )
    found = kept_table(repeated_places(full), "passages")
    return cut_rows(keyed, found, text, ADDED, lambda value, places: cut_words(value, places, window))


def cut_rows(keyed: DataFrame, found: DataFrame, text: str, added: str, cut) -> DataFrame:
    """Apply ``cut`` (text, what was found) to every row of ``keyed``.

    Only texts with findings are shuffled to them. ``cut`` returns the new text
    and the ``added`` columns.
    """
    names = [c.split()[0] for c in added.split(", ")]
    others = [c for c in keyed.columns if c not in (*names, text, "_row")]
    member = maybe_member(found.select("row"))
    found = found.withColumnsRenamed({c: f"_{c}" for c in found.columns if c != "row"})
    (extra,) = [c for c in found.columns if c != "row"]

    @F.pandas_udf(f"text string, {added}")
    def apply(texts, places):
        rows = [cut(t, p) for t, p in zip(texts, places)]
        return pd.DataFrame(rows, columns=["text", *names])

    # The test and the cut are one function, so that a core needs one Python process, not two.
    @F.pandas_udf(f"untouched boolean, text string, {added}")
    def apply_untouched(rows, texts):
        untouched = ~member(rows.to_numpy(np.int64))
        rows = [(True, *cut(t, None)) if own else (False, *[None] * (len(names) + 1)) for own, t in zip(untouched, texts)]
        return pd.DataFrame(rows, columns=["untouched", "text", *names], dtype=object)

    kept = [F.col(f"`{c}`") for c in others]
    changed = keyed.where(column_test(member)("_row")).join(found.hint("merge"), F.col("_row") == found["row"], "left")
    # Spark calls a deterministic function a second time for each filter on its result.
    changed = changed.select(*kept, apply.asNondeterministic()(F.col(text), F.col(extra)).alias("_cut"))
    same = keyed.select(*kept, apply_untouched.asNondeterministic()("_row", F.col(text)).alias("_cut")).where("_cut.untouched")
    order = [F.col("_cut.text").alias(text) if c == text else F.col(f"`{c}`") for c in keyed.columns if c in (*others, text)]
    columns = [*order, *[f"_cut.{c}" for c in names]]
    return changed.select(*columns).unionByName(same.select(*columns))
