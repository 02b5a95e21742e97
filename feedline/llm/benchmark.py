"""Find and remove benchmark text in training documents, in plain Spark SQL.

Benchmark items are cut into windows of words. Their hash set is broadcast, and
every window of every document is looked up in it; a hit is confirmed on the
words themselves, which the set keeps. Documents are cut into stretches first, so
the work grows evenly with their length and no row gets large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.repeats import row_key
from feedline.llm.storage import kept_table

WINDOW = 10
#: Windows that begin in one stretch of a document.
STRETCH = 1000
#: Most benchmark windows that are broadcast; with more, the lookup is an ordinary join.
BROADCAST_WINDOWS = 200_000
#: Most contaminated documents whose ids are broadcast to drop them.
BROADCAST_DOCS = 1_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters other than digits and lower-case letters part words.
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_ANY_CASE_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words_of(text: Column) -> Column:
    """The words of a text with A to Z lower-cased; none if it is null."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.coalesce(F.array_remove(F.split(lowered, _BREAK + "+"), ""), F.array().cast("array<string>"))


def windows_at(words: Column, length: int) -> Column:
    """Each window of ``length`` words that begins in a stretch: its place,
    and its words with spaces between, as no word holds one."""
    last = F.least(F.size(words) - length, F.lit(STRETCH - 1))
    places = F.when(last >= 0, F.sequence(F.lit(0), last))
    found = F.transform(
        places, lambda i: F.struct(i.alias("place"), F.array_join(F.slice(words, i + 1, length), " ").alias("window"))
    )
    return F.coalesce(found, F.array().cast("array<struct<place:int,window:string>>"))


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Each distinct window of the benchmark (``window``, its ``length`` in
    words) with the ids of its items.

    An item with fewer words than ``WINDOW`` is one window; one without words
    has none. Items without an id count as hits but aren't listed.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
    length = F.least(F.size("words"), F.lit(WINDOW))
    windows = items.where(F.size("words") > 0).select(
        "item", length.alias("length"),
        F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.array_join(F.slice("words", i, length), " "))).alias("window"),
    )
    return windows.groupBy("window", "length").agg(F.collect_set("item").alias("items"))


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``hits`` (the places of
    words inside a benchmark window, in order) and ``items`` (their ids as
    text, sorted).

    Null and empty texts have no words and no hits. Every row is judged alone,
    so rows that repeat get equal values. Other columns are ignored.
    """
    sought = kept_table(benchmark_windows(benchmark), "benchmark")
    # At most WINDOW lengths, nearly always one.
    lengths = [r[0] for r in sought.select("length").distinct().collect()] or [WINDOW]
    # One more entry, which each document looks up once, keeps documents without a hit.
    none = sought.sparkSession.range(1).select(
        F.lit("").alias("window"), F.lit(0).alias("length"), F.lit(None).cast("array<string>").alias("items")
    )
    table = sought.union(none)
    if sought.count() <= BROADCAST_WINDOWS:
        table = F.broadcast(table)

    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), words_of(F.col(text)).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STRETCH))
    cut = F.transform(starts, lambda s: F.struct(s.alias("first"), F.slice("words", s + 1, STRETCH + WINDOW - 1).alias("words")))
    stretches = words.select("row", "doc_id", F.size("words").alias("n_words"), F.explode(cut).alias("stretch"))
    stretches = stretches.select("row", "doc_id", "n_words", "stretch.*")
    once = F.filter(F.array(F.struct(F.lit(-1).alias("place"), F.lit("").alias("window"))), lambda _: F.col("first") == 0)
    places = F.concat(once, *[windows_at(F.col("words"), n) for n in lengths])
    looked_up = stretches.select("row", "doc_id", "n_words", "first", F.explode(places).alias("at"))
    found = looked_up.select("row", "doc_id", "n_words", "first", "at.*").join(table, "window")
    start = F.col("first") + F.col("place")
    covered = F.when(F.col("place") >= 0, F.sequence(start, start + F.col("length") - 1))
    return (
        found.select("row", "doc_id", "n_words", covered.alias("places"), "items")
        .groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        .drop("row")
    )


def remove_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, spans: bool = False, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without benchmark text, with the same columns.

    Documents with a hit are dropped or, with ``spans``, lose only the words
    that were hit. Each row is judged by its own text, also where rows share an
    id or have none.
    """
    columns = docs.columns
    docs = docs.withColumn("_row", row_key(doc_id, text))
    hits = find_benchmark_text(docs, benchmark, "_row", text).where(F.size("hits") > 0)
    hits = kept_table(hits.groupBy("doc_id").agg(F.first("hits").alias("_hits")).withColumnRenamed("doc_id", "_hit_id"), "hits")
    few = hits.count() <= BROADCAST_DOCS
    ids = hits.select("_hit_id")
    clean = docs.join(F.broadcast(ids) if few else ids, F.col("_row") == F.col("_hit_id"), "left_anti").select(columns)
    if not spans:
        return clean
    pieces = F.regexp_extract_all(text, F.lit(f"{_ANY_CASE_BREAK}*{_ANY_CASE_WORD}+"), F.lit(0))
    kept = F.filter(pieces, lambda piece, i: ~F.array_contains("_hits", i))
    cut = F.concat(F.array_join(kept, ""), F.regexp_extract(text, f"{_ANY_CASE_BREAK}*$", 0))
    hit = docs.join(hits, F.col("_row") == F.col("_hit_id"))
    return clean.unionByName(hit.withColumn(text, cut).select(columns))
