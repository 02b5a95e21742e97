"""Benchmark text in documents against a scan in plain Python."""

from __future__ import annotations

import random
import re

from feedline.llm.benchmark import find_benchmark_text, remove_benchmark_text
from tests.llm.corpus import ODD, prose, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shouted(text):
    """A to Z alone, as other letters aren't lower-cased."""
    return re.sub("[a-z]", lambda m: m[0].upper(), text)


def corpus():
    rng = random.Random(4)
    items = [prose(rng, n) for n in (30, 10, 11, 4, 1)] + [None, "", "ÉTÉ Là " + prose(rng, 20)]
    docs = [prose(rng, 100) for _ in range(12)] + ODD
    docs += [prose(rng, 20) + "\n" + shouted(items[0]) + prose(rng, 9), items[1] * 2, "so: " + items[3] + "!", items[7], items[7].lower()]
    return docs, items + [items[1]]


def test_hits_match_a_plain_scan(spark):
    docs, items = corpus()
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r for r in find_benchmark_text(table(spark, docs), bench).collect()}
    windows = {}
    for k, item in enumerate(items):
        w = words(item)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(k))
    assert len(found) == len(docs)
    for k, text in enumerate(docs):
        w, hit, which = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    which |= windows[tuple(w[i : i + size])]
        assert (found[k].n_words, found[k].hits, found[k].items) == (len(w), sorted(hit), sorted(which)), k


def test_removal_of_documents_and_spans(spark):
    docs, items = corpus()
    bench = spark.createDataFrame([(0, items[0])], "item_id long, text string")
    n = len(docs)
    clean = {r.doc_id: r.text for r in remove_benchmark_text(table(spark, docs), bench).collect()}
    assert clean == {k: t for k, t in enumerate(docs) if k != n - 5}
    cut = {r.doc_id: r.text for r in remove_benchmark_text(table(spark, docs), bench, spans=True).collect()}
    assert {k: t for k, t in cut.items() if k != n - 5} == clean
    before, after = words(docs[n - 5]), words(cut[n - 5])
    at = len(words(docs[n - 5].split("\n" + shouted(items[0]))[0]))
    assert after == before[:at] + before[at + len(words(items[0])) :]


def test_empty_tables(spark):
    docs, items = corpus()
    bench = spark.createDataFrame([(0, items[0])], "item_id long, text string")
    assert find_benchmark_text(table(spark, docs).limit(0), bench).count() == 0
    rows = find_benchmark_text(table(spark, docs), bench.limit(0)).collect()
    assert len(rows) == len(docs) and not any(r.hits for r in rows)


def test_rows_that_share_an_id_are_judged_apart(spark):
    rng = random.Random(6)
    item, clean = prose(rng, 30), prose(rng, 40)
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    rows = [(1, clean), (1, clean + item), (None, clean), (None, item), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(1, clean), (2, None), (None, clean)]
    assert sorted(map(tuple, remove_benchmark_text(docs, bench).collect()), key=str) == kept


def test_windows_across_stretches(spark):
    rng = random.Random(8)
    text = prose(rng, 3300, vocabulary=10**6)
    parts = words(text)
    bench = spark.createDataFrame([(k, " ".join(parts[at : at + 10])) for k, at in enumerate((0, 991, 1000, 1995, len(parts) - 10))], "item_id long, text string")
    (row,) = find_benchmark_text(spark.createDataFrame([(1, text)], "doc_id long, text string"), bench).collect()
    assert row.hits == [*range(10), *range(991, 1010), *range(1995, 2005), *range(len(parts) - 10, len(parts))]
