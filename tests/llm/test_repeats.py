"""Repeated passages and byte strings against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from feedline.llm import suffixes
from feedline.llm.passages import remove_repeated_passages
from feedline.llm.repeats import row_key, texts_with
from feedline.llm.storage import kept_table
from feedline.llm.suffixes import remove_repeated_bytes
from feedline.llm.words import window_hashes
from tests.llm.corpus import prose, shared_texts, table


def brute(units: list, length: int) -> list[list[bool]]:
    """For each text, which units a repeated window covers."""
    count = Counter(tuple(u[i : i + length]) for u in units for i in range(len(u) - length + 1))
    marks = []
    for u in units:
        gone = [False] * len(u)
        for i in range(len(u) - length + 1):
            if count[tuple(u[i : i + length])] > 1:
                gone[i : i + length] = [True] * length
        marks.append(gone)
    return marks


def test_window_hashes_tell_windows_apart():
    values = np.random.default_rng(3).integers(0, 3, 200).astype(np.uint64)
    for length in (1, 2, 5, 7, 35):
        hashes = window_hashes(values, length)
        windows = [tuple(values[i : i + length].tolist()) for i in range(200 - length + 1)]
        assert len(hashes) == len(windows)
        assert len(set(zip(windows, hashes.tolist()))) == len(set(windows)) == len(set(hashes.tolist()))
    assert len(window_hashes(values[:3], 4)) == 0


@pytest.mark.parametrize("window", [35, 25])
def test_passages_match_brute_force(spark, window):
    texts = shared_texts()
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    found = {r.doc_id: r for r in remove_repeated_passages(table(spark, texts), window).collect()}
    assert len(found) == len(texts)
    for k, gone in enumerate(brute(words, window)):
        kept = [w for w, g in zip(words[k], gone) if not g]
        assert (found[k].n_words, found[k].n_removed) == (len(words[k]), sum(gone))
        assert re.findall(r"[^\x20\x09-\x0D]+", found[k].text or "") == kept
        assert sum(gone) or found[k].text == texts[k]
        assert found[k].lang == "en"


def test_byte_strings_match_brute_force(spark):
    texts = shared_texts(2)
    data = [(t or "").encode() for t in texts]
    for length in (100, 400):
        found = {r.doc_id: r for r in remove_repeated_bytes(table(spark, texts), length).collect()}
        assert len(found) == len(texts)
        for k, gone in enumerate(brute(data, length)):
            kept = bytes(b for b, g in zip(data[k], gone) if not g)
            spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
            row = found[k]
            assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data[k]), sum(gone), spans), k
            assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
            assert row.text == (None if texts[k] is None else kept.decode("utf-8", "ignore"))


def test_empty_table(spark):
    none = table(spark, ["x"]).limit(0)
    assert remove_repeated_passages(none).count() == remove_repeated_bytes(none).count() == 0


def test_rows_that_repeat_an_id(spark):
    """Equal rows are copies of each other; other texts under the same id are not."""
    text, other = (" ".join(f"{c}{i}" for i in range(150)) for c in "ab")
    docs = spark.createDataFrame([(1, text), (1, text), (1, other), (None, "c " + other[5:])], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(docs).collect()) == [148, 148, 150, 150]
    assert all(r.n_removed > 500 for r in remove_repeated_bytes(docs).collect())


def most_python_steps(plan, above: int = 0) -> int:
    """The most Python steps that one stage of a physical plan has in a row."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return most_python_steps(plan.initialPlan())
    own = 0 if "Exchange" in name else above + ("Python" in name or "Arrow" in name or "Pandas" in name)
    below = plan.children()
    return max([own] + [most_python_steps(below.apply(k), own) for k in range(below.size())])


def test_a_core_needs_one_python_process(spark):
    """Also when few texts have findings, and when the result is filtered."""
    docs = table(spark, shared_texts())
    keyed = docs.withColumn("_row", row_key("doc_id", "text"))
    found = kept_table(keyed.limit(3).select(F.col("_row").alias("row"), F.array(F.lit(0)).alias("places")), "few")
    joined = texts_with(found, keyed.select("_row", "text")).select("_row", "text")
    cut = remove_repeated_bytes(docs).where(F.length("text") > 3)
    for result in (joined.mapInArrow(lambda batches: batches, joined.schema), cut, remove_repeated_passages(docs).where("n_words > 3")):
        assert most_python_steps(result._jdf.queryExecution().executedPlan()) == 1


def test_a_common_string_in_different_texts_makes_no_large_group():
    """Whether the string is shorter than a window or longer, and whatever stands around it."""
    rng = random.Random(5)
    for size in (10, 50, 90, 150):
        common = prose(rng, size)
        texts = [prose(rng, 120) + common + prose(rng, 120) for _ in range(100)]
        marks = [suffixes.anchor_runs(t.encode(), 400)[1] for t in texts]
        batch = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array(texts), pa.array(marks)], ["row", "text", "places"])
        keys = [k for b in suffixes.stretch_rows(iter([batch]), 400) for k in b.column(0).to_pylist()]
        assert len(keys) == len(set(keys)) > 100


def test_stretches_hold_every_window_once():
    rng = random.Random(5)
    for text in (rng.randbytes(3000), b"x" * 900, b"abc" * 400 + rng.randbytes(500), rng.randbytes(400)):
        cores, _, starts, counts = suffixes.stretches(text, suffixes.anchor_runs(text, 400)[1], 400)
        assert suffixes.ranges(starts, counts).tolist() == list(range(len(text) - 399))
        assert len(cores) == len(counts) and counts.max() <= suffixes.STRETCH


def test_the_corpus_keeps_no_short_passage_that_repeats(spark):
    """Strings of 400 bytes go, and so do passages of many short words."""
    own = [" ".join(f"{k}{c}" for k in range(60)) for c in "abcd"]
    short, long = " ".join(f"s{k}" for k in range(50)), "x".join(f"{k:05d}" for k in range(100))
    texts = [f"{own[0]} {short} end", f"{own[1]} {short}", f"{own[2]} {long}", f"{own[3]} {long} end", short]
    assert len(short) < 400 < len(long)
    left = corpus_pipeline.repeated_strings(spark, table(spark, texts).withColumn("n_chars", F.lit(0)), "")
    assert {r.doc_id: r.text.split() for r in left.collect()} == {
        k: own[k].split() + ["end"] * (k in (0, 3)) for k in range(4)
    }
