"""Repetition measures against a plain count."""

from __future__ import annotations

import re
from collections import Counter

from feedline.llm.repetition import with_repetition
from tests.llm.corpus import prose, shared_texts, table


def test_measures_match_a_plain_count(spark):
    texts = shared_texts(3) + ["a #b\n\na #b\na #b \n\x1c", "one two three four five " * 4, "x y\r\n" * 30]
    found = {r.doc_id: r for r in with_repetition(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        repeat = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 10 or 100 * len(repeat) > 20 * len(words)
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeat))
        assert row.base_failed == failed
        assert not (failed and row.kept)


def test_plain_prose_is_kept_and_long_repeats_are_not(spark):
    import random

    rng = random.Random(2)
    plain, part = prose(rng, 600, 5000), prose(rng, 55, 5000)
    rows = with_repetition(table(spark, [plain, prose(rng, 500, 5000) + part + part])).orderBy("doc_id").collect()
    assert rows[0].kept and not rows[0].base_failed
    # 110 of 610 words pass the base limit of a fifth, but not the limits for longer n-grams.
    assert not rows[1].base_failed and not rows[1].kept
    assert with_repetition(table(spark, ["a"]).limit(0)).count() == 0
