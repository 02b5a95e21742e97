"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from feedline.llm import jaccard
from feedline.llm.groups import connected_components
from feedline.llm.suffixes import remove_repeated_bytes
from tests.llm.corpus import ODD, prose, table


def near_copies(seed: int) -> list[str | None]:
    """Texts with copies that differ in a few words, and unrelated ones."""
    rng = random.Random(seed)
    texts: list[str | None] = []
    for size in (4, 7, 12, 25, 60, 200, 700):
        base = prose(rng, size, 3000).split()
        for edits in (0, 0, 1, 1, 1, 2, 3, size // 40, size // 25, size // 15):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(words[: len(words) - rng.randrange(2)]).upper() if rng.random() < 0.3 else " ".join(words))
    return texts + [prose(rng, 80, 3000) for _ in range(10)] + ODD


def brute(texts, n: int, percent: int):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    links = {
        (a, b) for a in range(len(sets)) for b in range(len(sets))
        if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    group = list(range(len(sets)))
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    degree = [len({frozenset(sets[b]) for b in range(len(sets)) if (a, b) in links} - {frozenset(sets[a])}) for a in range(len(sets))]
    return [(len(s), g, d) for s, g, d in zip(sets, group, degree)]


@pytest.mark.parametrize("n, percent, block", [(3, 90, 1500), (5, 80, 1500), (2, 80, 6)])
def test_groups_match_all_pairs(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    texts = near_copies(n)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard.similar_groups(table(spark, texts), n, percent).collect()}
    expected = brute(texts, n, percent)
    assert [found[k] for k in range(len(texts))] == expected


@pytest.mark.parametrize("percent", [80, 90])
def test_every_similar_pair_shares_a_key(percent):
    """The index alone loses no pair, at any size and on either side of a band's edge."""
    rng = np.random.default_rng(percent)
    chosen = set()
    for _ in range(1500):
        size = int(rng.integers(1, 300)) if rng.random() < 0.8 else int(rng.integers(300, 3000))
        one = rng.integers(0, 1 << 64, size, np.uint64)
        most = (100 - percent) * 2 * size // (100 + percent)
        fewer, more = rng.multinomial(most, [0.5, 0.5])
        other = np.concatenate([one[fewer:], rng.integers(0, 1 << 64, more, np.uint64)])
        common, union = size - fewer, size + more
        if len(other) and 100 * common >= percent * union:
            assert set(jaccard.index_keys(np.sort(one), percent).tolist()) & set(jaccard.index_keys(np.sort(other), percent).tolist())
        band = int(np.searchsorted(jaccard.band_starts(percent), size, "right")) - 1
        chosen.add(jaccard.scheme(band, percent).deletions)
    assert chosen == ({True, False} if percent == 80 else {False})


def test_large_sets_exactly_on_the_threshold_are_linked():
    """Products of such sizes don't fit a 32-bit float."""
    for part in range(19_651, 19_659, 2):
        members = np.arange(10 * part, dtype=np.uint64)
        assert jaccard.links_in([members[: 9 * part], members], np.zeros(2, bool), False, 90).tolist() == [[False, True], [True, False]]


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame(
        [(3, text), (2, text + " more"), (9, "other words"), (None, text), (4, None), (2, text + " more")], "doc_id long, text string"
    )
    assert sorted((r.doc_id or 0) for r in jaccard.one_of_each_group(docs).collect()) == [2, 4, 9]
    assert jaccard.one_of_each_group(docs.limit(0)).count() == 0


def test_copies_under_one_id_or_none_leave_one_whole_text(spark):
    """What stays has no copy left, so cutting repeated strings leaves it whole."""
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(150)) for c in "abcd")
    rows = [(1, one), (1, one), (1, two), (None, two), (None, three), (None, three), (5, four), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = jaccard.one_of_each_group(docs)
    assert left.columns == docs.columns
    found = [(r.doc_id, r.text) for r in remove_repeated_bytes(left).collect()]
    assert sorted(found, key=str) == sorted([(1, one), (1, two), (None, three), (5, four), (None, None), (None, None)], key=str)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {i: 0 for i in range(61)} | {k: 100 for k in range(100, 140)} | {200: 200, 201: 200}
    assert found == expected


def test_the_estimate_from_above_loses_no_link():
    """Made-up sets: near copies of a few sets, a passage that most share, and one very large set."""
    rng = np.random.default_rng(4)
    shared = rng.integers(0, 2**63, 60).astype(np.uint64)
    sets = [np.unique(rng.integers(0, 2**63, 40000).astype(np.uint64))]
    for _ in range(12):
        base = rng.integers(0, 2**63, rng.integers(1, 200)).astype(np.uint64)
        for lost in (0, 0.02, 0.05, 0.1, 0.2):
            kept = base[rng.random(len(base)) >= lost]
            sets.append(np.unique(np.concatenate([kept, shared]) if rng.random() < 0.7 else np.append(kept, base[:1])))
    sides = rng.random(len(sets)) < 0.5
    for percent in (80, 90):
        for apart in (False, True):
            expected = jaccard.exact_links(sets, sides, apart, percent)
            assert expected.any() and not expected.all()
            assert (jaccard.links_in(sets, sides, apart, percent) == expected).all()


def test_sketches_keep_linked_sets_together():
    """Made-up sets: near copies of a few sets, and sets that only have half of their members in common."""
    rng = np.random.default_rng(8)
    for percent in (80, 90):
        sets = []
        for size in (1, 9, 10, 200, 230, 20_000):
            base = rng.integers(0, 2**63, size).astype(np.uint64)
            for lost in (0, 0.04, 0.08, 0.12, 0.3):
                sets.append(np.unique(np.append(base[rng.random(size) >= lost], base[:1])))
        sizes = np.array([len(s) for s in sets])
        first = jaccard.maybe_linked_groups(sizes, [jaccard.sketch(s) for s in sets], percent)
        linked = jaccard.exact_links(sets, np.zeros(len(sets), bool), False, percent)
        assert linked.any()
        assert (first[:, None] == first[None, :])[linked].all()
    common = rng.integers(0, 2**63, 150).astype(np.uint64)
    halves = [np.append(common, rng.integers(0, 2**63, 150).astype(np.uint64)) for _ in range(50)]
    assert jaccard.maybe_linked_groups(np.full(50, 300), [jaccard.sketch(s) for s in halves], 80).tolist() == list(range(50))


def test_texts_with_a_common_passage_are_no_candidates(spark):
    """Each text shares two thirds of its words with all others, so many index keys agree, but none are similar enough."""
    rng = random.Random(3)
    passage = prose(rng, 200, 3000)
    texts = [f"{passage} {prose(rng, 100, 3000)}" for _ in range(40)]
    texts += [f"{texts[0]} more"]
    rows = table(spark, texts).selectExpr("doc_id AS doc", "text")
    sets = rows.mapInArrow(lambda batches: jaccard.set_rows(batches, 5), jaccard.SETS)
    found = rows.mapInArrow(lambda batches: jaccard.key_rows(batches, 5, 80), "key long, doc long")
    assert found.groupBy("key").count().where("count > 2").count() > 0
    assert {tuple(sorted(r)) for r in jaccard.candidate_ties(found, sets, 80).collect()} == {(0, 40)}
