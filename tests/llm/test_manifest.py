"""The Merkle tree against one built level by level in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from feedline.llm import manifest
from tests.llm.corpus import ODD

COLUMNS = ["doc_id", "lang", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(level):
    """The root, and each leaf's siblings."""
    proofs, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for proof, k in zip(proofs, at):
            if k ^ 1 < len(level):
                proof.append(level[k ^ 1])
        level = [sha("".join(level[k : k + 2])) for k in range(0, len(level), 2)]
        at = [k // 2 for k in at]
    return level[0], proofs


def expected(rows):
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: sorted(((r[0] is not None, r[0] or 0), leaf(r)) for r in rows if r[1] == g) for g in groups}
    trees = {g: tree([d for _, d in leaves[g]]) for g in groups}
    root, above = tree([trees[g][0] for g in groups])
    return sorted(
        (d, sha("".join(own + top)), trees[g][0], root)
        for g, top in zip(groups, above)
        for (_, d), own in zip(leaves[g], trees[g][1])
    )


@pytest.mark.parametrize("levels", [2, 10])
def test_roots_and_proofs_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rng = random.Random(7)
    rows = [(k, rng.choice(["en"] * 6 + [None, "", "é", "Z", "a"]), f"text {k % 9}") for k in range(70)]
    rows += [(100 + k, "odd", text) for k, text in enumerate(ODD)] + [(1, "en", "again"), (1, "en", "again"), (None, "en", None), (5, "alone", "x" * 5000)]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, lang string, text string, root int").repartition(3)
    found = manifest.with_proofs(docs, COLUMNS)
    assert found.columns == ["doc_id", "lang", "leaf", "proof", "subroot", "root"]
    found = found.withColumn("folded", manifest.folded("leaf", "proof")).withColumn("other", manifest.folded(F.sha2("leaf", 256), "proof"))
    got = found.select("leaf", manifest.proof_digest("proof"), "subroot", "root", "folded", "other").collect()
    assert sorted(tuple(r)[:4] for r in got) == expected(rows)
    assert all(r.folded == r.root != r.other for r in got)


def test_small_and_empty_tables(spark):
    one = spark.createDataFrame([(1, None, "a")], "doc_id long, lang string, text string")
    (row,) = manifest.with_proofs(one, COLUMNS).collect()
    assert row.leaf == row.subroot == row.root == leaf((1, None, "a")) and row.proof == []
    assert manifest.with_proofs(one.where("false"), COLUMNS).collect() == []
