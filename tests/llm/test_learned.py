"""The learned operators: held-out accuracy, gradients and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedline.llm import neighbours, pages, queries
from feedline.sources.tables import read_table
from tests.conftest import data
from tests.llm.corpus import ODD, prose, table


def test_quality_of_held_out_documents(spark):
    found = queries.quality_scores(spark, data("sf0.01"))
    labels = read_table(spark, data("sf0.01"), "labels").where("quality IS NOT NULL")
    rows = found.join(labels, "doc_id").where("held_out").select("quality", "score", "predicted").collect()
    assert np.mean([r.quality == r.predicted for r in rows]) > 0.95
    good, bad = ([r.score for r in rows if r.quality == v] for v in (1, 0))
    assert np.mean([[a > b for a in good] for b in bad]) > 0.97
    assert found.count() == read_table(spark, data("sf0.01"), "documents").count()


def test_scores_of_odd_rows(spark):
    docs = table(spark, ["aaa bbb " * 9, "zzz yyy " * 9, *ODD]).withColumn("score", F.lit("replaced"))
    labels = spark.createDataFrame([(0, 1), (1, 0), (None, 1), (5, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in neighbours.with_score(docs, neighbours.fit(docs, labels, "quality")).collect()}
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] == scores[3] == 0.5
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(ODD) + 2
    untaught = neighbours.fit(docs, labels.limit(0), "quality")
    assert {r.score for r in neighbours.with_score(docs, untaught).collect()} == {0.5}


def page(rng: random.Random, body: str) -> str:
    links = "".join(f"<li><a href='/{k}'>{prose(rng, 2)}</a>" for k in range(5))
    return (
        f"<!DOCTYPE html><head><title>no</title><style>p > a {{}}</style></head><body><nav class=top><ul>{links}</ul></nav>"
        f"<script>if (a < b) document.write('<p>no</p>')</script><div class='cookie-notice'>{prose(rng, 9)}</div>{body}"
        f"<div id=comments><p>{prose(rng, 30)}</div><footer>&copy; {prose(rng, 3)}</footer>"
    )


def test_elements_without_an_end_hide_no_text():
    for start in ("<head><meta charset=utf-8><title>no</title><body>", "<svg/>", "<svg class='a' />", "<svg>", "<object>", "<head><style>no</style>"):
        found = pages.blocks_of(f"{start}<p>one</p><svg><g><svg/>no</g></svg><p>two<script>no")
        assert [text for text, _ in found] == ["one", "two"], start


def test_main_text_of_pages(spark):
    rng = random.Random(6)
    htmls, expected = [], []
    for k in range(60):
        parts = [" ".join(prose(rng, 40).split()) for _ in range(4)]
        joined = "</p><p>".join(p.replace(" ", "\n  ", 3) for p in parts[1:])
        htmls.append(page(rng, f"<article><h1>{parts[0]} &amp; <b>&eacute;</b>t&#233;</h1><!-- <p>no --><p>{joined}</article>"))
        expected.append("\n".join([parts[0] + " & été", *parts[1:]]))
    odd = [None, "", "<", "<p", "no tags", "<article>", "</p></div>", "<b>x" * 5000, "<script>never closed"]
    found = spark.createDataFrame([(k, h, "old") for k, h in enumerate(htmls + odd)], "page_id long, html string, text string")
    texts = {r.page_id: r.text for r in pages.with_main_text(found, pages.fit(found)).collect()}
    assert [texts[k] for k in range(60)] == expected
    assert texts[60] == texts[61] == texts[68] == "" and len(texts) == 69
    assert pages.with_main_text(found.limit(0), pages.fit(found.limit(0))).count() == 0


def learned(htmls: list[str]) -> list[list[str]]:
    """The main blocks of each page, by a labeller trained on all of them."""
    model = pages.train([part for html in htmls for part in pages.lessons(html)])
    cut = [pages.blocks_of(html) for html in htmls]
    return [[text for (text, _), main in zip(b, m) if main] for b, m in zip(cut, model.main_blocks(cut))]


def test_long_pages_teach_too():
    rng = random.Random(7)
    menu = "".join(f"<li>item {k}" for k in range(90))
    texts = [[" ".join(prose(rng, 30).split()) for _ in range(3)] for _ in range(40)]
    assert learned([page(rng, f"<nav><ul>{menu}</ul></nav><article><p>{'<p>'.join(t)}</article>") for t in texts]) == texts
    with pytest.raises(ValueError, match="no main text"):
        learned(["<nav>menu</nav>"] * 5)


@pytest.mark.parametrize("start", ["<div role=main>", "<div id=content>", "<div class='x1'>"])
def test_articles_without_article_tags(start):
    rng = random.Random(8)
    texts = [[" ".join(prose(rng, 30).split()) for _ in range(4)] for _ in range(40)]
    assert learned([page(rng, f"{start}<p>{'<p>'.join(t)}</div>") for t in texts]) == texts


def test_lists_and_adverts_inside_articles():
    """Lists, tables and captions stay; adverts and menus in the same place go."""
    rng = random.Random(9)
    htmls, expected = [], []
    for _ in range(60):
        words = [" ".join(prose(rng, 6).split()) for _ in range(7)]
        parts = [
            (True, f"<p>{words[0]}</p>"), (True, f"<ul><li>{words[1]}</ul>"), (False, f"<ul class=ad><li>{words[2]}</ul>"),
            (True, f"<table><tr><th>{words[3]}</table>"), (True, f"<figure><figcaption>{words[4]}</figcaption></figure>"),
            (False, f"<nav><ol><li>{words[5]}</ol></nav>"), (True, f"<blockquote>{words[6]}</blockquote>"),
        ]
        order = rng.sample(range(7), 7)
        htmls.append(page(rng, "<article>" + "".join(parts[k][1] for k in order) + "</article>"))
        expected.append([words[k] for k in order if parts[k][0]])
    assert learned(htmls) == expected


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = pages.Labeller.new()
    model.gates, model.output = [g.astype(np.float64) for g in model.gates], model.output.astype(np.float64)
    inputs, there = pages.padded([rng.random((n, pages.INPUTS)) for n in (1, 4, 6)])
    targets = np.where(there > 0, rng.integers(0, 2, there.shape), np.nan)

    def loss() -> float:
        p = pages.sigmoid(model.states(inputs, there).astype(np.float64) @ model.output)
        return float(-np.nanmean(np.log(np.where(targets == 1, p, 1 - p)) + 0 * targets))

    for values, gradient in zip([*model.gates, model.output], model.step(inputs, there, targets)):
        for _ in range(8):
            at = tuple(rng.integers(0, n) for n in values.shape)
            old = values[at]
            values[at] = old + 1e-2
            up = loss()
            values[at] = old - 1e-2
            slope, values[at] = (up - loss()) / 2e-2, old
            assert abs(slope - gradient[at]) < 1e-3
