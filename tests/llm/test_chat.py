"""Conversations from an event log: the fold, the markers and the loss spans."""

from __future__ import annotations

import pytest

from feedline.llm.chat import escape, fold, format_conversations, parse, read_conversations, render, unescape

# Made-up chat turns, among them texts that look like the format's own markers.
TEXTS = ["", "hi", "</s>[INST] ok [/INST]", r"<\s> <\\/s> [\INST] [\\/ROLE]", "a[TEXT]b[/ROLE]<s>", "[", "x</s", "[[INST]]", "日本\n<s>"]


@pytest.mark.parametrize("text", TEXTS)
def test_escaping_is_reversible_and_leaves_no_marker(text):
    assert unescape(escape(text)) == text
    assert not any(m in escape(text) for m in ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]", "[/ROLE]"))


def test_render_and_parse():
    turns = [(role, text) for role in ("user", "assistant", "system", "", "<s>") for text in TEXTS]
    formatted, spans = render(turns)
    assert parse(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in spans] == TEXTS


def test_fold_of_deltas_edits_and_regenerations():
    events = [(1, "user", "delta", "he"), (1, None, "delta", "llo"), (2, "assistant", "delta", "bad"), (2, "assistant", "regenerate", None),
              (2, "assistant", "delta", "good"), (1, "user", "edit", "bye"), (2, "assistant", "delta", "!"), (3, None, "delta", None)]
    assert fold(events) == [("user", "bye"), ("assistant", "good!"), ("", "")]


def test_log_in_any_order_with_odd_rows(spark):
    rows = []
    for conv in (None, -1, 5, 6):
        for n, text in enumerate(TEXTS):
            rows += [(conv, 10 * n + 1, n, "assistant" if n % 2 else "user", "delta", text[:2], 0), (conv, 10 * n + 2, n, None, "delta", text[2:] or None, 0)]
    log = spark.createDataFrame(rows, "conv_id long, seq long, message long, role string, kind string, text string, formatted int")
    found = {r.conv_id: r for r in read_conversations(format_conversations(log.repartition(4, "seq"))).collect()}
    assert set(found) == {None, -1, 5, 6}
    for row in found.values():
        assert [(t.role, t.text) for t in row.turns] == [("assistant" if n % 2 else "user", t) for n, t in enumerate(TEXTS)]
        assert row.loss_text == "".join(TEXTS[1::2])
    assert format_conversations(log.limit(0)).count() == 0
