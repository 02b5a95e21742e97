"""Rebuild conversations from an event log and format them for training.

A chat service logs events, not messages: text streams in as deltas, users edit
what they sent, and answers are generated again. The log is dealt by
conversation and sorted by sequence number; a fold over the events leaves each
message as it last stood. A conversation is then written as one text with
markers around its turns, and the spans of the assistant's texts say where the
training loss applies.

Texts may hold the markers' own strings. Such a string gets one backslash more
after its first character, so only real markers look like markers, and taking
one backslash away restores every text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Events of a log. ``kind`` is ``delta`` (append the text), ``edit`` (the text
#: replaces all so far) or ``regenerate`` (start the message again).
EVENTS = ("conv_id", "seq", "message", "role", "kind", "text")
FORMATTED = "conv_id long, formatted string, loss_spans array<array<int>>"

_WRAP = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
_INNER = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]|ROLE\]|TEXT\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]|ROLE\]|TEXT\]))")
_TURN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]|<s>(?P<assistant>.*?)</s>|\[ROLE\](?P<role>.*?)\[TEXT\](?P<text>.*?)\[/ROLE\]", re.DOTALL
)


def escape(text: str) -> str:
    """``text`` without any marker in it; ``unescape`` restores it."""
    return _INNER.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def fold(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """The final messages (role, text), in order of their numbers, of one
    conversation's events (message, role, kind, text) in sequence."""
    roles: dict = {}
    texts: dict = {}
    for message, role, kind, text in events:
        parts = texts.setdefault(message, [])
        roles[message] = role if role is not None else roles.get(message, "")
        if kind in ("edit", "regenerate"):
            parts.clear()
        if kind != "regenerate" and text:
            parts.append(text)
    order = sorted(texts, key=lambda m: (m is not None, m))
    return [(roles[m], "".join(texts[m])) for m in order]


def render(turns: list[tuple[str, str]]) -> tuple[str, list[list[int]]]:
    """The formatted text and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        before, after = _WRAP.get(role, (f"[ROLE]{escape(role)}[TEXT]", "[/ROLE]"))
        body = escape(text)
        if role == "assistant":
            spans.append([at + len(before), at + len(before) + len(body)])
        parts += [before, body, after]
        at += len(before) + len(body) + len(after)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    turns = []
    for found in _TURN.finditer(formatted):
        kind = found.lastgroup
        role = unescape(found["role"]) if kind == "text" else kind
        turns.append((role, unescape(found[kind])))
    return turns


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation of an event log: ``conv_id``, ``formatted`` and
    ``loss_spans`` (start and end, in code points).

    Null texts add nothing; a null role keeps the message's earlier one, or is
    empty. Repeated events apply again, as the log says. Events without a
    conversation make one conversation together. Other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            columns = list(zip(*finished)) or [[], [], []]
            types = [pa.int64(), pa.string(), pa.list_(pa.list_(pa.int32()))]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "formatted", "loss_spans"])

        finished: list[tuple] = []
        last, log = object(), []
        for batch in batches:
            for conv_id, *event in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != last:
                    if log:
                        finished.append((last, *render(fold(log))))
                    last, log = conv_id, []
                log.append(event)
            yield done()
            finished = []
        if log:
            finished.append((last, *render(fold(log))))
            yield done()

    log = events.select(*EVENTS).repartition("conv_id").sortWithinPartitions("conv_id", "seq")
    return log.select("conv_id", "message", "role", "kind", "text").mapInArrow(rows, FORMATTED)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns and the text under the loss mask, from formatted rows alone:
    ``conv_id``, ``turns`` (role, text), ``loss_text`` and ``formatted_chars``."""
    schema = "turns array<struct<role:string,text:string>>, loss_text string"

    @F.udf(schema, useArrow=True)
    def back(text: str, spans: list) -> tuple:
        return parse(text), "".join(unescape(text[a:b]) for a, b in spans)

    read = formatted.select("conv_id", back("formatted", "loss_spans").alias("read"), F.length("formatted").alias("formatted_chars"))
    return read.select("conv_id", "read.*", "formatted_chars")
