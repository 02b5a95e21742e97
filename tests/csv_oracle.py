"""A plain-Python reading of the CSV rules, used as a brute-force check of
the Spark expressions: a character-by-character RFC 4180 tokenizer and the
typing rules for bigint and double fields."""

from __future__ import annotations

import math
import re

_LONG = re.compile(r"[+-]?[0-9]+")
_DOUBLE = re.compile(r"\s*[+-]?(?:(?i:nan|inf|infinity)|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*")


def line_end(text: str, i: int) -> int:
    """The length of the line ending (LF or CRLF) at ``i``, else 0."""
    return 1 if text[i] == "\n" else 2 if text[i : i + 2] == "\r\n" else 0


def records(text: str) -> list[tuple[str, list[str]]]:
    """(source text, field values) per record; empty lines skipped.

    A quote opens a quoted field only at the start of a field; inside it a
    doubled quote is one quote; after the closing quote the rest of the field
    is taken literally; an unclosed quote runs to the end of the text."""
    if text.startswith("\ufeff"):
        text = text[1:]
    out = []
    i, n = 0, len(text)
    while i < n:
        if line_end(text, i):
            i += line_end(text, i)
            continue
        start = i
        fields = []
        while True:
            field = []
            if i < n and text[i] == '"':
                i += 1
                while i < n:
                    if text[i] == '"':
                        if i + 1 < n and text[i + 1] == '"':
                            field.append('"')
                            i += 2
                            continue
                        i += 1
                        break
                    field.append(text[i])
                    i += 1
            while i < n and text[i] != "," and not line_end(text, i):
                field.append(text[i])
                i += 1
            fields.append("".join(field))
            if i < n and text[i] == ",":
                i += 1
                continue
            break
        out.append((text[start:i], fields))
    return out


def to_long(v: str | None):
    if v is None or v == "" or not _LONG.fullmatch(v):
        return None
    x = int(v)
    return x if -(2**63) <= x < 2**63 else None


def to_double(v: str | None):
    if v is None or v == "" or not _DOUBLE.fullmatch(v):
        return None
    return float(v.strip())


def to_string(v: str | None):
    return None if v == "" else v


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b
