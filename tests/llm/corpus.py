"""Small made-up corpora for the tests, with odd rows."""

from __future__ import annotations

import random

ODD = [None, "", " \n\t ", "one", "#", "\x1c\x1d", "é" * 50, "a b c d"]


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Invented words with line breaks and some doubled spaces."""
    parts = []
    for _ in range(words):
        parts.append(f"w{rng.randrange(vocabulary)}" + rng.choice(["", "", "é", ","]))
        parts.append(rng.choice([" ", " ", " ", "  ", "\n"]))
    return "".join(parts)


def shared_texts(seed: int = 1, n: int = 40) -> list[str | None]:
    """Texts with exact copies, shared passages, inner repeats and odd rows."""
    rng = random.Random(seed)
    passages = [prose(rng, 60) for _ in range(4)]
    texts: list[str | None] = [prose(rng, rng.randrange(5, 250)) for _ in range(n)]
    for k in range(0, n, 3):
        texts[k] = prose(rng, 20) + rng.choice(passages)[rng.randrange(40) :] + prose(rng, 20)
    texts += [texts[1], texts[1], texts[4], passages[0] + passages[0], "spam! " * 300, "x" * 900]
    return texts + ODD + ODD


def table(spark, texts, **extra):
    """``documents`` rows for ``texts``, with columns that clash with results."""
    rows = [(k, t, "en", "made up", None if t is None else len(t), 7) for k, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, n_removed long"
    ).repartition(3)
