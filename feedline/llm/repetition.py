"""Quality rules that measure how much of a text repeats itself.

For several n-gram lengths, a rolling hash marks every n-gram that occurs more
than once in the text; the rule compares the characters inside marked n-grams,
each counted once, with all characters in words. Whole lines that occur again
are measured in the same way. Each text is judged alone, so the rules need no
shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.words import covered, repeated, text_bytes, window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
#: Largest share of characters that duplicated n-grams may hold, by n. The
#: limits fall with n, as a longer repeat is less likely to be chance.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters, and of lines, that repeats of earlier lines may hold.
LINE_CHARS_LIMIT = 0.20
LINES_LIMIT = 0.30
MIN_WORDS = 10
WINDOW = 5
MAX_REPEAT_PERCENT = 20

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeat_share double, dup_line_share double"
)


def measure(text: str | None) -> tuple:
    """The values of ``MEASURES`` for one text; a null text has no words."""
    text = text or ""
    data = text_bytes(text)
    words = data.split()
    lengths = map(len, words) if data.isascii() else (len(w.decode("utf-8", "surrogatepass")) for w in words)
    sizes = np.fromiter(lengths, np.int64, len(words))
    total = int(sizes.sum())
    symbols = sum(text.count(c) for c in SYMBOLS)

    seen: set[bytes] = set()
    n_lines = n_dup_lines = dup_chars = all_chars = 0
    for line in data.split(b"\n"):
        if not line.strip():  # bytes.strip removes the same white space that ends words
            continue
        n_lines += 1
        all_chars += len(line)
        if line in seen:
            n_dup_lines += 1
            dup_chars += len(line)
        seen.add(line)

    hashes = word_hashes(words)
    n_repeat_words, worst, good = 0, 0.0, True
    for n, limit in NGRAM_LIMITS.items():
        starts = np.flatnonzero(repeated(window_hashes(hashes, n)))
        if not len(starts):  # then no longer n-gram repeats either
            break
        inside = covered(starts, n, len(words))
        if n == WINDOW:
            n_repeat_words = int(inside.sum())
        share = float(sizes[inside].sum()) / total
        worst = max(worst, share)
        good &= share <= limit
    line_share = dup_chars / all_chars if all_chars else 0.0
    good &= line_share <= LINE_CHARS_LIMIT and n_dup_lines <= LINES_LIMIT * n_lines
    failed = len(words) < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * len(words)
    return (
        len(words), total, symbols, n_dup_lines, n_repeat_words,
        failed, bool(good and not failed), worst, line_share,
    )


def with_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``MEASURES``.

    ``n_repeat_words`` counts words in 5-word windows found twice or more;
    ``kept`` is the verdict of all rules. Null and empty texts have no words
    and are not kept. Every row is measured alone, so repeated rows get equal
    values. Columns of ``docs`` that have a measure's name are replaced.
    """
    names = [field.split()[0] for field in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def measures(texts):
        return pd.DataFrame([measure(t) for t in texts], columns=names)

    others = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(*others, measures(F.col(text)).alias("_measures")).select(*others, "_measures.*")
