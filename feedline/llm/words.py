"""Words and windows of words as 64-bit hashes, in numpy.

A word is a longest run of bytes other than ASCII white space (space and
0x09 to 0x0D), which is exactly how ``bytes.split`` cuts. A word's hash is
SipHash under a fixed key, so every task and every run agrees on it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

MULTIPLIER = 0x9E3779B97F4A7C15
SECOND_MULTIPLIER = 0xC2B2AE3D27D4EB4F


def text_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a null text has none."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash for each word."""
    if not words:
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def window_hashes(hashes: np.ndarray, length: int, multiplier: int = MULTIPLIER) -> np.ndarray:
    """A rolling hash for each window of ``length`` neighbours.

    Element i covers ``hashes[i : i + length]``. The window is put together
    from blocks whose lengths are powers of two, so the work grows with the
    logarithm of ``length``.
    """
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    block, size, done = hashes, 1, 0
    out = np.zeros(len(hashes) + 1, np.uint64)
    while True:
        shift = np.uint64(pow(multiplier, size, 1 << 64))
        if length & size:
            kept = len(hashes) - done - size + 1
            out = out[:kept] * shift + block[done : done + kept]
            done += size
        if size * 2 > length:
            return out[:count]
        block = block[: len(block) - size] * shift + block[size:]
        size *= 2


def repeated(values: np.ndarray) -> np.ndarray:
    """For each value, whether it occurs more than once."""
    if len(values) < 2:
        return np.zeros(len(values), bool)
    ordered = np.sort(values)
    if not (ordered[1:] == ordered[:-1]).any():
        return np.zeros(len(values), bool)
    _, group, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[group] > 1


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a window of ``length`` from one of ``starts``."""
    steps = np.zeros(total + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, total), -1)
    return np.cumsum(steps[:-1]) > 0
