"""Encode texts with a published tokenizer file, inside Spark tasks."""

from __future__ import annotations

import os
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from feedline.llm.words import MULTIPLIER, text_bytes

#: Most words and pieces whose ids a task keeps; one beyond them is encoded each time.
KEPT_WORDS = 1_000_000
#: Longer words are never kept.
KEPT_WORD_BYTES = 64
#: Slots of the table that finds them: a power of two, well above their number.
SLOTS = 1 << 21
#: How long an unused encoder is kept.
IDLE_SECONDS = 3
#: Bytes of text that are looked up at once.
CHUNK = 1 << 18
#: Letters that no rule joins or splits, and what may follow them.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.]?)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: A random odd number for each byte value that isn't white space, the same in every run.
BYTE_CODES = np.random.default_rng(3).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_CODES[[32, *range(9, 14)]] = 0
#: Factors for the places in a word.
PLACE_FACTORS = np.array([pow(MULTIPLIER, k, 1 << 64) for k in range(KEPT_WORD_BYTES)], np.uint64)
#: Tells the hashes of pieces from those of words.
PIECE = np.uint64(0x5851F42D4C957F2C)


class Words:
    """The words in some bytes: where each starts, its length, and a 64-bit
    hash, which says nothing for words longer than ``KEPT_WORD_BYTES``."""

    def __init__(self, data: bytes):
        self.data = data
        view = np.frombuffer(data, np.uint8)
        letters = BYTE_CODES[view] != 0
        edges = np.flatnonzero(np.diff(letters, prepend=False, append=False))
        self.starts, ends = edges[::2], edges[1::2]
        self.sizes = ends - self.starts
        self.hashes = np.empty(len(self.starts), np.uint64)
        firsts = np.unique(np.searchsorted(self.starts, np.arange(0, len(data), CHUNK)))
        for low, high in zip(firsts, [*firsts[1:], len(self.starts)]):
            if low < high:
                begin, starts = self.starts[low], self.starts[low:high] - self.starts[low]
                codes = BYTE_CODES[view[begin : ends[high - 1]]]
                place = np.zeros(len(codes), np.int64)
                place[starts[1:]] = starts[1:] - starts[:-1]
                place = np.arange(len(codes)) - np.cumsum(place)
                codes *= PLACE_FACTORS[np.minimum(place, KEPT_WORD_BYTES - 1)]
                self.hashes[low:high] = np.add.reduceat(codes, starts)
        self.hashes |= np.uint64(1)  # zero marks a free slot

    def __getitem__(self, at: int) -> bytes:
        return self.data[self.starts[at] : self.starts[at] + self.sizes[at]]


class IdTable:
    """The ids of many words in flat arrays, found by the words' hashes."""

    def __init__(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.where = np.zeros(SLOTS, np.int32)
        #: For each word kept: where its ids begin, and after the last word where they end.
        self.begins = np.zeros(KEPT_WORDS + 1, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.count = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1."""
        slots = (hashes >> np.uint64(20)).astype(np.int64) % SLOTS
        found = np.where(self.keys[slots] == hashes, self.where[slots], -1)
        open_ones = np.flatnonzero((found < 0) & (self.keys[slots] != 0))
        while len(open_ones):
            slots[open_ones] = (slots[open_ones] + 1) % SLOTS
            keys = self.keys[slots[open_ones]]
            hit = keys == hashes[open_ones]
            found[open_ones[hit]] = self.where[slots[open_ones[hit]]]
            open_ones = open_ones[~hit & (keys != 0)]
        return found

    def room(self, size: int) -> int:
        """Where ``size`` more ids can be written, after those of the words kept."""
        end = int(self.begins[self.count])
        if end + size > len(self.ids):
            self.ids = np.concatenate([self.ids[:end], np.zeros(max(size, end // 2), np.uint32)])
        return end

    def add(self, hashes: np.ndarray, ids: list[np.ndarray]) -> np.ndarray:
        """Write the ids of words that aren't in the table, each given once,
        and return where each word's begin. They stay until the next call; the
        first words stay for good, as long as there is room."""
        ends = np.cumsum([len(i) for i in ids])
        end = self.room(int(ends[-1]))
        self.ids[end : end + ends[-1]] = np.concatenate(ids)
        ends += end
        new = min(len(hashes), KEPT_WORDS - self.count)
        self.begins[self.count + 1 : self.count + new + 1] = ends[:new]
        numbers = np.arange(self.count, self.count + new, dtype=np.int32)
        slots = (hashes[:new] >> np.uint64(20)).astype(np.int64) % SLOTS
        left = np.arange(new)
        while len(left):
            free = left[self.keys[slots[left]] == 0]
            self.keys[slots[free]] = hashes[free]  # of several words for one slot, the last gets it
            self.where[slots[free]] = numbers[free]
            left = left[self.where[slots[left]] != numbers[left]]
            slots[left] = (slots[left] + 1) % SLOTS
        self.count += new
        return np.concatenate([[end], ends[:-1]])


class WordEncoder:
    """Ids of whole texts for vocabularies that drop white space and case.

    Such a tokenizer never joins or changes characters across white space, so
    a text's ids are its words' ids in order. Each distinct word is encoded
    once and its ids are kept. A run of letters is one piece whatever its
    case, so plain words go straight to the tokenizer's model without the
    regular expressions that cut other words into pieces.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        whole, *words = self.pieces_ids([b"A b", b"a", b"B"])
        if whole.tolist() != np.concatenate(words).tolist():
            raise ValueError(f"{path} doesn't encode words independently of case and the white space around them")
        #: Ids of words, and of pieces as the model spells them, which words in other case or before other marks share.
        self.kept = IdTable()
        #: How the model spells each letter of a plain word.
        self.spelling = str.maketrans({letter: self.spelled(letter) for letter in filter(PLAIN_WORD.fullmatch, map(chr, range(256)))})
        #: Ids of what may follow the letters.
        self.marks = {mark: self.pieces_ids([mark.encode()])[0] for mark in ("", ",", ".")}
        sample = "Don't stop. A b, Ab Élève"
        if self.pieces_ids([sample.encode()])[0].tolist() != self.encode(sample).tolist():
            raise ValueError(f"{path} doesn't keep letters together and apart from punctuation")

    def spelled(self, letter: str) -> str:
        """A letter after the tokenizer's normalizing and byte mapping."""
        ((piece, _),) = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(letter))
        return piece

    def pieces_ids(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word by way of the whole tokenizer."""
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        return [np.array(encoding.ids, np.uint32) for encoding in found]

    def model_ids(self, pieces: list[str]) -> list[np.ndarray]:
        """The ids of pieces as the model spells them; each is given once."""
        if not pieces:
            return []
        words = Words("\n".join(pieces).encode())
        hashes = words.hashes ^ PIECE
        numbers = np.where(words.sizes <= KEPT_WORD_BYTES, self.kept.find(hashes), -1)
        begins, ids = self.kept.begins, self.kept.ids
        found = [ids[begins[n] : begins[n + 1]].copy() if n >= 0 else None for n in numbers.tolist()]
        new = [at for at, known in enumerate(found) if known is None]
        for at in new:
            found[at] = np.array([token.id for token in self.model.tokenize(pieces[at])], np.uint32)
        short = [at for at in new if words.sizes[at] <= KEPT_WORD_BYTES]
        if short:
            self.kept.add(hashes[short], [found[at] for at in short])
        return found

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word."""
        plain = [PLAIN_WORD.fullmatch(word) for word in b"\n".join(words).decode("utf-8", "replace").split("\n")]
        spelled = [p and p[1].translate(self.spelling) for p in plain]
        pieces = list(dict.fromkeys(filter(None, spelled)))
        ids = dict(zip(pieces, self.model_ids(pieces)))
        others = iter(self.pieces_ids([word for word, p in zip(words, plain) if not p]))
        return [(np.concatenate([ids[s], self.marks[p[2]]]) if p[2] else ids[s]) if p else next(others) for p, s in zip(plain, spelled)]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each whole text, without special tokens; null is empty."""
        parts = [text_bytes(text) for text in texts]
        words = Words(b"\n".join(parts).lower())  # A to Z alone, whose case changes nothing
        numbers = np.where(words.sizes <= KEPT_WORD_BYTES, self.kept.find(words.hashes), -1)
        missing = np.flatnonzero(numbers < 0)
        if len(missing):
            # Long words stand for themselves and come last, where the table needn't keep them.
            long = words.sizes[missing] > KEPT_WORD_BYTES
            name = np.where(long, missing.astype(np.uint64), words.hashes[missing])
            order = np.lexsort((name, long))
            new = np.append(True, (name[order][1:] != name[order][:-1]) | (long[order][1:] != long[order][:-1]))
            same = np.empty(len(missing), np.int64)
            same[order] = np.cumsum(new) - 1
            first = missing[order[new]]
            ids = self.encode_words([words[at] for at in first])
            begins = self.kept.add(words.hashes[first[: len(first) - long.sum()]], ids)
        starts = self.kept.begins[numbers].astype(np.int64)
        sizes = self.kept.begins[numbers + 1] - starts
        if len(missing):
            starts[missing] = begins[same]
            sizes[missing] = np.array([len(i) for i in ids])[same]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        found = self.kept.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        last = np.searchsorted(words.starts, np.cumsum([len(p) + 1 for p in parts]))
        return np.split(found, ends[last[:-1]])

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one whole text."""
        return self.encode_all([text])[0]

    def encode_column(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a column, one after another."""
        group: list[str | None] = []
        size = 0
        for text in texts:
            group.append(text.as_py())
            size += len(group[-1] or "")
            if size >= CHUNK:
                yield from self.encode_all(group)
                group, size = [], 0
        if group:
            yield from self.encode_all(group)


#: Encoders that no task uses just now, each with the timer that drops it.
_idle: dict[str, tuple[WordEncoder, threading.Timer]] = {}


@contextmanager
def word_encoder(path: str) -> Iterator[WordEncoder]:
    """An encoder for a file. The next task of this Python worker goes on with
    it and the words it knows; after ``IDLE_SECONDS`` without one it's dropped,
    so that it takes no memory from the steps that follow."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder, timer = _idle.pop(path, (None, None))
    if timer:
        timer.cancel()
    encoder = encoder or WordEncoder(path)
    try:
        yield encoder
    finally:
        timer = threading.Timer(IDLE_SECONDS, _idle.pop, (path, None))
        timer.daemon = True
        _idle[path] = encoder, timer
        timer.start()


def vocabulary_size(path: str) -> int:
    """Ids that the file can produce, added tokens included."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True)
