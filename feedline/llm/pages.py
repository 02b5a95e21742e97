"""Extract the main text of web pages with a recurrent block labeller.

A page is cut into blocks of text at block-level tags. Each block becomes a
vector: names and classes of the tags around it, hashed words, and its length. A bidirectional LSTM, written in numpy, reads all blocks of a page in
order, so that what stands around a block counts, and says which belong to the
main text.

The labeller is trained on a bounded sample of the pages themselves. Its
teacher is a rule that only judges blocks whose surrounding tags name their
role; the labeller learns from them how the other blocks look.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.words import text_bytes, word_hashes

#: Pages that the labeller is trained on, at most; how many stretches of each, and their most blocks.
SAMPLE = 200
STRETCHES = 4
STRETCH_BLOCKS = 64
#: Words in a block that is running text, whatever stands around it.
LONG = 20
WORD_SLOTS = 16
#: Numbers for a block besides those for the names around it.
INPUTS = WORD_SLOTS + 2
HIDDEN = 12
STEPS = 80
#: Pages whose blocks are read together, when they have about equally many.
BATCH = 256

#: Elements inside which text flows on; every other tag ends a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without text of their own, and elements whose content is never text to read.
VOID = frozenset("area base head br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("iframe noscript object script select style svg template textarea title".split())
#: Of those, the ones whose content is no markup: without an end tag they take the rest of the page.
RAW = frozenset("script style textarea title".split())
#: Tags that name a role. The words also count as parts of classes, ids and ARIA roles.
MAIN_TAGS = frozenset("article main".split())
MAIN_WORDS = frozenset("article content contents entry main maincontent post story".split())
OTHER_TAGS = frozenset("aside button dialog footer form header menu nav".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb comment comments consent cookie cookies footer header menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsor subscribe widget".split()
)

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


def silent_ends(html: str, tag: str) -> dict[int, int]:
    """Where each element of that name ends, by the end of its start tag.
    Elements without an end tag are left out."""
    open_tags, ends = [], {}
    for found in re.finditer(rf"<(/?){tag}(?=[\s/>])((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", html, re.IGNORECASE):
        if not found[1]:
            open_tags += [] if found[2].endswith("/") else [found.end()]
        elif open_tags:
            ends[open_tags.pop()] = found.end()
    return ends


def blocks_of(html: str | None) -> list[tuple[str, tuple[str, ...]]]:
    """The text blocks of a page, each with the names of the tags around it.

    References are decoded and white space becomes one space. Tags that are
    never closed end with the element around them. The head needs no end, as
    its elements are silent themselves.
    """
    blocks: list[tuple[str, tuple[str, ...]]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []

    def close() -> None:
        text = _SPACE.sub(" ", unescape("".join(parts))).strip()
        parts.clear()
        if text:
            blocks.append((text, tuple(name for _, names in stack for name in names)))

    html, at = html or "", 0
    ends: dict[str, dict[int, int]] = {}
    while True:
        found = _TOKEN.search(html, at)
        parts.append(html[at : found.start() if found else len(html)])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        close()
        if found[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        if tag in SILENT and tag not in RAW:
            if tag not in ends:
                ends[tag] = silent_ends(html, tag)
            at = ends[tag].get(at, at)
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            continue
        if stack and stack[-1][0] == tag and tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
            stack.pop()
        words = [w for m in _NAMES.findall(found[3]) for w in re.split(r"[\s_-]+", "".join(m).lower()) if w]
        stack.append((tag, (tag, *(f".{w}" for w in words))))
    close()
    return blocks


def taught(blocks: list[tuple[str, tuple[str, ...]]]) -> np.ndarray:
    """What is known about a page's blocks: 1 main text, 0 other text, NaN unknown.

    Names around a block decide. If no name on the page marks main text, long
    running text outside the named side areas does, with what stands between.
    """
    side = np.array([any(n in OTHER_TAGS or n[0] == "." and n[1:] in OTHER_WORDS for n in names) for _, names in blocks], bool)
    main = np.array([any(n in MAIN_TAGS or n[0] == "." and n[1:] in MAIN_WORDS for n in names) for _, names in blocks], bool)
    if not (main & ~side).any():
        long = np.flatnonzero([not s and len(text.split()) >= LONG for s, (text, _) in zip(side, blocks)])
        if len(long):
            main[long[0] : long[-1] + 1] = True
            main[long[0] - 1 : long[0]] |= long[0] > 0 and blocks[long[0] - 1][1][-1:] in (("h1",), ("h2",))
    return np.where(side, 0, np.where(main, 1, np.nan)).astype(np.float32)


def vectors(blocks: list[tuple[str, tuple[str, ...]]]) -> np.ndarray:
    """One row of ``INPUTS`` numbers for each block."""
    rows = np.zeros((len(blocks), INPUTS), np.float32)
    for row, (text, _) in zip(rows, blocks):
        words = word_hashes(text_bytes(text).split())
        if len(words):
            counts = np.bincount((words >> np.uint64(32)) % np.uint64(WORD_SLOTS), minlength=WORD_SLOTS)
            row[:WORD_SLOTS] = counts / len(words)
        row[-2:] = np.log1p(len(words)) / 5, 1
    return rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Weights of two LSTMs, one for each direction, and of the output."""

    gates: list[np.ndarray]  # each (INPUTS + names + HIDDEN, 4 * HIDDEN)
    output: np.ndarray  # 2 * HIDDEN + 1
    names: dict[str, int]  # the input of each known name; others count as absent

    @classmethod
    def new(cls, names: tuple[str, ...] = (), seed: int = 1) -> Labeller:
        rng = np.random.default_rng(seed)
        gates = [rng.normal(0, 0.15, (INPUTS + len(names) + HIDDEN, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        return cls(gates, rng.normal(0, 0.15, 2 * HIDDEN + 1).astype(np.float32), {n: INPUTS + k for k, n in enumerate(names)})

    def read(self, inputs: np.ndarray, there: np.ndarray, gates: np.ndarray, kept: list | None = None) -> np.ndarray:
        """Hidden states (time, page, HIDDEN) for what the inputs add to the gates.
        Places beyond a page's end (``there`` is 0) leave its state at zero."""
        h = c = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states = np.zeros((*inputs.shape[:2], HIDDEN), np.float32)
        for t in range(len(inputs)):
            before = h
            pre = inputs[t] + h @ gates[-HIDDEN:]
            i, f, o = (sigmoid(pre[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(pre[:, 3 * HIDDEN :])
            old, c = c, (f * c + i * g) * there[t, :, None]
            h = o * np.tanh(c)
            states[t] = h
            if kept is not None:
                kept.append((before, i, f, o, g, old, c))
        return states

    def states(self, inputs: np.ndarray, there: np.ndarray, kept: tuple = (None, None)) -> np.ndarray:
        return self.both([inputs @ g[:-HIDDEN] for g in self.gates], there, kept)

    def both(self, added: list[np.ndarray], there: np.ndarray, kept: tuple = (None, None)) -> np.ndarray:
        """The states of both directions, and a 1, for each block."""
        forward = self.read(added[0], there, self.gates[0], kept[0])
        backward = self.read(added[1][::-1], there[::-1], self.gates[1], kept[1])[::-1]
        return np.concatenate([forward, backward, np.ones((*there.shape, 1), np.float32)], axis=2)

    def step(self, inputs: np.ndarray, there: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss over the blocks with a target."""
        kept: tuple[list, list] = ([], [])
        states = self.states(inputs, there, kept)
        known = ~np.isnan(targets)
        error = np.where(known, sigmoid(states @ self.output) - np.nan_to_num(targets), 0) / max(1, known.sum())
        found = [np.zeros_like(g) for g in self.gates]
        for side in range(2):
            outer = error[..., None] * self.output[side * HIDDEN : (side + 1) * HIDDEN]
            outer, mask, read = (outer, there, inputs) if side == 0 else (outer[::-1], there[::-1], inputs[::-1])
            dh = dc = np.zeros((inputs.shape[1], HIDDEN), np.float32)
            for t in range(len(inputs) - 1, -1, -1):
                before, i, f, o, g, old, c = kept[side][t]
                dh = dh + outer[t]
                tanh = np.tanh(c)
                dc = (dc + dh * o * (1 - tanh**2)) * mask[t, :, None]
                pre = np.concatenate(
                    [dc * g * i * (1 - i), dc * old * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)], axis=1
                )
                found[side] += np.concatenate([read[t], before], axis=1).T @ pre
                dh, dc = pre @ self.gates[side][-HIDDEN:].T, dc * f
        return [*found, np.einsum("tp,tph->h", error, states)]

    def main_blocks(self, pages: list[list[tuple[str, tuple[str, ...]]]]) -> list[np.ndarray]:
        """For each page's blocks, which are main text."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        for at in range(0, len(order), BATCH):
            part = order[at : at + BATCH]
            inputs, there = padded([vectors(pages[k]) for k in part])
            added = [inputs @ g[:INPUTS] for g in self.gates]
            # Many blocks stand in the same tags, whose weights are added up once.
            sums: dict[tuple[str, ...], list[np.ndarray]] = {}
            for n, k in enumerate(part):
                for t, (_, names) in enumerate(pages[k]):
                    if names not in sums:
                        known = sorted({self.names[name] for name in names if name in self.names})
                        sums[names] = [g[known].sum(axis=0) for g in self.gates]
                    for side in range(2):
                        added[side][t, n] += sums[names][side]
            scores = self.both(added, there) @ self.output
            for n, k in enumerate(part):
                found[k] = scores[: len(pages[k]), n] > 0
        return found


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Block vectors of several pages as (time, page, numbers), and which are real."""
    size = max(map(len, pages))
    inputs, there = np.zeros((size, len(pages), pages[0].shape[1]), np.float32), np.zeros((size, len(pages)), np.float32)
    for n, page in enumerate(pages):
        inputs[: len(page), n], there[: len(page), n] = page, 1
    return inputs, there


def lessons(html: str | None) -> list[tuple[np.ndarray, list[tuple[str, ...]], np.ndarray]]:
    """Stretches of a page to learn from: vectors, names around the blocks, and
    what is ``taught``. Of a long page, some with main text and some without."""
    blocks = blocks_of(html)
    targets = taught(blocks)
    starts = range(0, len(blocks), STRETCH_BLOCKS)
    main = [k for k in starts if (targets[k : k + STRETCH_BLOCKS] == 1).any()]
    rest = [k for k in starts if k not in set(main)]
    half = STRETCHES // 2
    chosen = []
    for part, other in ((main, rest), (rest, main)):
        most = max(half, STRETCHES - len(other))
        chosen += [part[k] for k in sorted({round(x) for x in np.linspace(0, len(part) - 1, min(most, len(part)))})]
    cuts = [slice(k, k + STRETCH_BLOCKS) for k in sorted(chosen)]
    return [(vectors(blocks[c]), [names for _, names in blocks[c]], targets[c]) for c in cuts]


def train(stretches: list[tuple[np.ndarray, list[tuple[str, ...]], np.ndarray]]) -> Labeller:
    """A labeller fitted to ``lessons``. It fails if they show no main text."""
    if not any((known == 1).any() for *_, known in stretches):
        raise ValueError("no main text to learn from in the sampled pages")
    seen = Counter(name for _, paths, _ in stretches for name in {n for names in paths for n in names})
    model = Labeller.new(tuple(sorted(n for n, count in seen.items() if count > 1)))
    wide = []
    for numbers, paths, _ in stretches:
        wide.append(np.pad(numbers, ((0, 0), (0, len(model.names)))))
        for row, names in zip(wide[-1], paths):
            row[[model.names[n] for n in names if n in model.names]] = 1
    inputs, there = padded(wide)
    targets = np.full(there.shape, np.nan, np.float32)
    for n, (*_, known) in enumerate(stretches):
        targets[: len(known), n] = known
    values = [*model.gates, model.output]
    slopes, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):  # Adam
        for v, m, s, gradient in zip(values, slopes, squares, model.step(inputs, there, targets)):
            m += 0.1 * (gradient - m)
            s += 0.001 * (gradient**2 - s)
            v -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


def fit(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> Labeller:
    """Train on at most ``SAMPLE`` pages, chosen by their ids alone. Without
    any page there is nothing to label, and the labeller stays untrained."""

    @F.pandas_udf("binary")
    def cut(values: pd.Series) -> pd.Series:
        return pd.Series([pickle.dumps(lessons(v)) for v in values], dtype=object)

    some = pages.where(F.length(html) > 0).orderBy(F.xxhash64(page_id), page_id).select(html).limit(SAMPLE)
    rows = some.select(cut(html)).collect()
    return train([part for r in rows for part in pickle.loads(r[0])]) if rows else Labeller.new()


def with_main_text(pages: DataFrame, model: Labeller, name: str = "text", html: str = "html") -> DataFrame:
    """``pages`` with the main text of each whole page: its blocks in page
    order, joined by line breaks. Null and empty pages have empty text. A
    column of that name is replaced."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(values: pd.Series) -> pd.Series:
        texts: list[str] = []
        for at in range(0, len(values), 1000):
            cut = [blocks_of(p) for p in values.iloc[at : at + 1000]]
            chosen = shared.value.main_blocks(cut)
            texts += ["\n".join(text for (text, _), main in zip(b, m) if main) for b, m in zip(cut, chosen)]
        return pd.Series(texts, dtype=object)

    return pages.withColumn(name, extract(F.col(html)))
