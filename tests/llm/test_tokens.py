"""Token stores and packing: round trips, exact offsets and how full sequences are."""

from __future__ import annotations

import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedline.llm import encoding, packing, tokenstore
from feedline.llm.encoding import tokenizer_file, word_encoder
from feedline.llm.packing import cut_documents, pack_pieces
from tests.llm.corpus import ODD, shared_texts, table

PATH = tokenizer_file("word_bpe_49k.json")
# Made up to try the tokenizer: control strings, odd spaces, marks that combine, long words.
STRANGE = ["<|endoftext|> a<|startoftext|>b", "é ́x y z\x1cq", "ΣΑΣ Σ. İI", "x" * 5000, "it's WE'LL 12a3", "Élan, élan. ÉLAN., Ÿ e\u0301, ß. µ, a.b,c", "﻿ a​b"]


TOKENIZER = Tokenizer.from_file(PATH)


def plain_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def test_words_encode_like_whole_texts():
    with word_encoder(PATH) as encoder:
        for text in shared_texts() + STRANGE:
            assert encoder.encode(text).tolist() == plain_ids(text)


def test_an_encoder_is_used_again_and_dropped_when_idle(monkeypatch):
    monkeypatch.setattr(encoding, "IDLE_SECONDS", 0.2)
    with word_encoder(PATH) as first:
        pass
    with word_encoder(PATH) as second:
        assert second is first
    time.sleep(1)
    with word_encoder(PATH) as third:
        assert third is not first


def test_many_texts_at_once_and_a_full_table(monkeypatch):
    texts = (shared_texts() + STRANGE) * 3
    for room in (0, 40, encoding.KEPT_WORDS):
        monkeypatch.setattr(encoding, "KEPT_WORDS", room)
        monkeypatch.setattr(encoding, "CHUNK", 2000)
        found = encoding.WordEncoder(PATH).encode_column(pa.array(texts))
        assert [ids.tolist() for ids in found] == [plain_ids(text) for text in texts]


def test_a_vocabulary_that_keeps_spaces_is_refused():
    with pytest.raises(ValueError, match="white space"):
        encoding.WordEncoder(tokenizer_file("byte_bpe_50k.json"))


def test_packing_at_every_width():
    rng = np.random.default_rng(1)
    for bits in range(1, 33):
        ids = rng.integers(0, 1 << bits, 83, np.uint64).astype(np.uint32)
        packed = tokenstore.pack(ids, bits)
        assert len(packed) == -(-83 // 8) * bits
        for start, stop in ((0, 83), (0, 0), (7, 8), (5, 82), (80, 83)):
            assert tokenstore.unpack(packed, bits, start, stop).tolist() == ids[start:stop].tolist()


def test_store_reads_back(spark, scratch, monkeypatch):
    monkeypatch.setattr(tokenstore, "BLOCK_TOKENS", 500)
    texts = shared_texts() + STRANGE
    tokenstore.write_tokens(table(spark, texts), f"{scratch}/store", PATH, 2)
    found = {r.doc_id: r for r in tokenstore.read_documents(spark, f"{scratch}/store", with_ids=True).collect()}
    every: list[int] = []
    for k, text in enumerate(texts):
        ids = plain_ids(text) + [2]
        row = found.pop(k)
        assert (row.start, row.n_tokens, row.token_ids) == (len(every), len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        every += ids
    assert not found
    for start, stop in ((0, 10), (3000, 9000), (len(every) - 3, len(every) + 9)):
        assert tokenstore.read_range(spark, f"{scratch}/store", start, stop).tolist() == every[start:stop]


def test_empty_store(spark, scratch):
    tokenstore.write_tokens(table(spark, ["a"]).limit(0), f"{scratch}/none", PATH, 2)
    assert tokenstore.read_documents(spark, f"{scratch}/none").count() == 0


def test_sequences_have_no_gaps_and_few_are_needed(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["the", "of", "and"]) for _ in range(int(rng.lognormvariate(3.5, 1)))) for _ in range(5000)]
    texts += ODD + ["a " * 700]
    pieces = cut_documents(table(spark, texts), PATH, 1, 256)
    rows = pack_pieces(pieces, 256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert len(by_doc) == len(texts)
    for k in [*range(50), *range(5000, len(texts))]:
        ids = plain_ids(texts[k]) + [1]
        parts = sorted(by_doc[k], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in parts] == [(n, s, min(256, len(ids) - s)) for n, s in enumerate(range(0, len(ids), 256))]
        assert [r.ids_crc32 for r in parts] == [zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in parts]
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= 1.01 * total / 256 + 2
    assert pack_pieces(pieces.limit(0), 256).count() == 0


def test_the_search_goes_on_while_it_finds_better_solutions():
    """Three of these lengths seldom fit one bin, so best fit is far from the least number of bins."""
    rng = np.random.default_rng(5)
    lengths = rng.integers(110, 170, 400).tolist()
    population = [packing.first_solution(lengths, 409, rng) for _ in range(packing.POPULATION)]
    start = max(packing.fitness(b, 409) for b in population)
    best = packing.evolve(population, lengths, 409, rng)[0]
    assert sorted(i for _, items in best for i in items) == list(range(400))
    assert all(filled == sum(lengths[i] for i in items) <= 409 for filled, items in best)
    assert packing.fitness(best, 409) > start
    # Nothing is tried once all bins but the last are full.
    full = [(400, [2 * k, 2 * k + 1]) for k in range(5)]
    assert packing.evolve([full, full], [200] * 10, 400, rng) == [full, full]
