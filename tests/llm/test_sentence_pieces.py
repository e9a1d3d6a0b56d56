"""Sampled segmentations: exact round trips, reproducible draws, right frequencies."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np

from wardline.llm import sentence_pieces as sp


def segmentations(vocab, text):
    """All ways to split a short text into pieces, with their weights."""
    ids = {t: i for i, t in enumerate(vocab.texts) if t and i not in set(vocab.bytes.tolist())}

    def grow(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in ids:
                for tail, w in grow(rest[n:]):
                    yield (ids[rest[:n]], *tail), w * np.exp(vocab.weight[ids[rest[:n]]])

    found = dict(grow(text))
    total = sum(found.values())
    return {k: v / total for k, v in found.items()}


def test_texts_come_back_whole_and_alike(spark):
    texts = [None, "", " ", "\n\n", "Hello  world\n  x", "▁ literal ▁mark", "日本 😀 ñ \x00\t\r\n", "a" * 3000, "= " * 700, "word " * 50]
    rows = [(i, t, [1]) for i, t in enumerate(texts)] + [(None, "Hello  world", [1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces array<int>")
    first = sp.decode(sp.encode(docs.repartition(3)))
    assert first.columns == ["doc_id", "text", "pieces", "decoded"]
    found = first.collect()
    assert len(found) == len(rows) and all(r.decoded == r.text for r in found)
    again = {r.doc_id: r.pieces for r in sp.encode(docs.coalesce(1)).collect()}
    assert again == {r.doc_id: r.pieces for r in found}
    other = {r.doc_id: r.pieces for r in sp.encode(docs, seed=5).collect()}
    assert other != again
    assert sp.decode(sp.encode(docs.limit(0))).count() == 0


def test_segmentations_are_drawn_by_their_weight():
    vocab = sp.vocabulary(sp.model_bytes(None))
    text, n = b" there", 20_000
    body = np.frombuffer(text * n, dtype=np.uint8)
    ends = np.arange(1, n + 1) * len(text)
    ids, counts = sp.sample(vocab, body, ends, np.arange(n, dtype=np.uint64) * np.uint64(7919), 0.5)
    drawn = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(counts)[:-1]))
    vocab.weight *= 0.5
    expected = segmentations(vocab, text)
    vocab.weight *= 2
    assert set(drawn) <= set(expected)
    for way, p in expected.items():
        assert abs(drawn[way] / n - p) < 5 * (p / n) ** 0.5 + 1e-3


def test_memory_of_a_slice_is_bounded():
    vocab = sp.vocabulary(sp.model_bytes(None))
    letters = np.random.default_rng(1).integers(97, 123, sp.SLICE_BYTES).astype(np.uint8)
    letters[::7] = 32  # made-up words, hardly any of them twice
    tracemalloc.start()
    sp.sample(vocab, letters, np.array([len(letters)]), np.zeros(1, dtype=np.uint64), 1.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 128 << 20
