"""Repeated bytes and passages against direct searches over small, made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wardline.llm import repeats, substring_dedup, suffix_dedup


def made_up_texts() -> list[str | None]:
    """Texts invented for the test: shared passages, copies, periodic runs, odd rows."""
    rnd = random.Random(7)
    words = ["ab", "cde", "é", "fghi", "jk", "lmnop", "q", "日本", "rst"]

    def prose(n: int) -> str:
        return " ".join(rnd.choice(words) + str(rnd.randrange(40)) for _ in range(n))

    shared = [prose(n) for n in (6, 12, 40, 60, 90)]
    texts: list[str | None] = [None, "", " \n ", "a" * 300, "a" * 120, "xy " * 90, "xy " * 40]
    for _ in range(60):
        parts = [prose(rnd.randrange(30)), rnd.choice(shared), prose(rnd.randrange(30)), rnd.choice(shared)]
        texts.append(rnd.choice([" ", "\n", "\t "]).join(parts))
    texts += rnd.sample(texts[7:], 10)
    edited = texts[20].split(" ")
    for i in range(0, len(edited), 45):
        texts.append(" ".join(edited[:i] + ["changed"] + edited[i + 1 :]))
    return texts


def direct_bytes(texts, length):
    raw = [(t or "").encode() for t in texts]
    first = {}
    for d, b in enumerate(raw):
        for i in range(len(b) - length + 1):
            first.setdefault(b[i : i + length], d)
    out = {}
    for d, b in enumerate(raw):
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if first[b[i : i + length]] < d:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[d] = (len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g))
    return out


def direct_words(texts, length):
    split = [(t or "").encode().split() for t in texts]
    seen = {}
    for w in split:
        for i in range(len(w) - length + 1):
            key = tuple(w[i : i + length])
            seen[key] = seen.get(key, 0) + 1
    out = {}
    for d, w in enumerate(split):
        gone = [False] * len(w)
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i : i + length])] > 1:
                gone[i : i + length] = [True] * length
        out[d] = (len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode())
    return out


@pytest.mark.parametrize("block_bytes", [700, 1 << 20])
def test_repeated_bytes_and_passages_match_a_direct_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    texts = made_up_texts()
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_bytes int").repartition(3)
    found = suffix_dedup.remove_repeated_bytes(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in found} == direct_bytes(texts, 50)
    assert all(r.n_removed == sum(s.end - s.start for s in r.spans) for r in found)
    found = substring_dedup.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == direct_words(texts, 35)


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeated_bytes(docs).count() == 0
    assert substring_dedup.remove_repeated_passages(docs).count() == 0


def test_suffixes_with_equal_prefixes_share_a_group():
    rnd = np.random.default_rng(3)
    piece = rnd.integers(97, 99, 400).astype(np.uint8)
    text = np.concatenate([piece, piece, rnd.integers(97, 99, 300).astype(np.uint8), piece[50:], np.full(90, 97, np.uint8)])
    starts = rnd.permutation(len(text) - 50)
    order, group = suffix_dedup.sort_suffixes(text, starts, 50)
    prefixes = [text[s : s + 50].tobytes() for s in starts[order]]
    assert sorted(order) == list(range(len(starts)))
    for i in range(1, len(prefixes)):
        assert (prefixes[i] == prefixes[i - 1]) == (group[i] == group[i - 1])
    assert len(set(prefixes)) == len(set(group.tolist()))
