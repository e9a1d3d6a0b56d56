"""The similarity join and connected components against brute force on made-up texts."""

from __future__ import annotations

import random

import pytest

from wardline.llm import ngram_join
from wardline.operators.components import connected_components


def classes_of(nodes, pairs):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("cell_rows,small_group", [(400, 50), (7, 5)])
def test_links_and_classes_match_brute_force(spark, monkeypatch, cell_rows, small_group):
    monkeypatch.setattr(ngram_join, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(ngram_join, "SMALL_GROUP", small_group)
    rnd = random.Random(5)
    texts = [None, "", " \n", "Hi", "hi", "one two three four", "One  two three\nfour"]
    for _ in range(25):
        words = [f"w{rnd.randrange(500)}" for _ in range(rnd.choice([8, 60, 200]))]
        for _ in range(rnd.choice([1, 2, 6])):
            edited = list(words)
            for _ in range(rnd.randrange(4)):
                edited[rnd.randrange(len(edited))] = f"e{rnd.randrange(10**6)}"
            texts += [" ".join(edited)] * rnd.choice([1, 1, 3])
    base = [f"h{i}" for i in range(300)]
    texts += [" ".join([*base[:i], f"x{i}", *base[i + 1 :]]) for i in range(0, 300, 7)]
    docs = spark.createDataFrame([(i + 10, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, leaf string")
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").lower().split()
        sets[i + 10] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    pairs = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    expected = classes_of(sets, pairs)
    found = {r.doc_id: r for r in ngram_join.similar_documents(docs.repartition(3), recall=0.9999).collect()}
    assert {i: r.class_id for i, r in found.items()} == expected
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in p for p in pairs) for i in sets}


def test_equal_sets_have_equal_fingerprints():
    tokens, sizes = ngram_join.shingle_sets(["a b c d e f g h", "other words " * 9] * 500, 5)
    for prints in ngram_join.fingerprints(tokens, sizes):
        assert len(set(prints.tolist())) == 2


def test_an_empty_table_has_no_classes(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
