"""Near words and forms compared with a search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wardline.llm import spelling_variants as variants


def edits(word, letters):
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    put = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    changed = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    return (cut | put | changed) - {word}


def by_hand(texts, ratio=5):
    small = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in small for w in re.findall(variants.WORD, t))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    letters = set("".join(words))
    near = {w: edits(w, letters) & set(words) for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_texts():
    rnd = random.Random(3)
    stems = ["".join(rnd.choice("aeinrté") for _ in range(rnd.randrange(6, 9))) for _ in range(40)]
    texts = [None, "", "12 ?!", "Short ones Only", "nation " * 300 + "nationx " * 50 + "nationxx " * 9]
    for stem in stems:
        texts.append(f"{stem} " * rnd.choice([5, 30, 200]))
        for word in rnd.sample(sorted(edits(stem, "aeinrté")), 8):
            texts.append(f"{word.capitalize()}, " * rnd.choice([4, 5, 6, 30]))
    return texts


@pytest.mark.parametrize("cell_words", [variants.CELL_WORDS, 3])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(variants, "CELL_WORDS", cell_words)
    texts = made_texts()
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = [tuple(r) for r in variants.group_variants(docs).collect()]
    expected = by_hand(texts)
    assert len(found) == len(expected) and set(found) == expected
    assert any(r[1] and r[1] != r[2] for r in found)


def test_no_words(spark):
    empty = spark.createDataFrame([(None,), ("few words here",)], "text string")
    assert variants.group_variants(empty).collect() == []
    with pytest.raises(ValueError):
        variants.group_variants(empty, min_length=4)
