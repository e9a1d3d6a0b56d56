"""Code lengths compared with a plain model, and languages of texts that were held out."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from wardline.llm import language_id

WORDS = {
    "en": "the house and water of this morning that we with they were which should thing".split(),
    "de": "das haus und wasser der diesen morgen dass wir mit sie waren welche sollte straße über".split(),
    "fr": "la maison et de l'eau ce matin que nous avec ils étaient laquelle devrait chose où".split(),
}


def sentences(language, seed, count):
    rnd = random.Random(f"{language}{seed}")
    return [" ".join(rnd.choice(WORDS[language]) for _ in range(rnd.randrange(3, 30))) for _ in range(count)]


def plain_bits(training, text):
    """Prediction by partial matching with all contexts, byte by byte."""
    order = language_id.ORDER
    follow = defaultdict(Counter)
    for known in training:
        symbols = [0] * order + [b + 1 for b in known.encode()]
        for i in range(order, len(symbols)):
            for k in range(order + 1):
                follow[tuple(symbols[i - k : i])][symbols[i]] += 1
    bits = 0.0
    symbols = [0] * order + [b + 1 for b in text.encode()]
    for i in range(order, len(symbols)):
        for k in range(order, -1, -1):
            seen = follow.get(tuple(symbols[i - k : i]))
            if seen:
                total = sum(seen.values()) + len(seen)
                if symbols[i] in seen:
                    bits += math.log2(total / seen[symbols[i]])
                    break
                bits += math.log2(total / len(seen))
        else:
            bits += math.log2(language_id.LOW)
    return bits


def test_code_lengths_equal_a_plain_model(spark):
    training = {name: sentences(name, 1, 12) for name in WORDS}
    rows = [(name, text) for name, texts in training.items() for text in texts]
    model = language_id.learn(spark.createDataFrame(rows, "lang string, text string"), contexts=10**6)
    texts = ["the water", "où est la straße?", "", "Ж unknown bytes", *sentences("de", 2, 3)]
    found = language_id._CodeLengths(model).of([t.encode() for t in texts])
    for text, bits in zip(texts, found):
        assert bits.tolist() == pytest.approx([plain_bits(training[name], text) for name in model.languages], rel=1e-4)


def test_held_out_texts_and_odd_rows(spark):
    rows = [(name, text, 0) for name in WORDS for text in sentences(name, 1, 60)]
    rows += [(None, "no language", 0), ("en", None, 0), ("en", "", 0)]
    model = language_id.learn(spark.createDataFrame(rows, "lang string, text string, score int"), contexts=300)
    assert model.languages == ["de", "en", "fr"]
    asked = [(name, text) for name in WORDS for text in sentences(name, 2, 40)]
    long = " ".join(sentences("fr", 3, 20_000))  # some two million bytes
    asked += [("fr", long), ("und", None), ("und", ""), ("und", "12 ?!")]
    docs = spark.createDataFrame([(*row, "x") for row in asked], "truth string, text string, lang_pred string")
    found = language_id.predict(docs, model).select("truth", "lang_pred", "score").collect()
    assert len(found) == len(asked)
    assert sum(r.truth == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.truth == "und")
    assert all(0 <= r.score <= 1 for r in found)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "lang string, text string")
    model = language_id.learn(none)
    asked = spark.createDataFrame([("a text",)], "text string")
    assert [tuple(r) for r in language_id.predict(asked, model).collect()] == [("a text", "und", 0.0)]
