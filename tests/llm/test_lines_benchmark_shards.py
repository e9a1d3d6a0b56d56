"""Line dedup, decontamination and sharding against direct computations on made-up rows."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from wardline.llm import decontamination, line_dedup, sharding

LONG = "This line is long enough to count as shared text, É"


def test_shared_lines_stay_in_the_newest_document_only(spark):
    texts = [None, "", "\n", f"a\n{LONG}\nb\n{LONG}", f"{LONG.lower()}\t", f" {LONG.replace('T', 't')}\n\nz"]
    texts += [f"x{i}\n{LONG}" for i in range(3)] + ["\n".join(f"{LONG} {j}" for j in range(150)) for _ in range(5)]
    texts += ["short\nshort", "short", "short", "short", "short"]
    rows = [(i, t, "c", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep string, n int").repartition(3)

    def key(line):
        line = line.strip(" \t\n\x0b\f\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)

    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    expected = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if not (len(holders[key(x)]) >= 5 and max(holders[key(x)]) != i)]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    found = line_dedup.drop_shared_lines(docs)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == expected
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part_words", [12, 10**6])
def test_benchmark_windows_are_found_in_documents(spark, monkeypatch, part_words):
    monkeypatch.setattr(decontamination, "PART_WORDS", part_words)
    items = [("q1", "What is the ÉTÉ of one two three four five six seven?"), ("q2", "Tiny answer"), ("q2", "Tiny answer"),
             ("q3", None), (None, "lost item"), ("q4", "!!"), ("q10", "two three four five six seven what is the ÉtÉ")]
    texts = [None, "", "tiny\n ANSWER, tiny answer", "So: what-is the ÉTÉ of one two three four five six seven",
             "is the été of one two three four five six", "lost item", "a tiny b answer"]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, items int")

    def split(t):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)

    expected = {}
    for d, t in enumerate(texts):
        own, hit, found = split(t), set(), set()
        for item, text in items:
            w = split(text)
            for i in range(max(1, len(w) - 9) if w and item else 0):
                window = w[i : i + 10]
                for j in range(len(own) - len(window) + 1):
                    if own[j : j + len(window)] == window:
                        hit |= set(range(j, j + len(window)))
                        found.add(item)
        expected[d] = (len(own), len(hit), sorted(found), bool(hit))
    rows = decontamination.find_benchmark_text(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == expected
    spans = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in rows if r.n_hit}
    assert spans[2] == ["tiny\n ANSWER, tiny answer"]


def test_a_scan_holds_the_words_of_one_text_at_a_time():
    texts = ["some words of a made text " * 500] * 200
    automaton = decontamination.build([("q", "a made text")], 10)
    tracemalloc.start()
    sizes, hits = decontamination.find_hits(texts, [automaton])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [3000] * 200 and all(sum(hit) == 1500 for hit, _ in hits.values()) and len(hits) == 200
    assert peak < 5_000_000  # all the words at once take over 20 MB


def test_every_shard_has_its_exact_size_and_gapless_slots(spark, scratch):
    rows = [(i if i % 7 else None, f"t{i % 50}", 5) for i in range(1003)]
    spark.createDataFrame(rows, "k long, text string, shard int").repartition(9).write.parquet(f"{scratch}/t")
    df = spark.read.parquet(f"{scratch}/t")
    out = sharding.shard_rows(df, "k", 7, block_rows=40).collect()
    sizes = Counter(r.shard for r in out)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(size))
    assert Counter((r.k, r.text) for r in out) == Counter((k, t) for k, t, _ in rows)
    assert out != sharding.shard_rows(df, "k", 7, seed=1).collect()
    assert sharding.shard_rows(df.limit(0), "k", 7).count() == 0


def test_matrix_rows_add_up_and_follow_the_hypergeometric_law():
    before = np.concatenate([[0], np.cumsum([5, 0, 20, 11])])
    room = np.array([10, 14, 12])
    seen = []
    for seed in range(400):
        matrix = np.array([sharding.partition_counts(p, before, room, seed) for p in range(4)])
        assert (matrix.sum(axis=0) == room).all() and (matrix.sum(axis=1) == np.diff(before)).all()
        seen.append(matrix[2, 0])
    assert abs(np.mean(seen) - 20 * 10 / 36) < 0.3
    rng = np.random.default_rng(1)
    large = [sharding.draw(rng, 3 * 10**9, 9 * 10**9, 10**6) for _ in range(300)]
    assert abs(np.mean(large) - 250_000) < 150 and 300 < np.std(large) < 560
