"""Benchmark passages inside training documents, found by one automaton in one scan of the text.

Questions and answers are normalised to words and cut into windows; an Aho-Corasick automaton
over word numbers finds every window while a document is read once.  Matches are mapped back to
character offsets of the original text.  The benchmark reaches the tasks in parts of bounded
size: the usual benchmark is one part, a very large one is scanned part by part.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # over UTF-8 with A to Z in lower case
PART_WORDS = 500_000
UNKNOWN = chr(0x10FFFF)


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def benchmark_parts(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """The items in parts of at most ``PART_WORDS`` words, or of one longer item."""
    part, size = [], 0
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("string"))
    for item, text in rows.where(F.col(id_col).isNotNull()).toLocalIterator():
        count = len(words(text))
        if part and size + count > PART_WORDS:
            yield part
            part, size = [], 0
        if count:
            part.append((item, text))
            size += count
    if part:
        yield part


def build(part: list[tuple[str, str]], length: int) -> tuple[dict[bytes, str], ahocorasick.Automaton]:
    """Numbers (as characters) of the benchmark's words, and the automaton over its windows."""
    numbers: dict[bytes, str] = {}
    windows: dict[str, tuple[int, set[str]]] = {}
    for item, text in part:
        coded = "".join(numbers.setdefault(w, chr(len(numbers) + 1)) for w in words(text))
        for i in range(max(1, len(coded) - length + 1)):
            window = coded[i : i + length]
            windows.setdefault(window, (len(window), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for window, found in windows.items():
        automaton.add_word(window, found)
    automaton.make_automaton()
    return numbers, automaton


@lru_cache(maxsize=1)
def _built(part: Broadcast, length: int):
    return build(part.value, length)


def find_hits(
    texts: list[str | None], automata: Iterable[tuple[dict[bytes, str], ahocorasick.Automaton]]
) -> tuple[list[int], dict[int, tuple[bytearray, set[str]]]]:
    """Number of words of each text and, for texts with a window in them, the hit words and the items.

    Texts are split one at a time, since split text takes many times the memory of the text.
    """
    sizes: list[int] = []
    hits: dict[int, tuple[bytearray, set[str]]] = {}
    for numbers, automaton in automata:
        sizes = []
        for row, text in enumerate(texts):
            own = words(text)
            sizes.append(len(own))
            coded = "".join([numbers.get(w, UNKNOWN) for w in own])
            for end, (size, items) in automaton.iter(coded):
                hit, found = hits.setdefault(row, (bytearray(len(own)), set()))
                hit[end - size + 1 : end + 1] = b"\1" * size
                found |= items
    return sizes or [len(words(text)) for text in texts], hits


def _spans(text: str, hit: bytearray) -> list[dict[str, int]]:
    """Runs of hit words as character offsets of the text."""
    raw, spans, last = text.encode(), [], -2
    for i, m in enumerate(WORD.finditer(raw.lower())):
        if hit[i]:
            if last == i - 1:
                spans[-1][1] = m.end()
            else:
                spans.append([m.start(), m.end()])
            last = i
    out, at, chars = [], 0, 0
    for start, end in spans:
        chars += len(raw[at:start].decode())
        size = len(raw[start:end].decode())
        out.append({"start": chars, "end": chars + size})
        at, chars = end, chars + size
    return out


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    length: int = 10,
) -> DataFrame:
    """Words of each document that lie inside a window of a benchmark item.

    A window is ``length`` consecutive words of one item; an item of fewer words is one window.
    Words are runs of ASCII digits, letters (A to Z in lower case) and characters beyond ASCII.
    Returns per document: ``id_col``, ``n_words``, ``n_hit``, ``items`` (sorted ids of the items
    with a window in it), ``spans`` (``start``/``end`` character offsets of the hit runs) and
    ``contaminated``.  Null texts have no words; items without an id or without words match
    nothing; repeated items count once.  Other columns are ignored, whatever their names.
    """
    context = docs.sparkSession.sparkContext
    parts = [context.broadcast(p) for p in benchmark_parts(benchmark, item_col, item_text_col)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes, hits = find_hits(texts, (_built(part, length) for part in parts))
            none = (b"", ())
            rows = [hits.get(i, none) for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array([sum(hit) for hit, _ in rows], pa.int64()),
                    pa.array([sorted(items) for _, items in rows], pa.list_(pa.string())),
                    pa.array(
                        [_spans(t, hit) if hit else [] for t, (hit, _) in zip(texts, rows)],
                        pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
                    ),
                ],
                names=["id", "n_words", "n_hit", "items", "spans"],
            )

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    found = own.mapInArrow(
        scan,
        f"id {kind}, n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>",
    )
    return found.withColumnRenamed("id", id_col).withColumn("contaminated", F.col("n_hit") > 0)
