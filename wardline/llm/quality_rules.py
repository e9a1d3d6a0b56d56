"""Rules that reject poor documents: repetition inside a text, and lines that fill a whole host.

Navigation, notices and other boilerplate recur over the documents of one host.  Lines are
normalised and hashed; for each host the distinct documents holding a line are counted, near
copies once; lines above the limits no longer count as text, and documents with too little left are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline import session
from wardline.llm import ngram_join, repeats
from wardline.sources.small import broadcast_if_small

WHITE_SPACE = b" \t\n\x0b\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(texts: list[bytes], length: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Per text its number of words, and of words in windows found twice or more in that text."""
    body = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    starts, stops, sizes = repeats.words(body, ends)
    codes = repeats.span_hashes(repeats.BYTE_CODES[body], starts, stops)
    last = np.cumsum(sizes)
    count = np.maximum(sizes - length + 1, 0)
    at = repeats.ranges(last - sizes, count)
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), count)
    windows = repeats.fold([doc, *(codes[at + i] for i in range(length))])
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(codes) + 1, dtype=np.int32)
    edge[at[twice]] += 1
    edge[at[twice] + length] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
    return sizes, covered[last] - covered[last - sizes]


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def measure_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Measures of each text alone; a null text has no words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                raw = [t.encode() for t in texts]
                words, repeated = repeated_words(raw)
                columns = [
                    words,
                    [len(t) - len(b) + len(b.translate(None, WHITE_SPACE)) for t, b in zip(texts, raw)],
                    [len(b) - len(b.translate(None, SYMBOLS)) for b in raw],
                    [duplicate_lines(b) for b in raw],
                    repeated,
                ]
                arrays = [part.column(0), *(pa.array(c, pa.int64()) for c in columns)]
                yield pa.RecordBatch.from_arrays(arrays, names=["id", *MEASURES])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    kind = own.schema["id"].dataType.simpleString()
    return own.mapInArrow(measure, f"id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))


def near_copies(docs: DataFrame, text_col: str, copies: DataFrame) -> DataFrame:
    """Per text hash ``copy`` its ``group`` of near copies, where it is not the hash itself."""
    texts = (
        docs.select(F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"))
        .join(broadcast_if_small(copies), "copy", "left_semi")
        .groupBy("copy")
        .agg(F.first("text").alias("text"))
    )
    found = ngram_join.similar_documents(texts, "copy", "text")
    return found.where("class_id != copy").select("copy", F.col("class_id").alias("group")).checkpoint()


def normalised(line: Column) -> Column:
    """A line in lower case without white space at its ends, as lines are compared."""
    return F.btrim(F.lower(line), F.lit(WHITE_SPACE.decode()))


def without_lines(text: Column, common: Column) -> Column:
    """The text without the lines whose normalised forms have a hash in ``common``; null removes none."""
    rest = F.filter(F.split(text, "\n", -1), lambda x: ~F.array_contains(common, F.xxhash64(normalised(x))))
    return F.when(common.isNull(), text).otherwise(F.array_join(rest, "\n"))


def boilerplate_words(
    docs: DataFrame, id_col: str, text_col: str, host_col: str, min_docs: int, max_share: float
) -> DataFrame:
    """Lines of each document that are common on its host (``common_lines``, hashes) and their words.

    Documents without such lines are left out.

    A line is common when at least ``min_docs`` distinct texts of the host hold it and they make
    up more than ``max_share`` of the host's distinct texts.  Copies and near copies of a text
    count once, so a text is not held against them.
    """
    session.checkpoint_root(docs.sparkSession)
    lines = F.array_distinct(F.transform(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), normalised))
    host = F.xxhash64(F.col(host_col).isNull(), F.col(host_col)).alias("host")
    texts = docs.select(host, F.xxhash64(text_col).alias("copy"))
    held = (
        docs.select(host, F.xxhash64(text_col).alias("copy"), F.length(text_col).alias("chars"), lines.alias("lines"))
        .select("host", "copy", "chars", F.explode(F.filter("lines", lambda x: x != "")).alias("line"))
        .select(
            "host",
            F.xxhash64("line").alias("h1"),
            F.xxhash64(F.lit(1), "line").alias("h2"),
            "copy",
            "chars",
            F.length("line").alias("size"),
            F.size(F.split("line", r"[ \t\n\x0B\f\r]+")).alias("words"),
        )
    )
    line = ["host", "h1", "h2"]
    many = (
        held.groupBy(*line, "copy").agg(F.lit(1)).groupBy(*line).agg(F.count("*").alias("n")).where(F.col("n") >= min_docs)
    ).select(*line).checkpoint()
    shared = (
        held.join(broadcast_if_small(many), line)
        .groupBy(*line, "copy")
        .agg(*(F.first(c).alias(c) for c in ("chars", "size", "words")))
        .checkpoint()
    )
    # Only texts that consist mostly of such lines can be near copies that make them common.
    mostly = shared.groupBy("host", "copy").agg(F.sum("size").alias("size"), F.first("chars").alias("chars"))
    mostly = mostly.where("2 * size > chars").select("copy").distinct().checkpoint()
    if not mostly.isEmpty():
        groups = broadcast_if_small(near_copies(docs, text_col, mostly))
        own = F.coalesce("group", "copy").alias("own")
        texts = texts.distinct().join(groups, "copy", "left").select("host", own)
        counted = shared.join(groups, "copy", "left").select(*line, own)
    else:
        texts, counted = texts.withColumnRenamed("copy", "own"), shared.select(*line, F.col("copy").alias("own"))
    hosts = texts.groupBy("host", "own").agg(F.lit(1)).groupBy("host").agg(F.count("*").alias("texts"))
    common = (
        counted.groupBy(*line, "own")
        .agg(F.lit(1))
        .groupBy(*line)
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_docs)
        .join(hosts, "host")
        .where(F.col("n") > max_share * F.col("texts"))
        .select(*line)
    )
    words = shared.join(common, line).groupBy("host", "copy").agg(
        F.sum("words").alias("n_common_words"), F.collect_set("h1").alias("common_lines")
    )
    ids = docs.select(F.col(id_col).alias("id"), host, F.xxhash64(text_col).alias("copy"))
    return ids.join(broadcast_if_small(words.checkpoint()), ["host", "copy"]).select("id", "n_common_words", "common_lines")


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 20,
    max_repeated: int = 30,
    min_docs: int = 20,
    max_share: float = 0.1,
    max_common: int = 80,
) -> DataFrame:
    """Measure every document and say whether it stays.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated`` percent of them in
    repeated windows of eight words.  ``depleted``: over ``max_common`` percent of the words
    stand in lines common on the host (see :func:`boilerplate_words`; a null host is a host of
    its own).  ``kept`` is false for either.  Words are runs of characters other than ASCII white
    space.  Returns ``id_col``, the measures, the verdicts and ``common_lines``, which
    :func:`without_lines` removes from the text (null: none); ids must be distinct and not null.
    A null text has no words and fails.  Other columns are ignored, whatever their names.
    """
    measures = measure_texts(docs, id_col, text_col)
    common = boilerplate_words(docs, id_col, text_col, host_col, min_docs, max_share)
    base = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")
    )
    depleted = 100 * F.col("n_common_words") > max_common * F.col("n_words")
    return (
        measures.join(common, "id", "left")
        .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
        .select(
            F.col("id").alias(id_col),
            *MEASURES,
            "n_common_words",
            base.alias("base_failed"),
            depleted.alias("depleted"),
            (~base & ~depleted).alias("kept"),
            "common_lines",
        )
    )
