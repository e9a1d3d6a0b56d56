"""Similarity join on word shingles by the chosen-path method.

Similar sets are likely to agree on a randomly sampled token.  Each run samples one shingle of
every set (the one with the smallest hash under the run's seed) and groups the sets by it.  Groups
that are still large are split again by further sampled shingles; small ones are compared by brute
force with exact Jaccard similarity.  Runs repeat until a pair at the threshold is found with the
target probability.

Equal sets are collapsed first.  What remains large at the last level is compared in cells of
bounded size that spread over tasks, so no group is cut short.  Each pair counts once, in the
first group that holds both, and a cell returns counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline import session
from wardline.llm import repeats
from wardline.operators.components import connected_components

LEVELS = 3
SAMPLES = 2  # shingles sampled where a large group is split again
SMALL_GROUP = 50
CELL_ROWS = 400
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def runs_for(similarity: float, recall: float) -> int:
    """Runs after which a pair at the threshold was grouped with probability ``recall``.

    A sampled shingle is shared with probability ``similarity``; every further split keeps the
    pair unless all its samples differ.
    """
    once = similarity * (1 - (1 - similarity) ** SAMPLES) ** (LEVELS - 1)
    return math.ceil(math.log(1 - recall) / math.log(1 - once))


def shingle_sets(texts: list[str | None], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 32-bit shingle hashes of all texts, sorted within each, and their numbers."""
    raw = [(t or "").encode() for t in texts]
    body = LOWER[np.frombuffer(b"".join(raw), dtype=np.uint8)]
    ends = np.cumsum([len(t) for t in raw], dtype=np.int64)
    starts, stops, sizes = repeats.words(body, ends)
    codes = repeats.span_hashes(repeats.BYTE_CODES[body], starts, stops)
    codes = np.concatenate([codes, np.zeros(length, dtype=np.uint64)])
    last = np.cumsum(sizes)
    count = np.where(sizes >= length, sizes - length + 1, np.minimum(sizes, 1))
    at = repeats.ranges(last - sizes, count)
    doc = np.repeat(np.arange(len(raw), dtype=np.uint64), count)
    have = np.repeat(last, count)
    hashes = repeats.fold(np.where(at + i < have, codes[at + i], np.uint64(0)) for i in range(length))
    every = np.unique((doc << np.uint64(32)) | (hashes >> np.uint64(32)))
    sizes = np.bincount((every >> np.uint64(32)).astype(np.int64), minlength=len(raw))
    return every.astype(np.uint32), sizes


def sampled(tokens: np.ndarray, sizes: np.ndarray, seeds: int) -> np.ndarray:
    """For every set and seed, the token with the smallest hash, named by that hash."""
    full = np.flatnonzero(sizes)
    lead = (np.cumsum(sizes) - sizes)[full]
    out = np.zeros((len(sizes), seeds), dtype=np.int32)
    for seed in range(seeds if len(full) else 0):
        x = (tokens ^ np.uint32(seed * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(13)
        out[full, seed] = np.minimum.reduceat(x, lead).view(np.int32)
    return out


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list]]:
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            yield part.column(0), part.column(1).to_pylist()


def links_within(tokens, sizes, copies, chunk, leaves, leaf, threshold):
    """Pairs of a cell at the threshold that share no earlier group, as a symmetric matrix."""

    def shared(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        owner = np.repeat(np.arange(len(counts)), counts)
        _, place, times = np.unique(values, return_inverse=True, return_counts=True)
        several = times > 1
        rank = np.cumsum(several) - 1
        keep = several[place]
        owner, column = owner[keep], rank[place[keep]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        out = np.zeros((len(counts), len(counts)), dtype=np.float32)
        width = 4096
        for low in range(0, int(several.sum()), width):
            a, b = np.searchsorted(column, [low, low + width])
            part = np.zeros((len(counts), width), dtype=np.float32)
            part[owner[a:b], column[a:b] - low] = 1
            out += part @ part.T
        return out

    both = shared(tokens, sizes)
    linked = both >= threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-4
    np.fill_diagonal(linked, False)
    if chunk.min() != chunk.max():
        linked &= chunk[:, None] != chunk[None, :]
    if linked.any():
        earlier = [x[x < leaf] for x in leaves]
        count = np.array([len(x) for x in earlier])
        if count.any():
            linked &= shared(np.concatenate(earlier), count) == 0
    return linked


def fingerprints(tokens: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit sums of hashes per set; equal sets have equal ones wherever they stand."""
    ends = np.cumsum(sizes)
    wide = tokens.astype(np.uint64) + np.uint64(1)
    zero = np.zeros(1, dtype=np.uint64)
    sums = [np.concatenate([zero, np.cumsum(repeats.mix(wide * np.uint64(m)))]) for m in (3, 0x9E3779B97F4A7C15)]
    return [s[ends] - s[ends - sizes] for s in sums]


def _compare(threshold: float):
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Rows of one cell at a time; rows arrive sorted by cell."""
        held, key = [], None
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
            for a, b in zip([0, *new.tolist()], [*new.tolist(), batch.num_rows]):
                if a == b:
                    continue
                own = tuple(int(c[a]) for c in columns)
                if held and own != key:
                    yield held
                    held = []
                key = own
                held.append(batch.slice(a, b - a))
        if held:
            yield held

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in cells(batches):
            table = pa.Table.from_batches(held)
            if len(table) < 2:
                continue
            ids, copies, chunk = (table.column(n).to_numpy() for n in ("id", "copies", "chunk"))
            sets = [np.frombuffer(s.as_buffer(), dtype=np.uint32) for s in table.column("tokens")]
            leaves = [x.values.to_numpy() for x in table.column("leaves")]
            sizes = np.array([len(s) for s in sets])
            linked = links_within(
                np.concatenate(sets), sizes, copies, chunk, leaves, table.column("leaf")[0].as_py(), threshold
            )
            some = linked.any(axis=1)
            if not some.any():
                continue
            root = np.arange(len(ids))[np.argsort(np.argsort(ids))]
            by_rank = np.sort(ids)
            while True:  # smallest id within reach
                near = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(axis=1))
                if (near == root).all():
                    break
                root = near
            yield pa.RecordBatch.from_pydict(
                {
                    "id": pa.array(ids[some]),
                    "links": pa.array((linked[some] @ copies).astype(np.int64)),
                    "root": pa.array(by_rank[root[some]]),
                }
            )

    return compare


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    similarity: float = 0.8,
    recall: float = 0.99,
) -> DataFrame:
    """Class and number of links of every document under Jaccard similarity of word shingles.

    Two documents are linked when the sets of their ``shingle``-word runs have a similarity of at
    least ``similarity``; words are split at ASCII white space, A to Z in lower case, and a text
    of fewer words is one shingle.  Returns per document ``id_col``, ``class_id`` (the smallest
    id that links lead to, its own without any) and ``n_links`` (other documents linked to it,
    copies included).  A null or blank text is linked to nothing.  Ids must be distinct, non-null
    integers; other columns are ignored, whatever their names.
    """
    session.checkpoint_root(docs.sparkSession)
    runs = runs_for(similarity, recall)
    per_run = 1 + SAMPLES * (LEVELS - 1)
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _slices(batches):
            tokens, sizes = shingle_sets(texts, shingle)
            marks = sampled(tokens, sizes, runs * per_run)
            prints = [pa.array(p.view(np.int64)) for p in fingerprints(tokens, sizes)]
            flat = pa.ListArray.from_arrays(
                pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * marks.shape[1]), pa.array(marks.ravel())
            )
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes > 0), *prints, flat], names=["id", "full", "p1", "p2", "marks"])

    sketches = own.mapInArrow(sketch, "id long, full boolean, p1 long, p2 long, marks array<int>").checkpoint()
    sets = (
        sketches.where("full")
        .groupBy("p1", "p2")
        .agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("marks").alias("marks"))
    ).checkpoint()

    # Follow the paths: groups that are small enough stop, the others split again.
    def mark(run, i):
        return F.element_at("marks", (run * per_run + i + 1).cast("int"))

    tokens = F.col("run"), F.lit(0)
    reach = sets.select("rep", "marks", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    reach = reach.select("rep", "marks", "run", F.xxhash64(F.col("run"), mark(*tokens)).alias("leaf"))
    done = []
    for level in range(1, LEVELS + 1):
        sizes = reach.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1")
        if level == LEVELS:
            done.append(reach.join(sizes, "leaf").select("rep", "leaf", "n"))
            break
        done.append(reach.join(sizes.where(F.col("n") <= SMALL_GROUP), "leaf").select("rep", "leaf", "n"))
        large = reach.join(sizes.where(F.col("n") > SMALL_GROUP).select("leaf"), "leaf")
        step = F.explode(F.sequence(F.lit(0), F.lit(SAMPLES - 1)))
        reach = large.select("rep", "marks", "run", "leaf", step.alias("i")).select(
            "rep",
            "marks",
            "run",
            F.xxhash64("leaf", "i", mark(F.col("run"), 1 + SAMPLES * (level - 1) + F.col("i"))).alias("leaf"),
        ).checkpoint()
    groups = done[0]
    for more in done[1:]:
        groups = groups.union(more)
    members = groups.groupBy("rep").agg(F.collect_list(F.struct("leaf", "n")).alias("groups"))
    members = members.join(sets.select("rep", "copies"), "rep").withColumnRenamed("rep", "id")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _slices(batches):
            tokens, sizes = shingle_sets(texts, shingle)
            yield pa.RecordBatch.from_arrays([ids, repeats.binaries(tokens.view(np.uint8), sizes * 4)], names=["id", "tokens"])

    chunks = F.ceil(F.col("n") / CELL_ROWS).cast("int")
    rows = (
        own.mapInArrow(tokenize, "id long, tokens binary")
        .join(members, "id")
        .select("id", "copies", "tokens", F.transform("groups", lambda g: g["leaf"]).alias("leaves"), F.explode("groups").alias("g"))
        .select("id", "copies", "tokens", "leaves", "g.leaf", "g.n")
        .withColumn("chunk", F.pmod(F.xxhash64("id"), chunks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .select(
            "leaf",
            F.least("chunk", "other").alias("low"),
            F.greatest("chunk", "other").alias("high"),
            "id",
            "copies",
            "chunk",
            "leaves",
            "tokens",
        )
    )
    found = (
        rows.repartition("leaf", "low", "high")
        .sortWithinPartitions("leaf", "low", "high")
        .mapInArrow(_compare(similarity), "id long, links long, root long")
        .groupBy("id", "root")
        .agg(F.sum("links").alias("links"))
        .checkpoint()
    )
    links = found.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links"))
    classes = connected_components(found, "id", "root").toDF("rep", "class_id")
    by_set = (
        sets.select("p1", "p2", "rep", "copies")
        .join(links, "rep", "left")
        .join(classes, "rep", "left")
        .select(
            "p1",
            "p2",
            F.coalesce("class_id", "rep").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return (
        sketches.where("full")
        .join(by_set, ["p1", "p2"])
        .select(F.col("id").alias(id_col), "class_id", "n_links")
        .union(sketches.where("not full").select("id", "id", F.lit(0).cast("long")))
    )
