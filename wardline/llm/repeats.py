"""Finding token windows that recur anywhere in a collection, without comparing documents pairwise.

A window is ``length`` consecutive tokens of one document (bytes or words).  Every window is
represented by its *anchor*: the ``seed`` consecutive tokens inside it with the smallest hash.
Equal windows have equal anchors at equal offsets, so two steps find every recurring window:

1. Documents are packed into blocks of about ``BLOCK_BYTES`` and written once, bucketed by
   block, to the shared checkpoint folder.  Each block sends the hashes of its distinct anchors
   (four bytes each) to hash buckets and gets one bit per anchor back: does it recur?
2. Around recurring anchors the block sends the text of the windows, once per distinct text, to
   the anchor's bucket.  There a resolver decides which windows recur; one bit per window
   returns.

Copies collapse inside each block before anything is shuffled, so a text held by a third of all
documents reaches a bucket once per block, not once per document.  Buckets grow in number with
the data, not in size.  Joins back to the blocks use the bucketed layout and never move text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline import session

BLOCK_BYTES = 1 << 20
BLOCKS_PER_BUCKET = 2
BLOCK_SCHEMA = "block long, ids array<long>, sizes array<long>, body binary"

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (in place on a fresh array)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
BYTE_RANKS = BYTE_CODES.astype(np.uint32)
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, for 2**bits positions."""
    base = 0x9E3779B97F4A7C15
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.ones(1, dtype=np.uint64)
        for i in range(bits):
            p = np.concatenate([p, p * np.uint64(pow(b, 1 << i, 1 << 64))])
        out.append(p)
    return out[0], out[1]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[start:end]`` for every span, wherever the span lies."""
    up, down = _powers(max(20, int(len(codes) + 1).bit_length()))
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def gram_ranks(codes: np.ndarray, n: int) -> np.ndarray:
    """A 32-bit hash of every ``n`` consecutive 32-bit codes, built by doubling."""
    base = 0x9E3779B1
    power, width, done, out = codes, 1, 0, None
    while done < n:
        if n & width:
            if out is None:
                out, done = power, width
            else:
                keep = len(codes) - done - width + 1
                out = out[:keep] * np.uint32(pow(base, width, 1 << 32)) + power[done : done + keep]
                done += width
        if done < n:
            power = power[:-width] * np.uint32(pow(base, width, 1 << 32)) + power[width:]
            width *= 2
    out = out ^ (out >> np.uint32(15))
    out *= np.uint32(0x85EBCA6B)
    out ^= out >> np.uint32(13)
    return out


def fold(parts: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash from several 64-bit columns."""
    out = np.uint64(0)
    for part in parts:
        out = mix((out ^ part) * _ODD)
    return out


def loads(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position of ``text`` on, as one number (zeros past the end)."""
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(text) + 1, dtype=">u8", buffer=padded, strides=(1,))


def byte_hashes(loaded: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of ``length`` bytes (8 at least) from each place on."""
    steps = [*range(0, length - 8, 8), length - 8]
    return fold(loaded[at + i].astype(np.uint64) for i in steps)


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``start .. start + count - 1``, one range after the other."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, counts)


def words(body: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``body``, and the number of words in each document.

    Documents end at ``ends``; a word never crosses such an end.
    """
    solid = ~SPACE[body]
    before = np.empty_like(solid)
    before[:1] = False
    before[1:] = solid[:-1]
    first = solid & ~before
    cuts = ends[:-1][ends[:-1] < len(body)]
    first[cuts] = solid[cuts]
    starts = np.flatnonzero(first)
    last = np.zeros(len(body) + 1, dtype=bool)
    last[1:] = solid
    last[1:-1] &= ~solid[1:] | first[1:]
    stops = np.flatnonzero(last)
    upto = np.searchsorted(starts, ends)
    return starts, stops, np.diff(upto, prepend=0)


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat: ``length`` tokens, found by anchors of ``seed`` tokens."""

    length: int
    seed: int
    by_word: bool = False
    across_documents: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.length - self.seed <= 31:
            raise ValueError("length - seed must lie between 0 and 31")


class Block:
    """The tokens of one block and the runs of windows that share an anchor."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, body: np.ndarray, kind: Windows):
        self.ids, self.kind, self.body = ids, kind, body
        self.byte_ends = np.cumsum(sizes)
        if kind.by_word:
            self.starts, self.stops, self.sizes = words(body, self.byte_ends)
            self.codes = span_hashes(BYTE_CODES[body], self.starts, self.stops)
        else:
            self.codes, self.sizes = loads(body)[:-1], sizes
        self.ends = np.cumsum(self.sizes)
        self._runs()

    def hashes(self, at: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit hash of ``length`` tokens from each place on."""
        if self.kind.by_word:
            return fold(self.codes[at + i] for i in range(length))
        return byte_hashes(self.codes, at, length)

    def _runs(self) -> None:
        length, seed = self.kind.length, self.kind.seed
        self.first = self.count = self.doc = self.offset = np.empty(0, dtype=np.int64)
        self.anchor = np.empty(0, dtype=np.uint64)
        if not (self.sizes >= length).any():
            return
        codes = self.codes.astype(np.uint32) if self.kind.by_word else BYTE_RANKS[self.body]
        ranks = gram_ranks(codes, seed)
        smallest = sliding_minimum(ranks, length - seed + 1)
        # The leftmost smallest seed is the anchor; it changes when it leaves the window on the
        # left or a smaller one comes in on the right.
        new = np.ones(len(codes) + 1, dtype=bool)
        new[1 : len(smallest)] = (smallest[1:] != smallest[:-1]) | (ranks[: len(smallest) - 1] == smallest[:-1])
        new[len(smallest) + 1 :] = False
        new[self.ends] = True
        last = self.ends - length + 1
        new[last[self.sizes >= length]] = True
        lead = np.flatnonzero(new)
        count = np.diff(lead, append=len(new))
        doc = np.searchsorted(self.ends, lead, side="right")
        inside = np.flatnonzero(lead < np.append(last, -1)[doc])
        self.first, self.count, self.doc = lead[inside], count[inside], doc[inside]
        least = smallest[self.first]
        self.offset = np.zeros(len(inside), dtype=np.int64)
        for i in range(length - seed, -1, -1):
            self.offset[ranks[self.first + i] == least] = i
        self.anchor = self.hashes(self.first + self.offset, seed)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchors in order, each run's place among them, and whether one recurs here."""
        distinct, place, times = np.unique(self.anchor, return_inverse=True, return_counts=True)
        if not self.kind.across_documents:
            return distinct, place, times > 1
        low = np.full(len(distinct), len(self.ids), dtype=np.int64)
        high = np.full(len(distinct), -1, dtype=np.int64)
        np.minimum.at(low, place, self.doc)
        np.maximum.at(high, place, self.doc)
        return distinct, place, low < high

    def entries(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct texts among the chosen runs: a run holding each, each run's text, and counts.

        Texts come in the order of their anchors.  Two runs hold the same text when their
        first and last windows agree; inside one block 64 bits tell texts apart.
        """
        first, count = self.first[chosen], self.count[chosen]
        ends = (self.hashes(at, self.kind.length) for at in (first, first + count - 1))
        key = fold([count.astype(np.uint64), *ends])
        _, lead, place, times = np.unique(
            key, return_index=True, return_inverse=True, return_counts=True
        )
        order = np.argsort(self.anchor[chosen][lead], kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        return chosen[lead[order]], rank[place], times[order]

    def text_of(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes under all windows of each run, and their number."""
        first, past = self.first[runs], self.first[runs] + self.count[runs] + self.kind.length - 1
        if self.kind.by_word:
            first, past = self.starts[first], self.stops[past - 1]
        return self.body[ranges(first, past - first)], past - first


def bucket_of(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each anchor; sorted anchors give sorted buckets."""
    return ((anchors >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def slices(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal values in a sorted array."""
    if len(buckets):
        lead = np.flatnonzero(np.diff(buckets, prepend=-1))
        for a, b in zip(lead.tolist(), [*lead[1:].tolist(), len(buckets)]):
            yield int(buckets[a]), slice(a, b)


def column(batch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def read_blocks(batches: Iterator[pa.RecordBatch], kind: Windows) -> Iterator[tuple[dict, Block]]:
    """Each row of a batch as its plain values and its block."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {n: batch.column(n)[i] for n in batch.schema.names}
            yield row, Block(
                row["ids"].values.to_numpy(zero_copy_only=False),
                row["sizes"].values.to_numpy(zero_copy_only=False),
                np.frombuffer(row["body"].as_buffer(), dtype=np.uint8),
                kind,
            )


def write_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Pack the documents into blocks in the shared folder; returns the blocks and their number.

    The table is bucketed by block, so later joins on ``block`` read it in place.  It stays in
    the checkpoint folder because the returned frames read it when they are evaluated.
    """
    spark = docs.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("body", pa.binary())])
        ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            rows = [[number], [ids], [[len(t) for t in texts]], [b"".join(texts)]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, schema)], schema=schema)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                raw = text.as_py() or b""
                if texts and size + len(raw) > BLOCK_BYTES:
                    yield block()
                    number, ids, texts, size = number + 1, [], [], 0
                ids.append(key)
                texts.append(raw)
                size += len(raw)
        if texts:
            yield block()

    name = f"blocks_{uuid.uuid4().hex}"
    (
        docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
        .mapInArrow(pack, BLOCK_SCHEMA)
        .write.format("parquet")
        .option("compression", "zstd")
        .option("path", session.scratch_dir(spark, "blocks"))
        .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
        .saveAsTable(name)
    )
    blocks = spark.table(name)
    return blocks, blocks.select("block").count()


def recurring_anchors(blocks: DataFrame, kind: Windows, buckets: int) -> DataFrame:
    """Per block and bucket one bit for each distinct anchor: does it recur in the collection?"""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in read_blocks(batches, kind):
            distinct, _, here = block.anchors()
            short = (distinct.astype(np.uint32) & np.uint32(0xFFFFFFFE)) | here.astype(np.uint32)
            parts = [(b, short[s].tobytes()) for b, s in slices(bucket_of(distinct, buckets))]
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": pa.array([b for b, _ in parts], pa.int64()),
                    "block": pa.array([row["block"].as_py()] * len(parts), pa.int64()),
                    "anchors": pa.array([a for _, a in parts], pa.binary()),
                }
            )

    def compare(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(a.as_buffer(), dtype=np.uint32) for a in table.column("anchors")]
        every = np.concatenate(parts)
        _, place, times = np.unique(every >> np.uint32(1), return_inverse=True, return_counts=True)
        here = np.bincount(place, weights=every & np.uint32(1)) > 0
        flags = ((times > 1) | here)[place]
        bits = [np.packbits(f).tobytes() for f in np.split(flags, np.cumsum([len(p) for p in parts])[:-1])]
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "bits": pa.array(bits, pa.binary())})

    return (
        blocks.mapInArrow(send, "bucket long, block long, anchors binary")
        .groupBy("bucket")
        .applyInArrow(compare, "block long, bucket long, bits binary")
    )


def _chosen(block: Block, marks: list[dict], buckets: int) -> np.ndarray:
    """The runs whose anchor recurs, by the bits that came back."""
    distinct, place, _ = block.anchors()
    flags = np.zeros(len(distinct), dtype=bool)
    bits = {m["bucket"]: m["bits"] for m in marks}
    for b, s in slices(bucket_of(distinct, buckets)):
        if b in bits:
            flags[s] = np.unpackbits(np.frombuffer(bits[b], dtype=np.uint8), count=s.stop - s.start)
    return np.flatnonzero(flags[place])


def repeated_windows(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    kind: Windows,
    resolve: Callable[[dict[str, np.ndarray]], np.ndarray],
    finish: Callable[[Block, np.ndarray, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run both steps and hand each block with its verdicts to ``finish``.

    ``resolve`` gets the distinct texts of one bucket (``text``, ``size``, ``count`` windows,
    ``offset`` of the anchor, ``least`` document id, ``times`` held in its block) and returns
    for each text a bit mask of its windows.  ``finish`` gets a block, the runs whose anchors
    recur, each run's text, every text's mask and its least document id.
    """
    blocks, number = write_blocks(docs, id_col, text_col)
    buckets = max(1, number // BLOCKS_PER_BUCKET)
    anchors = recurring_anchors(blocks, kind, buckets)
    bits = anchors.groupBy("block").agg(F.collect_list(F.struct("bucket", "bits")).alias("marks"))

    def texts(block: Block, chosen: np.ndarray):
        runs, place, times = block.entries(chosen)
        least = np.full(len(runs), np.iinfo(np.int64).max)
        np.minimum.at(least, place, block.ids[block.doc[chosen]])
        return runs, place, times, least

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in read_blocks(batches, kind):
            chosen = _chosen(block, row["marks"].as_py(), buckets)
            if not len(chosen):
                continue
            runs, _, times, least = texts(block, chosen)
            out: dict[str, list] = {n: [] for n in ("bucket", "text", "size", "count", "offset", "least", "times")}
            for b, s in slices(bucket_of(block.anchor[runs], buckets)):
                text, size = block.text_of(runs[s])
                out["bucket"].append(b)
                out["text"].append(text.tobytes())
                out["size"].append(size.astype(np.int32).tobytes())
                out["count"].append(block.count[runs[s]].astype(np.uint8).tobytes())
                out["offset"].append(block.offset[runs[s]].astype(np.uint8).tobytes())
                out["least"].append(least[s].tobytes())
                out["times"].append(times[s].astype(np.int32).tobytes())
            arrays = {n: pa.array(v, pa.int64() if n == "bucket" else pa.binary()) for n, v in out.items()}
            block_ids = pa.array([row["block"].as_py()] * len(out["bucket"]), pa.int64())
            yield pa.RecordBatch.from_pydict({"block": block_ids, **arrays})

    kinds = {"text": np.uint8, "size": np.int32, "count": np.uint8, "offset": np.uint8, "least": np.int64, "times": np.int32}

    def judge(table: pa.Table) -> pa.Table:
        parts = {n: [np.frombuffer(v.as_buffer(), dtype=t) for v in table.column(n)] for n, t in kinds.items()}
        masks = resolve({n: np.concatenate(v) for n, v in parts.items()})
        cut = np.cumsum([len(v) for v in parts["count"]])[:-1]
        found = [m.astype(np.uint32).tobytes() for m in np.split(masks, cut)]
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "masks": pa.array(found, pa.binary())})

    verdicts = (
        blocks.join(bits, "block")
        .mapInArrow(send, "block long, bucket long, text binary, size binary, count binary, offset binary, least binary, times binary")
        .groupBy("bucket")
        .applyInArrow(judge, "block long, bucket long, masks binary")
    )
    masks = verdicts.groupBy("block").agg(F.collect_list(F.struct("bucket", "masks")).alias("verdicts"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in read_blocks(batches, kind):
            chosen = _chosen(block, row["marks"].as_py() or [], buckets)
            place = mask = least = np.empty(0, dtype=np.int64)
            if len(chosen):
                _, place, _, least = texts(block, chosen)
                found = sorted((v["bucket"], v["masks"]) for v in row["verdicts"].as_py())
                mask = np.frombuffer(b"".join(m for _, m in found), dtype=np.uint32)
            yield finish(block, chosen, place, mask, least)

    return blocks.join(bits, "block", "left").join(masks, "block", "left").mapInArrow(close, schema)


def masks(marked: np.ndarray, count: np.ndarray) -> np.ndarray:
    """One bit mask for each run from a flag for each of its ``count`` windows."""
    before = np.cumsum(count) - count
    bit = (np.arange(len(marked)) - np.repeat(before, count)).astype(np.uint32)
    return np.bitwise_or.reduceat(marked.astype(np.uint32) << bit, before)


def binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``data`` as an Arrow column."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def removed_spans(gone: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Maximal runs of removed tokens per document, as spans inside it, and removed counts."""
    begins = ends - np.diff(ends, prepend=0)
    total = np.concatenate([[0], np.cumsum(gone)])
    edge = np.zeros(len(gone) + 1, dtype=bool)
    edge[ends] = True
    edge[0] = True
    before = np.concatenate([[False], gone])
    after = np.concatenate([gone, [False]])
    first = np.flatnonzero(after & (~before | edge))
    past = np.flatnonzero(before & (~after | edge))
    doc = np.searchsorted(ends, first, side="right")
    offsets = np.searchsorted(doc, np.arange(len(ends) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [pa.array(first - begins[doc]), pa.array(past - begins[doc])], names=["start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(offsets), spans), total[ends] - total[begins]


def covered(block: Block, runs: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """For every token of the block: does a window marked in its run's mask cover it?"""
    count = block.count[runs]
    step = np.arange(int(count.sum()), dtype=np.int64) - np.repeat(np.cumsum(count) - count, count)
    marked = (np.repeat(masks, count) >> step.astype(np.uint32)) & np.uint32(1)
    at = (np.repeat(block.first[runs], count) + step)[marked.astype(bool)]
    edge = np.zeros(len(block.codes) + 1, dtype=np.int32)
    edge[at] += 1
    edge[at + block.kind.length] -= 1
    return np.cumsum(edge[:-1]) > 0
