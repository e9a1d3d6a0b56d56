"""Sampled subword segmentation of texts, and its lossless inverse.

All segmentations of a text into pieces of a SentencePiece vocabulary form a lattice.  Forward
filtering sums the weight of all ways to reach each byte; backward sampling then draws one
segmentation from the end to the start, each with its exact probability.  Draws are seeded by the
row's key and the place in the text, so a row is segmented alike on every run and machine.

No piece reaches across the start of a run of spaces or across a line feed, so the lattice falls
apart into short units.  Each distinct unit of a batch is filtered once, however often it occurs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.llm import repeats

SPACE_MARK = "▁"
SLICE_BYTES = 1 << 19  # text segmented at once, at up to 200 bytes of memory for each of its own
BATCH_ROWS = 1_000  # rows whose pieces are handed on together
DRAW_BITS = 40


class Vocabulary:
    """Pieces as bytes, their log weights, and a trie that finds them."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.texts, normal = [], {}
        for i in range(pieces.vocab_size()):
            text = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.texts.append(bytes([int(text[3:-1], 16)]))
            elif pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i):
                self.texts.append(b"")
            else:
                self.texts.append(text.replace(SPACE_MARK, " ").encode())
                normal.setdefault(self.texts[-1], i)
        self.bytes = np.array([pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        scores = np.array([pieces.get_score(i) for i in range(pieces.vocab_size())])
        # Scores of a merge-based model are negative ranks; by Zipf's law a rank's weight is 1 / rank.
        ranked = len(normal) > 1 and all(scores[i] == int(scores[i]) for i in normal.values())
        self.weight = -np.log(np.maximum(-scores, 0) + 2) if ranked else scores
        self.weight[self.bytes] = self.weight[list(normal.values())].min() - 1
        # A trie over the pieces' bytes: next state by state and byte (0: none), and its piece or -1.
        states = {b"": 0}
        for text in normal:
            for n in range(1, len(text) + 1):
                states.setdefault(text[:n], len(states))
        self.after = np.zeros((len(states), 256), dtype=np.int32)
        self.piece = np.full(len(states), -1, dtype=np.int32)
        for text, state in states.items():
            if text:
                self.after[states[text[:-1]], text[-1]] = state
                self.piece[state] = normal.get(text, -1)
        self.size = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.joined = np.frombuffer(b"".join(self.texts), dtype=np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the pieces, one after the other."""
        return self.joined[repeats.ranges(self.start[ids], self.size[ids])]

    def edges(self, text: np.ndarray, unit_end: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each piece length from 1 up, where pieces of that length start, and which they are.

        ``unit_end`` bounds the pieces from a byte on.
        """
        at, state, found = np.arange(len(text), dtype=np.int32), np.zeros(len(text), dtype=np.int32), []
        while len(at):
            state = self.after[state, text[at + len(found)]]
            known = state > 0
            at, state = at[known], state[known]
            piece = self.piece[state]
            whole = piece >= 0
            found.append((at[whole], piece[whole]))
            inside = at + len(found) < unit_end[at]
            at, state = at[inside], state[inside]
        # Characters without a piece of their own are spelt in bytes.
        lead = np.flatnonzero((text & 0xC0) != 0x80)
        length = np.diff(lead, append=len(text))
        width = np.zeros(len(text), dtype=np.int8)
        width[lead] = length
        for n, (start, _) in enumerate(found[:4], 1):
            width[start[width[start] == n]] = 0
        spelt = np.flatnonzero(np.repeat(width[lead] > 0, length)).astype(np.int32)
        if len(spelt):
            start = np.concatenate([found[0][0], spelt]) if found else spelt
            piece = np.concatenate([found[0][1], self.bytes[text[spelt]]]) if found else self.bytes[text[spelt]]
            found[:1] = [(start, piece)]
        return found


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def units_of(body: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Starts of the units: documents, line feeds and what follows them, runs of spaces."""
    new = np.zeros(len(body) + 1, dtype=bool)
    space, feed = body == 32, body == 10
    new[1:-1] = (space[1:] & ~space[:-1]) | feed[1:] | feed[:-1]
    new[ends] = True
    new[0] = True
    return np.flatnonzero(new[:-1])


def forward(vocab: Vocabulary, text: np.ndarray, first: np.ndarray, size: np.ndarray, power: float):
    """Probabilities of the last piece, given that a segmentation reaches a byte of its unit.

    Returns the place of the first edge into each byte, and for every edge its length, its piece
    and the probability of it and the edges before it.
    """
    # Bytes are numbered by their distance from the start of their unit, so that each step of the
    # filter works on neighbours.
    unit = np.repeat(first, size)
    depth = np.arange(len(text)) - unit
    narrow = depth.astype(np.int16) if size.max() < 1 << 15 else depth
    by_depth = np.argsort(narrow, kind="stable")
    number = np.empty(len(text), dtype=np.int32)
    number[by_depth] = np.arange(len(text), dtype=np.int32)
    found = vocab.edges(text, np.repeat(first + size, size).astype(np.int32))
    ends = [number[start + n] for n, (start, _) in enumerate(found)]
    into = np.zeros(len(text) + 1, dtype=np.int64)
    for end in ends:
        into[1:] += np.bincount(end, minlength=len(text))
    np.cumsum(into, out=into)
    free, edges = into[:-1].copy(), int(into[-1])
    length, piece, before = np.empty(edges, np.int8), np.empty(edges, np.int32), np.empty(edges, np.int32)
    for n, (end, (start, own)) in enumerate(zip(ends, found), 1):
        # One start gives one edge of a length, so ends are distinct as well.
        place = free[end]
        free[end] += 1
        length[place], piece[place] = n, own
        before[place] = np.where(start == unit[start], len(text), number[start - 1])
    share = vocab.weight[piece] * power
    total = np.zeros(len(text) + 1)  # log weight of all ways to reach each byte; last: a unit's start
    reached = np.flatnonzero(np.diff(into))  # no piece ends inside a character
    lead, count = into[reached], np.diff(into)[reached]
    steps = np.searchsorted(narrow[by_depth[reached]], np.arange(int(size.max()) + 1))
    for a, b in zip(steps[:-1].tolist(), steps[1:].tolist()):
        if a == b:
            continue
        low, high = lead[a], lead[b - 1] + count[b - 1]
        ways = share[low:high] + total[before[low:high]]
        most = np.maximum.reduceat(ways, lead[a:b] - low)
        ways = np.exp(ways - np.repeat(most, count[a:b]))
        summed = np.add.reduceat(ways, lead[a:b] - low)
        total[reached[a:b]] = np.log(summed) + most
        share[low:high] = ways / np.repeat(summed, count[a:b])
    # Whole numbers add up alike in every batch, so draws do not depend on the batch.
    running = np.cumsum((share * (1 << DRAW_BITS)).astype(np.int64))
    running -= np.repeat(np.concatenate([[0], running])[lead], count)
    running[lead + count - 1] = 1 << DRAW_BITS  # a draw never passes the last edge
    return into[:-1][number], length, piece, running


def sample(vocab: Vocabulary, body: np.ndarray, ends: np.ndarray, keys: np.ndarray, power: float) -> tuple[np.ndarray, np.ndarray]:
    """One sampled segmentation of each document: all piece ids, and their number per document."""
    if not len(body):
        return np.empty(0, dtype=np.int32), np.zeros(len(ends), dtype=np.int64)
    first = units_of(body, ends[ends < len(body)])
    size = np.diff(first, append=len(body))
    codes = repeats.span_hashes(repeats.BYTE_CODES[body], first, first + size)
    _, lead, kind = np.unique(codes, return_index=True, return_inverse=True)
    own_size = size[lead]
    own_first = np.cumsum(own_size) - own_size
    text = body[repeats.ranges(first[lead], own_size)]
    into, length, piece, running = forward(vocab, text, own_first, own_size, power)
    begins = ends - np.diff(ends, prepend=0)
    doc = np.searchsorted(ends, first, side="right")
    out = np.full(len(body), -1, dtype=np.int32)
    left, at, shift = size.copy(), first + size, own_first[kind] - first
    live = np.arange(len(first))
    while len(live):
        # A uniform number for this row and this place in its text.
        place = (at - begins[doc[live]]).astype(np.uint64)
        draw = repeats.mix(repeats.mix(keys[doc[live]] ^ place * np.uint64(0x9E3779B97F4A7C15)) + place)
        u = (draw >> np.uint64(64 - DRAW_BITS)).astype(np.int64)
        edge = into[at + shift - 1]
        passed = np.flatnonzero(running[edge] <= u)
        while len(passed):
            edge[passed] += 1
            passed = passed[running[edge[passed]] <= u[passed]]
        at = at - length[edge]
        left = left - length[edge]
        out[at] = piece[edge]
        more = left > 0
        live, at, left, shift = live[more], at[more], left[more], shift[more]
    chosen = np.flatnonzero(out >= 0)
    return out[chosen], np.diff(np.searchsorted(chosen, ends), prepend=0)


def _with_column(df: DataFrame, name: str, kind: T.DataType, make, *inputs) -> DataFrame:
    """``df`` with one more column computed from ``inputs``: text columns by name, or expressions."""
    own = df.drop(name)
    schema = T.StructType([*own.schema.fields, T.StructField(name, kind)])
    width, names = len(own.columns), schema.names
    added, places = [], []
    for column in inputs:
        if isinstance(column, str) and column in own.columns and own.schema[column].dataType == T.StringType():
            places.append(own.columns.index(column))  # sent once
        else:
            places.append(width + len(added))
            added.append(F.col(column).cast("string") if isinstance(column, str) else column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), BATCH_ROWS):
                arrays = batch.slice(low, BATCH_ROWS).columns
                yield pa.RecordBatch.from_arrays([*arrays[:width], make(*(arrays[i] for i in places))], names=names)

    sent = df.select("*", *(c.alias(f"_input_{i}") for i, c in enumerate(added))).drop(name)
    return sent.mapInArrow(run, schema)


def model_bytes(path: str | None) -> bytes:
    """The model's file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    out_col: str = "pieces",
    model_path: str | None = None,
    power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``out_col``: the piece ids of one sampled segmentation of each text.

    ``power`` sharpens (above 1) or flattens the piece weights.  Rows with equal keys and texts
    get equal pieces.  A null text gives null, an empty one no pieces.  All columns stay; one
    named like ``out_col`` is replaced.  Any text comes back whole from :func:`decode`: the pieces
    are decoded and compared with the text right here, and a difference stops the job.
    """
    model = docs.sparkSession.sparkContext.broadcast(model_bytes(model_path))

    def make(texts: pa.Array, keys: pa.Array) -> pa.Array:
        vocab, lists = vocabulary(model.value), []
        seeds = keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        at = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset :][: len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(at, at[low] + SLICE_BYTES, side="right")) - 1)
            body, ends = data[at[low] : at[high]], (at[low + 1 : high + 1] - at[low]).astype(np.int64)
            ids, counts = sample(vocab, body, ends, seeds[low:high], power)
            if not np.array_equal(vocab.spell(ids), body):
                raise ValueError("the pieces do not spell the text")
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            null = texts.slice(low, high - low).is_null()
            lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=null))
            low = high
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    key = F.xxhash64(F.lit(seed), F.col(key_col))
    return _with_column(docs, out_col, T.ArrayType(T.IntegerType()), make, text_col, key)


def decode(
    docs: DataFrame, pieces_col: str = "pieces", out_col: str = "decoded", model_path: str | None = None
) -> DataFrame:
    """Add ``out_col``: the text that the piece ids spell; null for null."""
    model = docs.sparkSession.sparkContext.broadcast(model_bytes(model_path))

    def make(pieces: pa.Array) -> pa.Array:
        vocab = vocabulary(model.value)
        ids = pieces.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        counts = np.array([len(p) if p.is_valid else 0 for p in pieces], dtype=np.int64)
        text = vocab.spell(ids)
        upto = np.concatenate([[0], np.cumsum(vocab.size[ids])])
        ends = upto[np.cumsum(counts)]
        made = repeats.binaries(text, np.diff(ends, prepend=0)).cast(pa.string())
        return pa.compute.if_else(pieces.is_valid(), made, pa.scalar(None, pa.string()))

    return _with_column(docs, out_col, T.StringType(), make, F.col(pieces_col))
