"""The language of a text, by how short each language's byte model can write it.

Every language has a context tree: for each of its most frequent contexts of up to four bytes, how
often each byte followed.  A byte is coded in the longest context that the tree holds; a byte that
never followed there costs an escape and is coded in the next shorter one (prediction by partial
matching).  Spark counts the bytes of all labelled texts.  The statistics are then frozen, and the
language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = 4
CONTEXTS = 8_000  # contexts in the tree of one language, the most frequent ones
SLICE_BYTES = 2_000_000
UNKNOWN = "und"

# A byte is coded as its value plus 1 in 9 bits; 0 stands before the beginning of a text.
BITS = 9
LOW = (1 << BITS) - 1


def _symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts one after another as symbols, each after ``ORDER`` zeros, and where each begins."""
    joined = (b"\0" * ORDER).join([b"", *texts])
    symbols = np.frombuffer(joined, np.uint8).astype(np.int64) + 1
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes + ORDER) - sizes
    for back in range(1, ORDER + 1):
        symbols[begin - back] = 0
    return symbols, begin


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Whole texts in runs of about ``SLICE_BYTES``, with the number of the first."""
    start, size, run = 0, 0, []
    for number, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        if run and size + len(text or b"") > SLICE_BYTES:
            yield start, run
            start, size, run = number, 0, []
        run.append(text or b"")
        size += len(text or b"")
    if run:
        yield start, run


def byte_counts(docs: DataFrame) -> DataFrame:
    """How often each byte followed each ``ORDER`` bytes, for (lang, text) rows: ``lang, gram, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), object)
            for language in sorted(set(languages)):
                own = batch.column("text").filter(pa.array(languages == language))
                for _, texts in _slices(own):
                    symbols, _ = _symbols(texts)
                    gram = np.zeros(len(symbols) - ORDER, np.int64)
                    for i in range(ORDER + 1):
                        gram = gram << BITS | symbols[i : len(symbols) - ORDER + i]
                    grams, n = np.unique(gram[gram & LOW > 0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(n)], names=["lang", "gram", "n"]
                    )

    found = docs.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Frozen statistics: byte counts of the kept contexts, one row per language, context and byte.

    ``context`` holds ``length`` symbols, the latest in the lowest bits.
    """

    languages: list[str]
    language: np.ndarray
    length: np.ndarray
    context: np.ndarray
    symbol: np.ndarray
    n: np.ndarray


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", contexts: int = CONTEXTS) -> LanguageModel:
    """Count all texts whose language is known and keep the ``contexts`` most frequent ones of each.

    Rows without text or language teach nothing.  The driver receives at most ``contexts`` times the
    bytes that followed them, per language.
    """
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    counts = byte_counts(known.dropna().where(F.col("text") != ""))
    length = F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("length")
    suffix = F.col("gram").bitwiseAND(F.expr(f"shiftleft(1L, {BITS} * (length + 1)) - 1"))
    followed = (
        counts.select("*", length)
        .groupBy("lang", "length", F.shiftright(suffix, BITS).alias("context"), suffix.bitwiseAND(F.lit(LOW)).alias("symbol"))
        .agg(F.sum("n").alias("n"))
    )
    # A context is never more frequent than its own end, so the kept ones form a tree.
    by_use = Window.partitionBy("lang").orderBy(F.desc("total"), "length", "context")
    kept = (
        followed.groupBy("lang", "length", "context")
        .agg(F.sum("n").alias("total"), F.collect_list(F.struct("symbol", "n")).alias("next"))
        .withColumn("place", F.row_number().over(by_use))
        .where(F.col("place") <= contexts)
    )
    rows = kept.select("lang", "length", "context", F.inline("next")).toArrow()
    names = rows["lang"].to_pylist()
    languages = sorted(set(names))
    place = {name: i for i, name in enumerate(languages)}
    columns = [rows[c].to_numpy() for c in ("length", "context", "symbol", "n")]
    return LanguageModel(languages, np.array([place[name] for name in names], np.int64), *columns)


class _CodeLengths:
    """Code length in bits of every byte after every kept context, for all languages."""

    def __init__(self, model: LanguageModel):
        used = np.unique(np.concatenate([[0], model.symbol, model.context & LOW]))
        self.code = np.full(LOW + 1, len(used))  # bytes that no kept context knows share one code
        self.code[used] = np.arange(len(used))
        self.width, count = len(used) + 1, len(model.languages)
        keys, node = np.unique(np.column_stack([model.length, model.context]), axis=0, return_inverse=True)
        node = node.reshape(-1)
        place = {(int(k), int(c)): i for i, (k, c) in enumerate(keys)}
        self.child = np.zeros(len(keys) * self.width, np.int32)
        parent = np.zeros(len(keys), np.int64)
        for (length, context), i in place.items():
            if length:
                shift = BITS * (length - 1)
                parent[i] = place[length - 1, context & ((1 << shift) - 1)]
                self.child[parent[i] * self.width + self.code[context >> shift]] = i
        seen = np.zeros((len(keys), self.width, count), np.float32)
        seen[node, self.code[model.symbol], model.language] = model.n
        total, kinds = seen.sum(1), (seen > 0).sum(1)
        self.bits = np.full(seen.shape, np.log2(LOW), np.float32)
        for length in range(ORDER + 1):
            for i in np.flatnonzero(keys[:, 0] == length):
                shorter = self.bits[parent[i]] if length else self.bits[i]
                with np.errstate(divide="ignore", invalid="ignore"):
                    written = np.log2((total[i] + kinds[i]) / seen[i])
                    escape = np.log2((total[i] + kinds[i]) / kinds[i])
                escape[total[i] == 0] = 0  # not in this language's tree
                self.bits[i] = np.where(seen[i] > 0, written, escape + shorter)
        self.bits = self.bits.reshape(-1, count)

    def of(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text."""
        symbols, begin = _symbols(texts)
        coded = self.code[symbols]
        node = np.zeros(len(coded), np.int32)
        alive = np.ones(len(coded), bool)
        for back in range(1, ORDER + 1):
            older = np.concatenate([np.zeros(back, coded.dtype), coded[:-back]])
            child = self.child[node * self.width + older]
            alive &= child > 0
            node = np.where(alive, child, node)
        bits = self.bits[node * self.width + coded]
        bits[symbols == 0] = 0
        return np.add.reduceat(bits, begin - ORDER, axis=0, dtype=np.float64)


@lru_cache(maxsize=1)
def _built(model: Broadcast) -> _CodeLengths:
    return _CodeLengths(model.value)


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows with ``lang_pred`` and ``score``, the probability of that language among the learned ones.

    Whole texts are coded.  A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned.  Of equally good languages the first by name is taken.
    Columns named ``lang_pred`` or ``score`` are replaced.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def best(texts: pa.Array) -> pa.Array:
        lengths, languages = _built(shared), shared.value.languages
        names, scores = [], []
        for _, run in _slices(texts):
            bits = lengths.of(run)
            least = bits.min(1, keepdims=True)
            names += [languages[i] for i in bits.argmin(1)]
            scores += (1 / np.exp2(least - bits).sum(1)).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    text = F.col(text_col).cast("string")
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = best(F.when(readable, text))
    return docs.withColumn("_found", found).withColumns(
        {
            "lang_pred": F.when(readable, F.col("_found.lang_pred")).otherwise(UNKNOWN),
            "score": F.when(readable, F.col("_found.score")).otherwise(0.0),
        }
    ).drop("_found")
