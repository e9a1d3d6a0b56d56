"""Spelling variants: frequent words one letter apart, each led back to its usual form.

Letters fall into groups, and a word becomes the vector of its letter counts by group.  One edit
changes such a vector by a surplus and a deficit of at most one, so the near words of a word lie on
few paths of a trie whose levels are the successive counts.  Spark deals the top of the trie: words
with equal first counts form a cell, and every word is also sent as a question to the cells within
its budget.  Inside a cell a depth-first search spends what is left of it, and the words at the
leaves are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline import session

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ACCENTED = "".join(map(chr, range(0xC0, 0x100)))
WORD = "[A-Za-zÀ-ÿ]+"

GROUPS = 12  # a letter's group is its code point modulo this
CELL_WORDS = 20_000
END = 3  # letters at either end of a word by which the words of a leaf are looked up


def word_counts(docs: DataFrame, text_col: str, min_length: int, min_count: int) -> DataFrame:
    """Words of at least ``min_length`` letters with their number of occurrences ``n``."""
    text = F.translate(F.col(text_col).cast("string"), CAPITALS, SMALL)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


def letter_counts(word: Column) -> Column:
    """Number of letters of the word in each group."""
    groups = ["".join(c for c in SMALL + ACCENTED if ord(c) % GROUPS == g) for g in range(GROUPS)]
    return F.array(*[F.char_length(word) - F.char_length(F.translate(word, letters, "")) for letters in groups])


def _budgets(levels: int) -> Column:
    """Changes of the first counts that one edit can make: at most one more and one less."""
    changes = []
    for up in range(-1, levels):
        for down in range(-1, levels):
            if up != down or up < 0:
                change = [(g == up) - (g == down) for g in range(levels)]
                changes.append(F.struct(F.array(*map(F.lit, change)).alias("change"), F.lit(up < 0).alias("surplus"), F.lit(down < 0).alias("deficit")))
    return F.explode(F.array(*changes))


def _one_edit(a: str, b: str) -> bool:
    """Whether the words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at:] == b[at + 1 :] if len(a) < len(b) else at < len(a) and a[at + 1 :] == b[at + 1 :]


def _grow(words: list[str], counts: list[list[int]], levels: int) -> dict:
    """The trie below a cell.  A leaf lists its words by their first and by their last letters."""
    root: dict = {}
    for number, (word, vector) in enumerate(zip(words, counts)):
        node = root
        for count in vector[levels:]:
            node = node.setdefault(count, {})
        node.setdefault("^" + word[:END], []).append(number)
        node.setdefault(word[-END:] + "$", []).append(number)
    return root


def _leaves(root: dict, vector: list[int], surplus: bool, deficit: bool) -> Iterator[dict]:
    """Leaves whose counts differ from the vector within the budget, found depth first."""
    stack = [(root, 0, surplus, deficit)]
    depth = len(vector)
    while stack:
        node, level, more, less = stack.pop()
        if level == depth:
            yield node
            continue
        count = vector[level]
        if count in node:
            stack.append((node[count], level + 1, more, less))
        if more and count + 1 in node:
            stack.append((node[count + 1], level + 1, False, less))
        if less and count - 1 in node:
            stack.append((node[count - 1], level + 1, more, False))


def _near_in_cell(levels: int):
    def search(entries: pa.Table, questions: pa.Table) -> pa.Table:
        words, sizes = entries["word"].to_pylist(), entries["n"].to_pylist()
        root = _grow(words, entries["counts"].to_pylist(), levels)
        found = []
        for word, vector, surplus, deficit in zip(
            *(questions[c].to_pylist() for c in ("word", "counts", "surplus", "deficit"))
        ):
            first, last = "^" + word[:END], word[-END:] + "$"
            near = set()
            for leaf in _leaves(root, vector[levels:], surplus, deficit):
                near.update(leaf.get(first, ()), leaf.get(last, ()))
            near = [i for i in near if _one_edit(word, words[i])]
            if near:
                best = min(near, key=lambda i: (-sizes[i], words[i]))
                found.append((word, len(near), -sizes[best], words[best]))
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*found) if found else [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["word", "n_near", "less", "near"])

    return search


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (its most frequent near word) for words that have any.

    ``words`` has distinct ``word`` s of at least six letters and their counts ``n``.  As many levels
    of the trie are dealt as it takes to bring cells down to ``CELL_WORDS``; a cell that is still larger is
    cut into slices, and its questions go to each of them.
    """
    vectors = words.select("word", "n", letter_counts(F.col("word")).alias("counts"))
    for levels in range(3, GROUPS + 1):
        cells = vectors.groupBy(F.slice("counts", 1, levels).alias("cell")).count()
        if (cells.agg(F.max("count")).first()[0] or 0) <= CELL_WORDS:
            break
    slices = cells.select("cell", F.ceil(F.col("count") / CELL_WORDS).cast("int").alias("slices"))
    own = vectors.withColumn("cell", F.slice("counts", 1, levels))
    entries = own.join(slices, "cell").select(
        "cell", F.pmod(F.xxhash64("word"), "slices").cast("int").alias("slice"), "word", "n", "counts"
    )
    asked = own.select("word", "counts", "cell", _budgets(levels).alias("budget")).select(
        "word",
        "counts",
        F.zip_with("cell", "budget.change", lambda count, change: count + change).alias("cell"),
        "budget.surplus",
        "budget.deficit",
    )
    questions = asked.join(slices, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "word", "counts", "surplus", "deficit"
    )
    # Both sides stem from one table: new names tell their columns apart.
    entries, questions = entries.toDF(*entries.columns), questions.toDF(*questions.columns)
    found = (
        entries.groupBy("cell", "slice")
        .cogroup(questions.groupBy("cell", "slice"))
        .applyInArrow(_near_in_cell(levels), "word string, n_near long, less long, near string")
    )
    best = F.min(F.struct("less", "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best["near"].alias("best"), (-best["less"]).alias("best_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form, for words that have a form; steps double each round."""
    ahead = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        ahead = moved.drop("next")
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return ahead


def group_variants(
    docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Every frequent word with the more usual word that it is probably a variant of.

    Words are runs of Latin letters, A to Z in lower case, of ``min_length`` letters (6 at least) and
    ``min_count`` occurrences or more.  Two are near if one inserted, deleted or replaced letter
    turns one into the other.  The near word with most occurrences (of equals the first in code
    point order) is the word's ``form`` if it is at least ``ratio`` times as frequent.  Returns
    ``word``, ``form``, ``root`` (the end of the chain of forms; the word itself without one),
    ``n``, ``n_near`` and ``form_n``.  Null and empty texts have no words; repeated rows count again;
    other columns are ignored.
    """
    if min_length < 2 * END or ratio < 2:
        raise ValueError(f"words need at least {2 * END} letters, and forms must be at least twice as frequent")
    session.checkpoint_root(docs.sparkSession)
    words = word_counts(docs, text_col, min_length, min_count).checkpoint()
    near = near_words(words)
    usual = F.col("best_n") >= ratio * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best_n")).alias("form_n"),
    ).checkpoint()
    roots = _roots(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
