"""Removal of lines that many documents share, by keep bitmaps instead of moved text.

Only fingerprints of long lines are shuffled.  They are range-partitioned by fingerprint and
document, sorted by document and position, and read in order; a line held by a third of all
documents spans several ranges.  Each document gets back a compressed bitmap of the lines it
keeps, and its text is rebuilt from that bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The text split at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without ASCII white space at both ends, A to Z in lower case."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(key) == F.char_length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def keep_bitmaps(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
) -> DataFrame:
    """Which lines stay, for every document that loses one.

    A line key of at least ``min_chars`` characters found in at least ``min_docs`` documents
    stays only in the document with the largest id; there all its lines stay.  Returns
    ``id_col``, ``n_dropped`` and ``keep``: a map from the number of a group of 64 lines to a
    bit per line (1 stays).  Groups that keep all lines are left out, as are documents that do.
    """
    keyed = F.transform(
        lines_of(F.col(text_col)),
        lambda line, i: F.struct(line_key(line).alias("key"), i.alias("line")),
    )
    found = docs.select(
        F.col(id_col).alias("doc"),
        F.explode(F.filter(keyed, lambda x: F.char_length(x["key"]) >= min_chars)).alias("found"),
    ).select(
        F.xxhash64("found.key").alias("h1"),
        F.xxhash64(F.lit(1), "found.key").alias("h2"),
        "doc",
        F.col("found.line").alias("line"),
    )
    held = (
        found.repartitionByRange("h1", "h2", "doc")
        .sortWithinPartitions("h1", "h2", "doc", "line")
        .groupBy("h1", "h2", "doc")
        .agg(F.collect_list("line").alias("lines"))
    )
    shared = (
        held.groupBy("h1", "h2")
        .agg(F.count("*").alias("n"), F.max("doc").alias("keeper"))
        .where(F.col("n") >= min_docs)
        .select("h1", "h2", "keeper")
    )
    dropped = held.join(shared, ["h1", "h2"]).where(F.col("doc") != F.col("keeper"))
    group = F.floor(F.col("line") / 64).cast("int")
    return (
        dropped.select("doc", F.explode("lines").alias("line"))
        .groupBy("doc", group.alias("group"))
        .agg(
            F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits"),
            F.count("*").alias("n"),
        )
        .groupBy(F.col("doc").alias(id_col))
        .agg(
            F.sum("n").alias("n_dropped"),
            F.map_from_entries(F.collect_list(F.struct("group", F.bitwise_not("bits")))).alias("keep"),
        )
    )


def kept_lines(text: Column, keep: Column) -> Column:
    """The text without the lines that its bitmaps drop; all of it where there are none."""

    def stays(_, i: Column) -> Column:
        bits = F.coalesce(F.try_element_at(keep, F.floor(i / 64).cast("int")), F.lit(-1))
        return F.getbit(bits, i % 64) == 1

    return F.when(keep.isNull(), text).otherwise(F.array_join(F.filter(lines_of(text), stays), "\n"))


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
) -> DataFrame:
    """The documents without the lines that :func:`keep_bitmaps` drops.

    Returns ``id_col``, ``text_col`` (the other lines joined by line feeds), ``n_lines`` before
    dropping and ``n_dropped``.  Ids must be distinct and not null.  A null or empty text is one
    empty line and comes back empty; repeated lines inside one document count once towards
    ``min_docs``.  Other columns are ignored, whatever their names.
    """
    own = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias(text_col))
    maps = keep_bitmaps(own, id_col, text_col, min_chars, min_docs)
    return own.join(maps, id_col, "left").select(
        id_col,
        kept_lines(F.col(text_col), F.col("keep")).alias(text_col),
        F.size(lines_of(F.col(text_col))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
