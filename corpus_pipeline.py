"""From raw documents to subword pieces: five stages, each stored before the next one reads it.

Every stage is a function of (session, documents, folder of input tables).  All but the last
return the columns of the documents they got, further ones included, whatever their names.  Documents
without an id, and different ones with the same id, count as documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import session
from wardline.llm import decontamination, line_dedup, ngram_join, quality_rules, sentence_pieces
from wardline.sources.small import broadcast_if_small


def _key() -> Column:
    """Tells rows apart where ``doc_id`` is null or repeated, in the order of ``doc_id``."""
    number = F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 20, "0")
    return F.concat(number, F.lit(":"), F.hex(F.xxhash64("doc_id", "text")))


def _once(docs: DataFrame) -> DataFrame:
    """Documents of which no two are equal in id and text."""
    repeated = docs.groupBy(_key().alias("key")).count().where("count > 1").select("key")
    repeated = broadcast_if_small(repeated.checkpoint())
    same = _key() == repeated["key"]
    first = docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, same, "left_anti").unionByName(first)


def _with_text(docs: DataFrame, text: Column) -> list[Column]:
    """All columns of ``docs`` from a struct ``row``, with a new text and its length."""
    size = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    changed = {"text": text, "n_chars": F.when(F.col("row.text").isNull(), F.col("row.n_chars")).otherwise(size)}
    return [changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns]


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines that are common on their host.

    A row repeated with its id and text stays once.
    """
    docs = _once(docs)
    judged = quality_rules.judge_documents(docs.select(_key().alias("key"), "text", "source"), "key")
    concerned = judged.where(~F.col("kept") | F.col("common_lines").isNotNull()).select("key", "kept", "common_lines")
    rows = docs.select(F.struct("*").alias("row"), _key().alias("own"))
    rows = rows.join(broadcast_if_small(concerned.checkpoint()), F.col("own") == F.col("key"), "left")
    text = quality_rules.without_lines(F.col("row.text"), F.col("common_lines"))
    return rows.where(F.coalesce("kept", F.lit(True))).select(*_with_text(docs, text))


def shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without long lines that many share; one that loses all its text goes."""
    maps = line_dedup.keep_bitmaps(docs.select(_key().alias("key"), "text"), "key").select("key", "keep")
    rows = docs.select(F.struct("*").alias("row"), _key().alias("own")).join(maps, F.col("own") == F.col("key"), "left")
    text = line_dedup.kept_lines(F.col("row.text"), F.col("keep"))
    kept = rows.select("row", "keep", text.alias("left")).where(
        F.col("keep").isNull() | F.col("left").rlike(r"[^ \t\n\x0B\f\r]")
    )
    return kept.select(*_with_text(docs, F.col("left")))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Documents without an id, or with one that others have too, come after all others.
    """
    again = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select(F.col("doc_id").alias("again"))
    rows = _once(docs).select(F.struct("*").alias("row"))
    rows = rows.join(broadcast_if_small(again.checkpoint()), F.col("row.doc_id") == F.col("again"), "left")
    late = F.xxhash64("row.doc_id", "row.text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    plain = F.col("row.doc_id").isNotNull() & F.col("again").isNull()
    numbered = rows.select("row", F.when(plain, F.col("row.doc_id")).otherwise(late).alias("number"))
    classes = ngram_join.similar_documents(numbered.select("number", F.col("row.text").alias("text")), "number")
    copies = classes.where(F.col("number") != F.col("class_id")).select("number")
    return numbered.join(copies, "number", "left_anti").select("row.*")


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_benchmark_text(docs.select(_key().alias("key"), "text"), items, "key")
    hit = found.where("contaminated").select("key")
    return docs.join(hit, _key() == hit["key"], "left_anti")


def pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with sampled subword pieces that were checked to spell the text again."""
    return sentence_pieces.encode(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", shared_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("subword pieces", pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = session.scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
