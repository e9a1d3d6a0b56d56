"""Each operator applied to its whole table, with digests of what it returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import (
    decontamination,
    html_extraction,
    language_id,
    line_dedup,
    ngram_join,
    pii,
    quality_rules,
    sentence_pieces,
    sharding,
    substring_dedup,
    suffix_dedup,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the long lines that five documents or more share."""
    found = line_dedup.drop_shared_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words and items that they share with the benchmark."""
    docs, benchmark = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    found = decontamination.find_benchmark_text(docs, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def uniform_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled uniformly into 40 shards of equal row counts."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return sharding.shard_rows(docs, "doc_id", 40).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier document holds."""
    found = suffix_dedup.remove_repeated_bytes(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 35-word passages that occur more than once."""
    found = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it stays."""
    found = quality_rules.judge_documents(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *quality_rules.MEASURES, "base_failed", "kept", "n_common_words", "depleted"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, as text and as a digest of the fixed patterns."""
    found = pii.find_identifiers(_table(spark, folder, "documents"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, pii.KINDS),
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def article_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = html_extraction.main_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as sampled subword pieces that were checked to spell its text again."""
    found = sentence_pieces.encode(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.learn(docs.where(~held_out))
    found = language_id.predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
