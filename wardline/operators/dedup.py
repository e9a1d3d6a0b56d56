"""De-duplication: one row per tenant, MRN and admit time.

The winner of a key is the row of the newest load (``ingest_ts``), then the greatest source
path in code-point order (so ``_9`` beats ``_10``), then the smallest values of the remaining
columns in cleansed order with NULLs last.  The ordering is total over all columns, so the
winner never depends on partitioning or input order and the operation is idempotent.

NULL keys group together, so one patient's unparseable admissions collapse to one row.

Plan: ``row_number() == 1`` over the key lets Spark insert a partial group limit before the
shuffle, so a hot key (e.g. every row lacking MRN and admit time) ships at most one row per
map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.schema import ADMISSION_KEY, CLEANSED_COLUMNS


def winner_order(columns: list[str] = CLEANSED_COLUMNS) -> list[Column]:
    rest = [c for c in columns if c not in (*ADMISSION_KEY, "ingest_ts", "source_path")]
    return [
        F.col("ingest_ts").desc_nulls_last(),
        F.col("source_path").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in rest],
    ]


def dedup_latest(cleansed: DataFrame, key: list[str] = ADMISSION_KEY) -> DataFrame:
    """Keep the winning row of every key; all cleansed columns are kept."""
    window = Window.partitionBy(*key).orderBy(*winner_order(cleansed.columns))
    return (
        cleansed.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def typed_duplicates(cleansed: DataFrame, key: list[str] = ADMISSION_KEY) -> DataFrame:
    """Keys occurring more than once after cleansing, with their row count."""
    return cleansed.groupBy(*key).count().where(F.col("count") > 1)


def _digest(columns: list[str]) -> Column:
    """Two 64-bit hashes that tell rows with different values apart."""
    values = [F.col(c) for c in columns]
    nulls = F.concat(*[F.when(v.isNull(), F.lit("1")).otherwise(F.lit("0")) for v in values])  # hashes pass over NULL
    return F.struct(F.xxhash64(F.lit(1), *values, nulls), F.xxhash64(F.lit(2), *values, nulls))


def dedup_losers(cleansed: DataFrame, winners: DataFrame) -> DataFrame:
    """Rows that de-duplication drops, with the winner's file and whether they equal it.

    A key with n rows contributes n - 1 rows: every row except one copy of the winner.  Rows
    are matched to their winner with a null-safe equi-join on the key (a hot key is split by
    adaptive skew-join handling); copies of the winner are counted per key with a partial
    aggregate and re-emitted one fewer time, so no key is ever gathered into one task.  The
    values beside the key travel as a digest: they are only compared.
    """
    columns = cleansed.columns
    compared = [*ADMISSION_KEY, "source_path"]
    rows = cleansed.select(*compared, _digest(columns).alias("_values"))
    w = winners.select(*[F.col(c).alias(f"_w_{c}") for c in compared], _digest(columns).alias("_w_values"))
    on = [rows[k].eqNullSafe(w[f"_w_{k}"]) for k in ADMISSION_KEY]
    same = F.col("_values") == F.col("_w_values")
    joined = rows.join(w, on, "inner").select(
        *ADMISSION_KEY,
        "source_path",
        F.col("_w_source_path").alias("winner_source_path"),
        same.alias("same_values"),
    )
    differing = joined.where(~F.col("same_values"))
    copies = (
        joined.where(F.col("same_values"))
        .groupBy(*ADMISSION_KEY, "source_path", "winner_source_path")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(
            *ADMISSION_KEY,
            "source_path",
            "winner_source_path",
            F.lit(True).alias("same_values"),
            F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_copy"),
        )
        .drop("_copy")
    )
    return differing.unionByName(copies)


def dedup_summary(cleansed: DataFrame) -> DataFrame:
    """Rows before and after de-duplication and rows removed, from one aggregate."""
    per_key = cleansed.groupBy(*ADMISSION_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    ).select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
    )


def summary_from_duplicates(rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    """:func:`dedup_summary` of ``rows`` from their :func:`typed_duplicates`, without grouping the rows again."""
    before = rows.agg(F.count(F.lit(1)).alias("rows_before"))
    removed = duplicates.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("rows_removed"))
    return before.crossJoin(removed).select(
        "rows_before", (F.col("rows_before") - F.col("rows_removed")).alias("rows_after"), "rows_removed"
    )
