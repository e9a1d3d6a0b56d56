"""Audits of the landing, bronze and silver layers.

Audits are DataFrames that run only on request.  Each is a filter or a grouped aggregate
with partial (map-side) aggregation, so a hot tenant or file never gathers its rows in one
task; file-level reports group by file first and only then by tenant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.datetimes import (
    is_unparsed,
    read_date,
    read_time,
)
from wardline.functions.stats import whole_days_between
from wardline.schema import RAW_FIELDS
from wardline.sources.records import EXPECTED_FIELDS


def names_other_tenant() -> Column:
    """Whether a row names another tenant than its feed (case-insensitive, untrimmed)."""
    return (
        F.col("source_file_tenant_id").isNotNull()
        & F.col("tenant_id").isNotNull()
        & (F.upper(F.col("source_file_tenant_id")) != F.upper(F.col("tenant_id")))
    )


def tenant_mismatch(bronze: DataFrame) -> DataFrame:
    """Rows whose file names another tenant than its feed."""
    return bronze.where(names_other_tenant()).select("tenant_id", "source_file_tenant_id", "source_path")


def rows_per_file(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("tenant_id", "source_path").agg(F.count(F.lit(1)).alias("row_count"))


def raw_duplicates(bronze: DataFrame) -> DataFrame:
    """Admission keys seen more than once, compared as raw untrimmed strings."""
    return (
        bronze.groupBy("tenant_id", "mrn", "admit_datetime")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def unparsed_birth_dates(bronze: DataFrame) -> DataFrame:
    raw = F.col("date_of_birth")
    return bronze.where(is_unparsed(raw, read_date(raw))).select(
        "tenant_id", "mrn", "date_of_birth"
    )


def unparsed_admit_times(bronze: DataFrame) -> DataFrame:
    raw = F.col("admit_datetime")
    return bronze.where(is_unparsed(raw, read_time(raw))).select(
        "tenant_id", "mrn", "admit_datetime"
    )


def unparsed_discharge_times(bronze: DataFrame) -> DataFrame:
    raw = F.col("discharge_datetime")
    return bronze.where(is_unparsed(raw, read_time(raw))).select(
        "tenant_id", "mrn", "discharge_datetime", "source_path"
    )


def column_profile(bronze: DataFrame) -> DataFrame:
    """Per tenant and raw field: rows, NULLs, blanks and distinct non-NULL values.

    The fields are unpivoted into (column_name, value) pairs so that one grouped aggregate
    covers all of them; distinct values are counted by a two-level aggregate (distinct
    values first, then counted), which Spark partially aggregates at both levels.
    """
    stacked = bronze.select(
        "tenant_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"))
                    for name in RAW_FIELDS
                ]
            )
        ).alias("_f"),
    ).select("tenant_id", "_f.column_name", "_f.value")
    per_value = stacked.groupBy("tenant_id", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_value.groupBy("tenant_id", "column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("null_count"),
        F.coalesce(
            F.sum(F.when(F.col("value").isNotNull() & (F.trim(F.col("value")) == ""), F.col("n"))),
            F.lit(0),
        )
        .cast("bigint")
        .alias("blank_count"),
        F.count(F.col("value")).cast("bigint").alias("distinct_count"),
    )


def ragged_files(records: DataFrame) -> DataFrame:
    """Read files with records of the wrong width: short, long and all records."""
    per_file = records.groupBy("tenant_id", "file_path").agg(
        F.count_if(F.col("field_count") < EXPECTED_FIELDS).alias("short_records"),
        F.count_if(F.col("field_count") > EXPECTED_FIELDS).alias("long_records"),
        F.count(F.lit(1)).alias("records"),
    )
    return per_file.where((F.col("short_records") > 0) | (F.col("long_records") > 0)).select(
        "tenant_id",
        F.col("file_path").alias("source_path"),
        "short_records",
        "long_records",
        "records",
    )


def resent_files(cleansed: DataFrame) -> DataFrame:
    """Pairs of files of one tenant sharing admission keys, with key counts.

    Each key is first reduced to the sorted set of files carrying it, and keys are counted
    per distinct file set.  Only then are the pairs of each distinct set expanded, so a
    resent file of many keys costs one set, not one pair per key.
    """
    keys = (
        cleansed.where(F.col("mrn").isNotNull() & F.col("admit_datetime").isNotNull())
        .select("tenant_id", "source_path", "mrn", "admit_datetime")
        .distinct()
    )
    per_file = keys.groupBy("tenant_id", "source_path").agg(F.count(F.lit(1)).alias("keys"))
    file_sets = (
        keys.groupBy("tenant_id", "mrn", "admit_datetime")
        .agg(F.array_sort(F.collect_set("source_path")).alias("files"))
        .where(F.size("files") > 1)
        .groupBy("tenant_id", "files")
        .agg(F.count(F.lit(1)).alias("n_keys"))
    )
    files = F.col("files")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(files) - 1),
            lambda i: F.transform(
                F.slice(files, i + 1, F.size(files)),
                lambda b: F.struct(F.element_at(files, i).alias("file_a"), b.alias("file_b")),
            ),
        )
    )
    shared = (
        file_sets.select("tenant_id", "n_keys", F.explode(pairs).alias("_p"))
        .groupBy("tenant_id", F.col("_p.file_a").alias("file_a"), F.col("_p.file_b").alias("file_b"))
        .agg(F.sum("n_keys").cast("bigint").alias("shared_keys"))
    )
    ka = per_file.select(
        "tenant_id", F.col("source_path").alias("file_a"), F.col("keys").alias("keys_a")
    )
    kb = per_file.select(
        "tenant_id", F.col("source_path").alias("file_b"), F.col("keys").alias("keys_b")
    )
    return (
        shared.join(ka, ["tenant_id", "file_a"])
        .join(kb, ["tenant_id", "file_b"])
        .select("tenant_id", "file_a", "file_b", "shared_keys", "keys_a", "keys_b")
    )


def late_files(cleansed_with_landing: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Files that landed at least ``late_after_days`` whole days after their latest admit."""
    per_file = cleansed_with_landing.groupBy("tenant_id", "source_path", "landed_at").agg(
        F.max(
            F.when(F.col("admit_datetime") <= F.col("landed_at"), F.col("admit_datetime"))
        ).alias("max_admit")
    )
    lag = whole_days_between(F.col("max_admit"), F.col("landed_at"))
    return (
        per_file.where(F.col("max_admit").isNotNull())
        .select(
            "tenant_id",
            "source_path",
            "landed_at",
            "max_admit",
            lag.alias("lag_days"),
        )
        .where(F.col("lag_days") >= F.lit(late_after_days))
    )


def quarantine_by_file(validated: DataFrame) -> DataFrame:
    return validated.groupBy("tenant_id", "source_path").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.count_if(F.col("validation_status") == "INVALID").alias("invalid_rows"),
    ).select(
        "tenant_id",
        "source_path",
        "kept_rows",
        "invalid_rows",
        (F.col("invalid_rows") / F.col("kept_rows")).cast("double").alias("invalid_share"),
    )


def stay_consistency(valid: DataFrame) -> DataFrame:
    """Valid stays that disagree with their admit and discharge dates by more than a day."""
    computed = F.datediff(F.to_date("discharge_datetime"), F.to_date("admit_datetime"))
    stay = F.col("length_of_stay_days")
    return (
        valid.where(F.col("discharge_datetime").isNotNull())
        .select(
            "tenant_id",
            "mrn",
            "admit_datetime",
            "discharge_datetime",
            "length_of_stay_days",
            computed.cast("int").alias("computed_days"),
        )
        .where(
            stay.isNull() | (stay < 0) | (F.abs(stay - F.col("computed_days")) > 1)
        )
    )
