"""Validation: the ten rules, routing to valid and quarantine, and failure audits."""

from __future__ import annotations

from datetime import datetime, timezone
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.datetimes import read_date
from wardline.functions.rules import (
    RULES,
    is_malformed_code,
    rule_checks,
    validation_error,
    validation_status,
)
from wardline.schema import ADMISSION_KEY, CLEANSED_COLUMNS, QUARANTINE_COLUMNS, SILVER_COLUMNS

DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def as_of_literal(as_of) -> F.Column:
    return F.lit(as_of).cast("timestamp")


def validate(deduped: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every row with ``validation_status`` and ``validation_error`` appended."""
    error = validation_error(as_of_literal(as_of))
    with_error = deduped.select(*CLEANSED_COLUMNS, error.alias("validation_error"))
    return with_error.select(
        *CLEANSED_COLUMNS,
        validation_status(F.col("validation_error")).alias("validation_status"),
        "validation_error",
    )


def valid_rows(validated: DataFrame) -> DataFrame:
    """Rows passing every rule, with the 19 contract columns."""
    return validated.where(F.col("validation_status") == "VALID").select(*SILVER_COLUMNS)


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Rows failing at least one rule, with the raw birth date and every reason."""
    return validated.where(F.col("validation_status") == "INVALID").select(*QUARANTINE_COLUMNS)


def _respelt_code(name: str) -> F.Column:
    """A malformed code in capitals and with its dot, if that gives it the right shape."""
    stored = F.col(name)
    capitals = F.translate(stored, ascii_lowercase, ascii_uppercase)
    dotted = F.when(
        ~F.contains(capitals, F.lit(".")) & (F.length(capitals) > 3),
        F.concat(F.substring(capitals, 1, 3), F.lit("."), F.substring(capitals, 4, 2**31 - 1)),
    ).otherwise(capitals)
    return F.when(is_malformed_code(stored) & ~is_malformed_code(dotted), dotted).otherwise(stored)


def repair(quarantine: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quarantined rows with misspelt birth dates and diagnosis codes mended, judged anew.

    Padding around a birth date, small letters and a missing dot in a code are mended; nothing
    else changes.  The columns are those of the quarantine; VALID rows can be released.
    """
    birth = F.coalesce("date_of_birth", read_date(F.trim("date_of_birth_raw")))
    mended = quarantine.withColumns(
        {
            "date_of_birth": birth,
            "admit_diagnosis_code": _respelt_code("admit_diagnosis_code"),
            "discharge_diagnosis_code": _respelt_code("discharge_diagnosis_code"),
        }
    )
    return validate(mended, as_of)


def rule_failures(deduped: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per row and failed rule: key, rule number and message."""
    checks = rule_checks(as_of_literal(as_of))
    failures = F.filter(
        F.array(
            *[
                F.struct(F.lit(rule.number).alias("rule_no"), check.alias("message"))
                for rule, check in zip(RULES, checks)
            ]
        ),
        lambda r: r["message"].isNotNull(),
    )
    return (
        deduped.select(*ADMISSION_KEY, F.explode(failures).alias("_failure"))
        .select(*ADMISSION_KEY, "_failure.rule_no", "_failure.message")
    )


def rule_failure_counts(deduped: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per tenant and rule: failing rows, checked rows and the failure rate, zeros included."""
    checks = rule_checks(as_of_literal(as_of))
    per_tenant = deduped.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("checked_rows"),
        *[F.count(check).alias(f"_r{rule.number}") for rule, check in zip(RULES, checks)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(rule.number).alias("rule_no"),
                    F.col(f"_r{rule.number}").alias("failed_rows"),
                )
                for rule in RULES
            ]
        )
    )
    return per_tenant.select("tenant_id", "checked_rows", stacked.alias("_s")).select(
        "tenant_id",
        "_s.rule_no",
        "_s.failed_rows",
        "checked_rows",
        (F.col("_s.failed_rows") / F.col("checked_rows")).cast("double").alias("failure_rate"),
    )


def invalid_codes(deduped: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Failing diagnosis code values per code column, with the rows carrying each."""
    checks = rule_checks(as_of_literal(as_of))
    by_rule = {rule.number: check for rule, check in zip(RULES, checks)}
    stacked = F.explode(
        F.array(
            F.struct(
                F.lit("admit_diagnosis_code").alias("code_column"),
                F.when(by_rule[9].isNotNull(), F.col("admit_diagnosis_code")).alias("code"),
            ),
            F.struct(
                F.lit("discharge_diagnosis_code").alias("code_column"),
                F.when(by_rule[10].isNotNull(), F.col("discharge_diagnosis_code")).alias("code"),
            ),
        )
    )
    return (
        deduped.select(stacked.alias("_c"))
        .select("_c.code_column", "_c.code")
        .where(F.col("code").isNotNull())
        .groupBy("code_column", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def error_frequency(quarantine: DataFrame) -> DataFrame:
    """How many quarantined rows carry each validation message."""
    return (
        quarantine.select(F.explode(F.split(F.col("validation_error"), "; ")).alias("error"))
        .groupBy("error")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def error_ranking(frequency: DataFrame) -> DataFrame:
    """Messages ranked by count, most frequent first; ties ordered by message text.

    There are at most ten messages, so the global ranking window is tiny.
    """
    from pyspark.sql import Window

    window = Window.orderBy(F.col("count").desc(), F.col("error").asc())
    return (
        frequency.select(F.row_number().over(window).alias("rank"), "error", "count")
        .orderBy("rank")
    )
