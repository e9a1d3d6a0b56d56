"""Validation rules kept as a table, so that they change without a change of code.

A rule has a number, a message, a condition that is true where a row fails, and the period of
admissions that it judges.  Conditions are SQL over the cleansed columns and ``as_of``; they run with
the rights of the job, so only those who may change jobs may change the table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.rules import GENDER_CODES, ICD10_PATTERN, RULES

RULE_TABLE = "rule_no int, message string, condition string, valid_from timestamp, valid_to timestamp"


def _malformed(code: str) -> str:
    return f"{code} <> '' AND NOT {code} RLIKE r'{ICD10_PATTERN}'"


# Conditions of the ten rules, by number.
CONDITIONS = {
    1: "mrn IS NULL OR mrn = ''",
    2: f"gender NOT IN ({', '.join(map(repr, GENDER_CODES))})",
    3: "admit_datetime IS NULL",
    4: "date_of_birth_raw <> '' AND date_of_birth IS NULL",
    5: "admit_datetime > as_of",
    6: "date_of_birth > CAST(as_of AS DATE)",
    7: "date_of_birth > CAST(admit_datetime AS DATE)",
    8: "discharge_datetime < admit_datetime",
    9: _malformed("admit_diagnosis_code"),
    10: _malformed("discharge_diagnosis_code"),
}

CURRENT_RULES = [(rule.number, rule.message, CONDITIONS[rule.number], None, None) for rule in RULES]


def stricter_codes() -> list[tuple]:
    """The current rules, with codes judged from 2024 on and required from 2025 on."""
    since = {9: 2024, 10: 2024}
    changed = [
        (number, message, condition, datetime(since[number], 1, 1, tzinfo=timezone.utc) if number in since else start, end)
        for number, message, condition, start, end in CURRENT_RULES
    ]
    missing = "admit_diagnosis_code IS NULL OR admit_diagnosis_code = ''"
    return [*changed, (11, "Missing admit_diagnosis_code", missing, datetime(2025, 1, 1, tzinfo=timezone.utc), None)]


def error_by_rules(rules: DataFrame) -> Column:
    """Messages of the rules of a table that a row fails, in the order of their numbers, joined by '; '.

    A rule judges rows without an admit time, and those admitted from ``valid_from`` until before
    ``valid_to``; a NULL limit is open.  A condition that is NULL passes.  The rows need a column ``as_of``.
    """
    admitted = F.col("admit_datetime")
    checks = []
    for rule in rules.orderBy("rule_no", "message").collect():
        judged = F.lit(True)
        if rule.valid_from is not None:
            judged = judged & (admitted.isNull() | (admitted >= F.lit(rule.valid_from)))
        if rule.valid_to is not None:
            judged = judged & (admitted.isNull() | (admitted < F.lit(rule.valid_to)))
        checks.append(F.when(judged & F.expr(rule.condition), F.lit(rule.message)))
    return F.concat_ws("; ", *checks)


def changed_errors(rows: DataFrame, current: DataFrame, proposed: DataFrame, as_of) -> DataFrame:
    """Rows whose errors differ between two rule tables, with both."""
    judged = rows.withColumn("as_of", F.lit(as_of).cast("timestamp")).select(
        "tenant_id",
        "mrn",
        "admit_datetime",
        error_by_rules(current).alias("current_error"),
        error_by_rules(proposed).alias("proposed_error"),
    )
    return judged.where("current_error <> proposed_error")
