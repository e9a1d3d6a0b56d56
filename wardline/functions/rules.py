"""The ten admission rules, as Spark column expressions.

Each rule yields its fixed message when a row fails it and NULL when it passes; a test on a
NULL value passes.  Messages are stored data, so their spelling and numbering are part of the
quarantine contract.  All rules are plain built-in expressions, so validation stays inside
whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICD-10 code shape: letter, digit, digit or letter, then an optional dot and 1-4 characters.
ICD10_PATTERN = r"^[A-Z][0-9][0-9A-Z](\.[0-9A-Z]{1,4})?\z"

# Gender codes the feed allows after trimming and upper-casing.
GENDER_CODES = ["M", "F", "O", "U"]


@dataclass(frozen=True)
class Rule:
    number: int
    message: str
    fails: Callable[[Column], Column]

    def check(self, as_of: Column) -> Column:
        """The rule's message when the row fails, else NULL."""
        return F.when(self.fails(as_of), F.lit(self.message))


def _c(name: str) -> Column:
    return F.col(name)


def is_malformed_code(code: Column) -> Column:
    """A code that is present but has no ICD-10 shape."""
    return (code != F.lit("")) & ~code.rlike(ICD10_PATTERN)


def _code_fails(name: str) -> Callable[[Column], Column]:
    return lambda as_of: is_malformed_code(_c(name))


# The rules in the order their messages are reported.
RULES = [
    Rule(1, "Missing or blank MRN", lambda as_of: _c("mrn").isNull() | (_c("mrn") == F.lit(""))),
    Rule(
        2,
        "Invalid gender value",
        lambda as_of: _c("gender").isNotNull() & ~_c("gender").isin(*GENDER_CODES),
    ),
    Rule(3, "Unparseable or missing admit_datetime", lambda as_of: _c("admit_datetime").isNull()),
    Rule(
        4,
        "Unparseable date_of_birth",
        lambda as_of: _c("date_of_birth_raw").isNotNull()
        & (_c("date_of_birth_raw") != F.lit(""))
        & _c("date_of_birth").isNull(),
    ),
    Rule(5, "Future admit_datetime", lambda as_of: _c("admit_datetime") > as_of),
    Rule(6, "Future date_of_birth", lambda as_of: _c("date_of_birth") > F.to_date(as_of)),
    Rule(
        7,
        "date_of_birth is after admit_datetime",
        lambda as_of: _c("date_of_birth") > F.to_date(_c("admit_datetime")),
    ),
    Rule(
        8,
        "discharge_datetime is prior to admit_datetime",
        lambda as_of: _c("discharge_datetime") < _c("admit_datetime"),
    ),
    Rule(9, "Invalid admit_diagnosis_code format (ICD-10)", _code_fails("admit_diagnosis_code")),
    Rule(
        10,
        "Invalid discharge_diagnosis_code format (ICD-10)",
        _code_fails("discharge_diagnosis_code"),
    ),
]


def rule_checks(as_of: Column) -> list[Column]:
    """Every rule's message-or-NULL column, in rule order."""
    return [rule.check(as_of) for rule in RULES]


def validation_error(as_of: Column) -> Column:
    """Messages of the failed rules joined by '; ' ('' when every rule passes)."""
    return F.concat_ws("; ", *rule_checks(as_of))


def validation_status(error: Column) -> Column:
    return F.when(error == F.lit(""), F.lit("VALID")).otherwise(F.lit("INVALID"))
