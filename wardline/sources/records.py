"""Parsing landed lines into positional admission records.

A line is one headerless comma-separated record.  Parsing uses Spark's own CSV parser
(``from_csv``) so that quoting behaves exactly as a CSV scan of the files would: a field
wrapped in double quotes may hold commas and loses its quotes, an empty field (quoted or not)
is NULL, spaces are kept, missing trailing fields are NULL and fields past the 15th are
dropped.  The field count of a record, which the parser hides, is derived from the commas
outside quoted fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.schema import RAW_FIELDS, RECORD_DDL

EXPECTED_FIELDS = len(RAW_FIELDS)

# A quoted field: an opening quote at the start of a field, then anything up to the closing
# quote (doubled quotes stay inside) or to the end of an unterminated line.
# Possessive loops keep the matcher from recursing on very long fields.
_QUOTED_FIELD = r'(?<=^|,)"[^"]*+(?:""[^"]*+)*+(?:"|$)'


def is_blank(line: Column) -> Column:
    """A blank line (empty or whitespace only) holds no record."""
    return line.rlike(r"^\s*$")


def field_count(line: Column) -> Column:
    """Number of fields of a record: commas outside quoted fields, plus one."""
    comma, quote, nothing = F.lit(","), F.lit('"'), F.lit("")
    # The search for quoted fields is slow, and few lines have any.
    unquoted = F.when(F.contains(line, quote), F.regexp_replace(line, _QUOTED_FIELD, "")).otherwise(line)
    return (F.length(unquoted) - F.length(F.replace(unquoted, comma, nothing)) + 1).cast("int")


def record_fields(line: Column) -> Column:
    """The 15 positional fields of a record as a struct of strings."""
    return F.from_csv(line, RECORD_DDL, {"mode": "PERMISSIVE"})


def parse_records(lines: DataFrame, keep: list[str], with_field_count: bool = False) -> DataFrame:
    """One row per non-blank line: ``keep`` columns, then the 15 raw fields."""
    records = lines.where(~is_blank(F.col("line")))
    extra = [field_count(F.col("line")).alias("field_count")] if with_field_count else []
    parsed = records.select(*keep, record_fields(F.col("line")).alias("_record"), *extra)
    return parsed.select(
        *keep,
        *[F.col(f"_record.{name}").alias(name) for name in RAW_FIELDS],
        *(["field_count"] if with_field_count else []),
    )
