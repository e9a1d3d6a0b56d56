"""Dates and times of the feeds as Spark column expressions.

Tenants write dates year-first or day-first and times with or without seconds.  A text of one of
those shapes is first brought into the one canonical form, then parsed once.  Every other text
(padding, one-digit parts, a 'T' separator, fractions, zones) and every date that is not in the
calendar is NULL.  The text is not trimmed, so a padded date does not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}-[0-9]{2}-[0-9]{4})"
DAY_FIRST = r"\A([0-9]{2})-([0-9]{2})-([0-9]{4})"


def _year_first(text: Column) -> Column:
    return F.regexp_replace(text, DAY_FIRST, "$3-$2-$1")


def read_date(text: Column) -> Column:
    """The DATE a text spells, or NULL."""
    return F.when(text.rlike(rf"\A{DAY}\z"), F.try_to_date(_year_first(text), "yyyy-MM-dd"))


def read_time(text: Column) -> Column:
    """The TIMESTAMP (session zone, pinned to UTC) a text spells, or NULL."""
    seconds = F.when(F.length(text) == 16, F.lit(":00")).otherwise(F.lit(""))
    full = F.concat(_year_first(text), seconds)
    shape = rf"\A{DAY} [0-9]{{2}}:[0-9]{{2}}(?::[0-9]{{2}})?\z"
    return F.when(text.rlike(shape), F.try_to_timestamp(full, F.lit("yyyy-MM-dd HH:mm:ss")))


def is_unparsed(raw: Column, parsed: Column) -> Column:
    """A non-blank text (after trimming spaces) that spells no date or time."""
    return raw.isNotNull() & (F.trim(raw) != F.lit("")) & parsed.isNull()
