"""Dropped rows are compared with their winner by a digest of their values, not by the values themselves."""

from __future__ import annotations

from datetime import datetime, timezone

from wardline.operators import dedup
from wardline.schema import ADMISSION_KEY

COLUMNS = "tenant_id string, mrn string, admit_datetime timestamp, ingest_ts timestamp, source_path string, a string, b string, c string"


def _joined_widths(plan) -> list[int]:
    """Columns that each side brings to the joins of a plan."""
    children = [plan.children().apply(n) for n in range(plan.children().size())]
    own = [child.output().size() for child in children] if plan.nodeName() == "Join" else []
    return own + [width for child in children for width in _joined_widths(child)]


def test_only_key_file_and_digest_are_joined(spark):
    at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    # Made-up values; they differ only in which of them is missing, or in where they are cut.
    values = [("x", "y", None), ("x", None, "y"), (None, "x", "y"), ("xy", None, None), ("x", "y", None), ("x", "y", "")]
    rows = spark.createDataFrame([("t1", None, at, at, "f.txt", *v) for v in values], COLUMNS)
    losers = dedup.dedup_losers(rows, dedup.dedup_latest(rows))
    # The winner is (x, y, ''): texts come before NULL.
    assert [r.same_values for r in losers.collect()] == [False] * 5
    widths = _joined_widths(losers._jdf.queryExecution().optimizedPlan())
    assert widths and max(widths) <= len(ADMISSION_KEY) + 2


def test_summary_from_stored_duplicates_is_that_of_the_rows(spark):
    at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    keys = [("t1", "m", at)] * 3 + [("t1", None, None)] * 2 + [("t1", "n", at), ("t2", "m", at)]
    rows = spark.createDataFrame(keys, "tenant_id string, mrn string, admit_datetime timestamp")
    for some in (rows, rows.dropDuplicates(), rows.limit(0)):
        found = dedup.summary_from_duplicates(some, dedup.typed_duplicates(some))
        assert found.schema.names == dedup.dedup_summary(some).schema.names
        assert found.collect() == dedup.dedup_summary(some).collect()
