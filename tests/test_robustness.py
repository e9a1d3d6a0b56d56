"""Odd lines, repeated feeds, masks and model choices, checked against hand-written results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.operators import governance
from wardline.schema import GOLD_COLUMNS
from wardline.sources import landing, records


def test_very_long_quoted_fields_are_counted(spark):
    lines = ['"' + "x" * 100_000, 'a,"' + 'b""c,' * 30_000 + '",d', 'a,"b,c",d', '"a,b']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    found = df.select("i", records.field_count(F.col("line")).alias("n")).orderBy("i").collect()
    assert [r.n for r in found] == [1, 3, 3, 1]


def test_a_repeated_feed_row_counts_files_once(spark):
    feeds = spark.createDataFrame(
        [("a", "A", "in/a/"), ("a", "A ", "in/a"), ("b", "B", "in/a")], "tenant_id string, display_name string, source_path string"
    )
    assert sorted(r.tenant_id for r in landing.once_per_folder(feeds).collect()) == ["a", "b"]


def test_only_a_masked_view_exists_and_unknown_masks_stop(spark):
    gold = spark.createDataFrame([tuple("clear" for _ in GOLD_COLUMNS)], ", ".join(f"{c} string" for c in GOLD_COLUMNS))
    members = spark.createDataFrame([("ann", "phi_authorized_users")], "user_name string, group_name string")
    columns = "table_schema string, table_name string, column_name string, mask_name string"
    policies = spark.createDataFrame([("gold", "csv_admissions", "mrn", "mask_string")], columns)
    before = {t.name for t in spark.catalog.listTables()}
    assert governance.masked_admissions(gold, members, policies, reader="bob").first()["mrn"] == "REDACTED"
    assert {t.name for t in spark.catalog.listTables()} - before <= {"masked_admissions"}
    assert spark.table("masked_admissions").first()["mrn"] == "REDACTED"
    assert governance.masked_admissions(gold, members, policies, reader="ann").first()["mrn"] == "clear"
    unknown = spark.createDataFrame([("gold", "csv_admissions", "mrn", "mask_hash")], columns)
    with pytest.raises(ValueError, match="mask_hash"):
        governance.masked_admissions(gold, members, unknown, reader="bob")
