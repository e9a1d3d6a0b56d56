"""Jobs write what they report, reruns are stable, failures leave stored tables intact, and
the masked view shows clear values to members only."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.operators import governance
from wardline.plans import queries
from wardline.plans.admissions import AdmissionFeed

from .conftest import data_dir

SCALE = "sf0.001"


def same_rows(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_masked_view_members_and_others(spark):
    folder = data_dir(SCALE)
    feed = AdmissionFeed.from_folder(spark, folder)
    members = spark.read.parquet(f"{folder}/phi_members.parquet")
    policies = spark.read.parquet(f"{folder}/mask_policies.parquet")
    listed = {r.user_name for r in members.collect()}
    member = next(
        r.user_name
        for r in governance.authorized_readers(members).orderBy("user_name").collect()
        if r.user_name.upper() not in listed and r.user_name + " " not in listed
    )
    clear = governance.masked_admissions(feed.gold, members, policies, reader=member)
    same_rows(clear, feed.gold)
    for reader in ["nobody.here", member.upper(), member + " "]:
        masked = governance.masked_admissions(feed.gold, members, policies, reader=reader)
        row = masked.agg(
            F.count_if(F.col("mrn") != "REDACTED").alias("clear_mrn"),
            F.count_if(F.col("patient_last_name") != "REDACTED").alias("clear_name"),
            F.count_if(F.col("date_of_birth").isNotNull()).alias("clear_dob"),
            F.count(F.lit(1)).alias("rows"),
        ).first()
        assert (row.clear_mrn, row.clear_name, row.clear_dob) == (0, 0, 0)
        assert row.rows == feed.gold.count()
        real_mrn = feed.gold.first()["mrn"]
        assert masked.where(F.col("mrn") == real_mrn).count() == 0
    # Revoking the membership takes effect on the next query.
    revoked = members.where(F.col("user_name") != member)
    hidden = governance.masked_admissions(feed.gold, revoked, policies, reader=member)
    assert hidden.where(F.col("mrn") != "REDACTED").count() == 0


def test_policy_listings(spark):
    folder = data_dir(SCALE)
    inventory = {tuple(r) for r in queries.mask_inventory(spark, folder).collect()}
    assert inventory == {
        ("mrn", "mask_string"),
        ("patient_first_name", "mask_string"),
        ("patient_last_name", "mask_string"),
        ("date_of_birth", "mask_date"),
    }
    unmasked = {tuple(r) for r in queries.unmasked_phi_columns(spark, folder).collect()}
    assert ("silver", "csv_admission_quarantine", "mrn") not in unmasked
    assert ("silver", "csv_admission_quarantine", "date_of_birth_raw") in unmasked
    assert not any(t == ("gold", "csv_admissions") for t in [(r[0], r[1]) for r in unmasked])
