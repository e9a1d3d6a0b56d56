"""Erased patients leave every table and stay out; versions of admissions over arriving files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from wardline.operators import quality
from wardline.plans.admissions import AdmissionFeed
from wardline.plans.versions import AdmissionVersions
from wardline.schema import LANDED_LINES

from .conftest import data_dir
from .test_jobs_and_masking import same_rows

FEED = "tenant_id string, display_name string, source_path string, source_type string, active_flag boolean"


def record(mrn: str, gender: str = "F", department: str = "Cardiology") -> str:
    """A made-up admission record."""
    return f"a,{mrn},Ann,Lee,01-01-1980,{gender},01-02-2025 10:00,,Elective,{department},P1,I10,I10,Home,3"


def landed(spark, *files: tuple[str, int, list[str]]):
    rows = [
        (path, n, dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc), line)
        for path, day, lines in files
        for n, line in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, LANDED_LINES)


def test_versions_of_a_corrected_withdrawn_and_restored_admission(spark, scratch):
    config = spark.createDataFrame([("a", "A", "in/a", "csv_admission", True)], FEED)
    files = [
        ("in/a/f_1.txt", 1, [record("M1"), record("M2")]),
        ("in/a/f_2.txt", 2, [record("M1")]),  # resent with equal values
        ("in/a/f_3.txt", 3, [record("M1", department="Oncology")]),
        ("in/a/f_4.txt", 4, [record("M1", gender="?"), record("M2", gender="?")]),  # withdrawn
        ("in/a/f_5.txt", 5, [record("M1", department="Oncology")]),
    ]
    expected = {
        ("M1", "Cardiology", 1, 3), ("M1", "Oncology", 3, 4), ("M1", "Oncology", 5, None), ("M2", "Cardiology", 1, 4),
    }

    def found(versions):
        day = [F.dayofmonth(c).alias(c) for c in ("valid_from", "valid_to")]
        return sorted(map(tuple, versions.read().select("mrn", "department", *day).collect()), key=str)

    whole = AdmissionVersions(spark, f"{scratch}/whole", config)
    whole.extend(landed(spark, *files))
    assert found(whole) == sorted(expected, key=str)
    steps = AdmissionVersions(spark, f"{scratch}/steps", config)
    for n in range(1, len(files) + 1):
        steps.extend(landed(spark, *files[:n]))  # earlier files are listed again
    assert found(steps) == sorted(expected, key=str)
    steps.extend(landed(spark, *files))
    assert found(steps) == sorted(expected, key=str)


def test_open_versions_are_the_newest_valid_admissions(spark, scratch):
    feed = AdmissionFeed.from_folder(spark, data_dir("sf0.001"))
    half = feed.lines.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    versions = AdmissionVersions(spark, scratch, feed.tenant_config)
    versions.extend(feed.lines.where(F.col("landed_at") <= F.lit(half)))
    versions.extend(feed.lines)
    once = AdmissionVersions(spark, f"{scratch}/once", feed.tenant_config)
    once.extend(feed.lines)
    same_rows(versions.read(), once.read())
    assert versions.read().groupBy("admission_id", "valid_from").count().where("count > 1").isEmpty()
