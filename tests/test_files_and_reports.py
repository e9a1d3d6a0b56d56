"""Uploaded files through all jobs, stored reports, named tables, and patients with many rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardline.operators import analytics, audit
from wardline.plans import jobs
from .test_jobs_and_masking import same_rows

FEED = "tenant_id string, display_name string, source_path string, source_type string, active_flag boolean"


def test_next_admission_of_a_shared_record_number(spark):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("t", "MRN0", start + dt.timedelta(hours=7 * i // 2 * 2), None) for i in range(500)]
    rows += [("t", "A", start, start), ("t", "A", None, start), ("t", None, start, None), ("u", "MRN0", start, None)]
    valid = spark.createDataFrame(
        rows, "tenant_id string, mrn string, admit_datetime timestamp, discharge_datetime timestamp"
    )
    patient = Window.partitionBy("tenant_id", "mrn").orderBy("admit_datetime")
    same_rows(
        analytics.with_next_admit(valid),
        valid.withColumn("next_admit", F.lead("admit_datetime").over(patient)),
    )


def line(path: str, day: int, mrn: str, admit: str, landed: int) -> tuple:
    """A made-up admission record in a landed file."""
    record = f"a,{mrn},Ann,Lee,01-01-1980,F,{admit},,Elective,Cardiology,P1,I10,I10,Home,3"
    return path, day, dt.datetime(2025, 3, landed, tzinfo=dt.timezone.utc), record
