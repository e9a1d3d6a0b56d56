"""Column layouts of the admission feed and of every stored layer.

The layouts are part of the data contract with downstream readers: names, order and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 positional fields of a headerless admission record, in file order.
RAW_FIELDS = [
    "source_file_tenant_id",
    "mrn",
    "patient_first_name",
    "patient_last_name",
    "date_of_birth",
    "gender",
    "admit_datetime",
    "discharge_datetime",
    "admit_type",
    "department",
    "attending_provider_id",
    "admit_diagnosis_code",
    "discharge_diagnosis_code",
    "discharge_disposition",
    "length_of_stay_days",
]

RECORD_DDL = ", ".join(f"{name} STRING" for name in RAW_FIELDS)

# Landed feed lines: one row per physical line of an uploaded file.
LANDED_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

BRONZE_COLUMNS = ["tenant_id", "tenant_name", *RAW_FIELDS, "source_path", "ingest_ts"]

BRONZE = T.StructType(
    [T.StructField(c, T.StringType()) for c in BRONZE_COLUMNS[:-1]]
    + [T.StructField("ingest_ts", T.TimestampType())]
)

# Silver contract: names and types of the valid table, in stored order.
SILVER_CONTRACT = T.StructType(
    [
        T.StructField("tenant_id", T.StringType()),
        T.StructField("tenant_name", T.StringType()),
        T.StructField("source_file_tenant_id", T.StringType()),
        T.StructField("mrn", T.StringType()),
        T.StructField("patient_first_name", T.StringType()),
        T.StructField("patient_last_name", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("admit_datetime", T.TimestampType()),
        T.StructField("discharge_datetime", T.TimestampType()),
        T.StructField("admit_type", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("attending_provider_id", T.StringType()),
        T.StructField("admit_diagnosis_code", T.StringType()),
        T.StructField("discharge_diagnosis_code", T.StringType()),
        T.StructField("discharge_disposition", T.StringType()),
        T.StructField("length_of_stay_days", T.IntegerType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

SILVER_COLUMNS = SILVER_CONTRACT.names

# Cleansed rows keep the trimmed raw birth date right after the parsed one.
CLEANSED_COLUMNS = (
    SILVER_COLUMNS[: SILVER_COLUMNS.index("date_of_birth") + 1]
    + ["date_of_birth_raw"]
    + SILVER_COLUMNS[SILVER_COLUMNS.index("date_of_birth") + 1 :]
)

VALIDATION_COLUMNS = ["validation_status", "validation_error"]
QUARANTINE_COLUMNS = CLEANSED_COLUMNS + VALIDATION_COLUMNS

# An admission is one row per tenant, medical record number and admit time.
ADMISSION_KEY = ["tenant_id", "mrn", "admit_datetime"]

# Business columns published in gold, after the surrogate key.
GOLD_COLUMNS = [
    "admission_id",
    "tenant_id",
    "tenant_name",
    "mrn",
    "patient_first_name",
    "patient_last_name",
    "date_of_birth",
    "gender",
    "admit_datetime",
    "discharge_datetime",
    "admit_type",
    "department",
    "attending_provider_id",
    "admit_diagnosis_code",
    "discharge_diagnosis_code",
    "discharge_disposition",
    "length_of_stay_days",
]

METRIC_COLUMNS = [
    "metric_type",
    "tenant_id",
    "tenant_name",
    "dimension",
    "admission_count",
    "avg_length_of_stay_days",
    "min_length_of_stay_days",
    "max_length_of_stay_days",
]

# Stored tables by (layer, table name), as mask policies and audits refer to them.
TABLE_NAMES = {
    "bronze": ("bronze", "csv_admission_raw"),
    "silver_valid": ("silver", "csv_admission_valid"),
    "silver_quarantine": ("silver", "csv_admission_quarantine"),
    "gold_admissions": ("gold", "csv_admissions"),
    "gold_metrics": ("gold", "csv_admission_metrics"),
}
