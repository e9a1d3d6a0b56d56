"""Column masking of patient-identifying values, by reader.

Two SQL functions define the masks: ``mask_string`` shows a text value to members of the
authorized group and ``REDACTED`` to anyone else (even where the value is NULL), and
``mask_date`` shows a date to members and NULL to anyone else.  Mask policies bind a mask to
a column of a stored table; the masked view wraps each bound column of gold admissions in its
mask, with membership decided once per query by a scalar subquery on the members table.

Open-source Spark has no table-bound masks: the view protects readers who can only reach the
view.  Anyone who can read the stored gold files sees clear values, and bronze, silver and the
quarantine keep identifying values unmasked.  Masked output is not de-identified.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.analytics import age_band
from wardline.schema import GOLD_COLUMNS
from wardline.sources.small import broadcast_if_small

AUTHORIZED_GROUP = "phi_authorized_users"
MASKED_TEXT = "REDACTED"

# The mask functions, defined once per session.
MASK_FUNCTIONS_SQL = [
    """CREATE OR REPLACE TEMPORARY FUNCTION mask_string(col_value STRING, visible BOOLEAN)
       RETURNS STRING
       RETURN CASE WHEN visible THEN col_value ELSE 'REDACTED' END""",
    """CREATE OR REPLACE TEMPORARY FUNCTION mask_date(col_value DATE, visible BOOLEAN)
       RETURNS DATE
       RETURN CASE WHEN visible THEN col_value ELSE CAST(NULL AS DATE) END""",
]

# Identifying columns of each stored table, by (layer, table name).
PHI_COLUMNS = {
    ("bronze", "csv_admission_raw"): ["mrn", "patient_first_name", "patient_last_name", "date_of_birth"],
    ("silver", "csv_admission_valid"): ["mrn", "patient_first_name", "patient_last_name", "date_of_birth"],
    ("silver", "csv_admission_quarantine"): [
        "mrn",
        "patient_first_name",
        "patient_last_name",
        "date_of_birth",
        "date_of_birth_raw",
    ],
    ("gold", "csv_admissions"): ["mrn", "patient_first_name", "patient_last_name", "date_of_birth"],
}


def define_mask_functions(spark: SparkSession) -> None:
    for statement in MASK_FUNCTIONS_SQL:
        spark.sql(statement)


def authorized_readers(members: DataFrame, group: str = AUTHORIZED_GROUP) -> DataFrame:
    """Distinct user names with a membership row in exactly ``group``."""
    return members.where(F.col("group_name") == F.lit(group)).select("user_name").distinct()


def mask_inventory(policies: DataFrame, table_schema: str = "gold", table_name: str = "csv_admissions") -> DataFrame:
    """Masked columns of one stored table and the mask bound to each."""
    return policies.where(
        (F.col("table_schema") == F.lit(table_schema)) & (F.col("table_name") == F.lit(table_name))
    ).select("column_name", "mask_name")


def unmasked_phi_columns(policies: DataFrame) -> DataFrame:
    """Identifying columns of stored tables that no mask policy covers."""
    spark = policies.sparkSession
    expected = spark.createDataFrame(
        [(layer, table, column) for (layer, table), columns in PHI_COLUMNS.items() for column in columns],
        "table_schema string, table_name string, column_name string",
    )
    bound = policies.where(F.col("mask_name").isNotNull()).select(
        "table_schema", "table_name", "column_name"
    )
    return expected.join(bound, ["table_schema", "table_name", "column_name"], "left_anti")


def bound_masks(policies: DataFrame, table_schema: str = "gold", table_name: str = "csv_admissions") -> dict[str, str]:
    """Column-to-mask bindings of one table (policy tables are small metadata)."""
    rows = mask_inventory(policies, table_schema, table_name).distinct().collect()
    return {row["column_name"]: row["mask_name"] for row in rows}


def masked_admissions(
    gold: DataFrame,
    members: DataFrame,
    policies: DataFrame,
    reader: str | None = None,
    group: str = AUTHORIZED_GROUP,
    view: str = "masked_admissions",
) -> DataFrame:
    """Gold admissions as ``reader`` may see them (``None``: the session's current user).

    Creates the session view ``view`` over the masked rows and returns it; filters see masked
    values, and no view of the clear rows stays behind.  A policy that names an unknown mask
    stops the call, so that no column is shown in clear by mistake.
    """
    spark = gold.sparkSession
    define_mask_functions(spark)
    masks = bound_masks(policies)
    unknown = sorted(str(m) for m in masks.values() if m not in ("mask_string", "mask_date"))
    if unknown:
        raise ValueError(f"mask policies name unknown masks: {', '.join(unknown)}")
    visible = (
        "(SELECT count(1) > 0 FROM {members} "
        "WHERE user_name = coalesce(:reader, current_user()) AND group_name = :grp)"
    )
    select_list = []
    for column in GOLD_COLUMNS:
        mask = masks.get(column)
        if mask:
            select_list.append(f"{mask}({column}, {visible}) AS {column}")
        else:
            select_list.append(column)
    masked = spark.sql(
        f"SELECT {', '.join(select_list)} FROM {{gold}}",
        args={"reader": reader, "grp": group},
        gold=gold,
        members=members,
    )
    masked.createOrReplaceTempView(view)
    return spark.table(view)


def research_extract(valid: DataFrame, k: int = 11) -> DataFrame:
    """Admissions without identifying values, for classes of at least ``k`` distinct patients.

    A class is the admit year, age band and gender over all tenants.  Admissions of smaller
    classes are withheld, so nobody stands out by these three values.
    """
    classes = ["admit_year", "age_band", "gender"]
    band = age_band(F.col("date_of_birth"), F.to_date("admit_datetime"))
    rows = valid.withColumn("admit_year", F.year("admit_datetime")).withColumn("age_band", band)
    large = (
        rows.groupBy(*classes)
        .agg(F.count_distinct("tenant_id", "mrn").alias("patients"))
        .where(F.col("patients") >= k)
        .select(*[F.col(c).alias(f"_{c}") for c in classes])
    )
    same_class = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in classes]
    return rows.join(broadcast_if_small(large), same_class, "left_semi").select(
        *classes,
        "admit_type",
        "department",
        "admit_diagnosis_code",
        "discharge_disposition",
        "length_of_stay_days",
    )
