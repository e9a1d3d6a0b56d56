"""Person linkage: admissions grouped into persons across tenants.

Two admissions belong to one person when they share (tenant, MRN), or when both carry the
same first name, last name (compared lower-cased) and birth date.  Persons are the connected
components of these links, labelled by their smallest admission id.

Admissions of one patient are collapsed first, so the graph has one node per patient, named by
its smallest admission id.  Patients who share an identity key are linked to the smallest of them,
never to each other, and the components of these stars are the persons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.components import connected_components

PATIENT = ["tenant_id", "mrn"]
IDENTITY = ["_first", "_last", "_dob"]


def identity_columns(gold: DataFrame, *extra: str) -> DataFrame:
    """The columns by which persons are told apart, and those named in ``extra``."""
    return gold.select("admission_id", *PATIENT, "patient_first_name", "patient_last_name", "date_of_birth", *extra)


def identity_keys(gold: DataFrame) -> DataFrame:
    """Admissions with their patient and (when complete) their identity key."""
    return gold.select(
        "admission_id",
        *PATIENT,
        F.lower(F.col("patient_first_name")).alias("_first"),
        F.lower(F.col("patient_last_name")).alias("_last"),
        F.col("date_of_birth").alias("_dob"),
    )


def person_ids(gold: DataFrame) -> DataFrame:
    """One row per admission: ``admission_id`` and ``person_id`` (smallest id of its person)."""
    admissions = identity_keys(gold)
    patients = admissions.groupBy(*PATIENT).agg(F.min("admission_id").alias("patient"))
    named = F.col("_first").isNotNull() & F.col("_last").isNotNull() & F.col("_dob").isNotNull()
    keys = admissions.where(named).select(*PATIENT, *IDENTITY).distinct().join(patients, PATIENT)
    centres = keys.groupBy(*IDENTITY).agg(F.min("patient").alias("centre"))
    persons = connected_components(keys.join(centres, IDENTITY), "patient", "centre")
    labels = patients.join(persons, F.col("patient") == F.col("node"), "left").select(
        *PATIENT, F.coalesce("component", "patient").alias("person_id")
    )
    return admissions.join(labels, PATIENT).select("admission_id", "person_id")
