"""Admissions for an outside partner, who can follow a patient but neither name nor re-find one.

Keys are keyed hashes (HMAC) under the secret of one release.  The secret goes to the tasks inside a
function: as part of a SQL expression it would be readable in query plans and event logs.
"""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.keys import KEY_SEPARATOR
from wardline.operators.analytics import age_band

RELEASED = [
    "gender",
    "admit_type",
    "department",
    "admit_diagnosis_code",
    "discharge_diagnosis_code",
    "discharge_disposition",
    "length_of_stay_days",
]


def keyed_hash(text: Column, secret: str) -> Column:
    """Lower-case hexadecimal HMAC-SHA-256 of a text under a secret; NULL stays NULL."""

    @F.arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        found = [None if t is None else hmac.digest(secret.encode(), t.encode(), "sha256").hex() for t in texts.to_pylist()]
        return pa.array(found, pa.string())

    return digests(text)


def pseudonymous(gold: DataFrame, secret: str) -> DataFrame:
    """One row per admission with keys of this release, the day since the patient's first, and the age band.

    Releases under different secrets have no key in common.  Rows are dealt and sorted by key, so
    their places do not tell which hospital they came from.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    patient = ["tenant_id", "mrn"]
    day = F.to_date("admit_datetime")
    first = gold.groupBy(*patient).agg(F.min(day).alias("first_day"))
    rows = gold.join(first, patient).select(
        keyed_hash(F.col("admission_id"), secret).alias("admission_key"),
        keyed_hash(F.concat_ws(KEY_SEPARATOR, *patient), secret).alias("patient_key"),
        F.date_diff(day, "first_day").alias("day"),
        age_band(F.col("date_of_birth"), day).alias("age_band"),
        *RELEASED,
    )
    return rows.repartition("admission_key").sortWithinPartitions("admission_key")
