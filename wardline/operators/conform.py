"""Silver conformance: typing and trimming bronze rows, and the schema contract.

Cleansing is one projection of built-in expressions: trim spaces (U+0020 only; tabs stay),
upper-case gender, parse dates and times from their accepted formats, and cast the stay to an
integer.  A stay that is not an integer stops the job rather than turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.datetimes import read_date, read_time
from wardline.schema import CLEANSED_COLUMNS, SILVER_CONTRACT

TRIMMED_COLUMNS = [
    "tenant_id",
    "tenant_name",
    "source_file_tenant_id",
    "mrn",
    "patient_first_name",
    "patient_last_name",
    "admit_type",
    "department",
    "attending_provider_id",
    "admit_diagnosis_code",
    "discharge_diagnosis_code",
    "discharge_disposition",
]

# An integer, optionally signed and surrounded by whitespace.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def stay_days(text) -> F.Column:
    """The integer a stay text denotes; NULL stays NULL; any other text fails the query."""
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when(text.rlike(_INTEGER_TEXT), text.cast("int"))
        .otherwise(
            F.raise_error(F.concat(F.lit("length_of_stay_days is not an integer: "), text)).cast(
                "int"
            )
        )
    )


def cleanse(bronze: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed, trimmed rows: the 20 cleansed columns in contract order, then ``extra``."""
    c = F.col
    columns = {name: F.trim(c(name)) for name in TRIMMED_COLUMNS}
    columns.update(
        {
            "date_of_birth": read_date(c("date_of_birth")),
            "date_of_birth_raw": F.trim(c("date_of_birth")),
            "gender": F.upper(F.trim(c("gender"))),
            "admit_datetime": read_time(c("admit_datetime")),
            "discharge_datetime": read_time(c("discharge_datetime")),
            "length_of_stay_days": stay_days(c("length_of_stay_days")),
            "source_path": c("source_path"),
            "ingest_ts": c("ingest_ts"),
        }
    )
    return bronze.select(*[columns[name].alias(name) for name in CLEANSED_COLUMNS], *extra)


def schema_drift(schema: T.StructType, contract: T.StructType = SILVER_CONTRACT) -> list[tuple]:
    """Contract columns that are missing or typed differently: (name, expected, actual).

    Nullability, column order and extra columns are ignored.
    """
    actual = {field.name: field.dataType for field in schema.fields}
    drift = []
    for field in contract.fields:
        found = actual.get(field.name)
        if found is None or found != field.dataType:
            drift.append(
                (field.name, field.dataType.simpleString(), found.simpleString() if found else None)
            )
    return drift


class SchemaDriftError(RuntimeError):
    """Raised when cleansed rows do not carry the silver contract."""


def enforce_contract(df: DataFrame, contract: T.StructType = SILVER_CONTRACT) -> DataFrame:
    drift = schema_drift(df.schema, contract)
    if drift:
        raise SchemaDriftError(f"silver contract violated: {drift}")
    return df
