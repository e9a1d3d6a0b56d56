"""Gold: keyed admission rows and the metric breakdowns.

All three metric breakdowns come from one grouping-sets aggregate over one scan of the valid
rows: partial aggregation before a single shuffle, labelled by ``grouping_id()`` (never by a
NULL test, since NULL is a group of its own).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.keys import admission_id
from wardline.functions.stats import avg_stay
from wardline.schema import GOLD_COLUMNS, METRIC_COLUMNS


def with_admission_key(valid: DataFrame) -> DataFrame:
    return valid.withColumn(
        "admission_id", admission_id(F.col("tenant_id"), F.col("mrn"), F.col("admit_datetime"))
    )


def gold_admissions(valid: DataFrame) -> DataFrame:
    """The key and 16 business columns; lineage columns are dropped, values stay unmasked."""
    return with_admission_key(valid).select(*GOLD_COLUMNS)


def admission_keys(valid: DataFrame) -> DataFrame:
    return with_admission_key(valid).select("tenant_id", "mrn", "admit_datetime", "admission_id")


def metrics_by_department(valid: DataFrame) -> DataFrame:
    return valid.groupBy("tenant_id", "tenant_name", "department").agg(
        F.count(F.lit(1)).alias("admission_count"),
        avg_stay().alias("avg_length_of_stay_days"),
        F.min("length_of_stay_days").alias("min_length_of_stay_days"),
        F.max("length_of_stay_days").alias("max_length_of_stay_days"),
    )


def metrics_by_admit_type(valid: DataFrame) -> DataFrame:
    return valid.groupBy("tenant_id", "tenant_name", "admit_type").agg(
        F.count(F.lit(1)).alias("admission_count"),
        avg_stay().alias("avg_length_of_stay_days"),
    )


def metrics_by_disposition(valid: DataFrame) -> DataFrame:
    return valid.groupBy("tenant_id", "tenant_name", "discharge_disposition").agg(
        F.count(F.lit(1)).alias("discharge_count")
    )


# Breakdowns stacked in the gold metrics table: label and dimension column, in stored order.
METRIC_BREAKDOWNS = [
    ("by_department", "department"),
    ("by_admit_type", "admit_type"),
    ("by_discharge_disposition", "discharge_disposition"),
]


def gold_metrics(valid: DataFrame) -> DataFrame:
    """The three breakdowns in one long table with a generic ``dimension`` column."""
    dims = [d for _, d in METRIC_BREAKDOWNS]
    sets = [[F.col("tenant_id"), F.col("tenant_name"), F.col(d)] for d in dims]
    agg = valid.groupingSets(sets, "tenant_id", "tenant_name", *dims).agg(
        F.grouping_id("tenant_id", "tenant_name", *dims).alias("_gid"),
        F.count(F.lit(1)).alias("admission_count"),
        avg_stay().alias("_avg"),
        F.min("length_of_stay_days").alias("_min"),
        F.max("length_of_stay_days").alias("_max"),
    )
    # grouping_id sets a bit for every column left out of a grouping set (first column = MSB).
    n = len(dims)
    gid = {d: sum(1 << (n - 1 - j) for j in range(n) if j != i) for i, d in enumerate(dims)}
    metric_type = F.lit(None).cast("string")
    dimension = F.lit(None).cast("string")
    for label, d in METRIC_BREAKDOWNS:
        metric_type = F.when(F.col("_gid") == gid[d], F.lit(label)).otherwise(metric_type)
        dimension = F.when(F.col("_gid") == gid[d], F.col(d)).otherwise(dimension)
    by_department = F.col("_gid") == gid["department"]
    has_avg = by_department | (F.col("_gid") == gid["admit_type"])
    return agg.select(
        metric_type.alias("metric_type"),
        "tenant_id",
        "tenant_name",
        dimension.alias("dimension"),
        F.col("admission_count").cast("bigint").alias("admission_count"),
        F.when(has_avg, F.col("_avg")).alias("avg_length_of_stay_days"),
        F.when(by_department, F.col("_min")).alias("min_length_of_stay_days"),
        F.when(by_department, F.col("_max")).alias("max_length_of_stay_days"),
    ).select(*METRIC_COLUMNS)


def suppress_small_cells(metrics: DataFrame, k: int = 11) -> DataFrame:
    """Hide the measures of groups with fewer than ``k`` admissions."""
    small = F.col("admission_count") < F.lit(k)
    measures = [
        "admission_count",
        "avg_length_of_stay_days",
        "min_length_of_stay_days",
        "max_length_of_stay_days",
    ]
    return metrics.select(
        "metric_type",
        "tenant_id",
        "tenant_name",
        "dimension",
        *[F.when(~small, F.col(m)).alias(m) for m in measures],
        small.alias("suppressed"),
    )
