"""Episodes of care: a person's stays that overlap or follow each other closely, across hospitals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def care_episodes(gold: DataFrame, persons: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """One row per episode; ``persons`` maps ``admission_id`` to ``person_id``.

    A stay without a discharge lasts only the moment of admission.  A stay belongs to the episode
    before it if it begins at most ``max_gap_hours`` after the latest end so far, which need not be
    the end of the stay just before.
    """
    stays = gold.join(persons, "admission_id").select(
        "person_id",
        "tenant_id",
        F.col("admit_datetime").alias("start"),
        F.coalesce("discharge_datetime", "admit_datetime").alias("end"),
    )
    in_time = Window.partitionBy("person_id").orderBy("start", "end")
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    latest_end = F.max("end").over(earlier)
    apart = F.col("start") > latest_end + F.make_dt_interval(hours=F.lit(max_gap_hours))
    numbered = stays.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "episode", F.sum("opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.groupBy("person_id", "episode")
        .agg(
            F.min("start").alias("episode_start"),
            F.max("end").alias("episode_end"),
            F.count(F.lit(1)).alias("admissions"),
            F.count_distinct("tenant_id").alias("tenants"),
        )
        .drop("episode")
    )
