"""Operational analytics over valid admissions.

Patient-level reports partition by (tenant, MRN), and by day where rows are compared in order,
so neither a hot tenant nor an MRN shared by many rows lands in one task.  Top-k reports use ``row_number() <= k`` so Spark
applies a partial group limit before the shuffle.  Day-level reports aggregate to one row per
tenant and day before any window, so their windows see calendar days, not admissions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.stats import avg_stay, whole_days_between

THIRTY_DAYS_SECONDS = 30 * 86_400


def month_of(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(F.to_date(ts), "month")


def monthly_admissions(valid: DataFrame) -> DataFrame:
    return valid.groupBy("tenant_id", month_of(F.col("admit_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_distinct("mrn").alias("patients"),
        avg_stay().alias("avg_length_of_stay_days"),
    )


def approx_distinct_patients(valid: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate of distinct MRNs per tenant and month from HLL sketches (bounded memory).

    The DataSketches HLL sketch keeps exact coupons while a group is small and switches to
    2^lg_config_k registers (about 0.8% relative error at 14) as it grows, so both small and
    large groups stay well within a few percent.  Sketches merge partially before the shuffle.
    """
    return valid.groupBy("tenant_id", month_of(F.col("admit_datetime")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("mrn", lg_config_k)).cast("double").alias("patients_estimate")
    )


def provider_workload(valid: DataFrame) -> DataFrame:
    return valid.groupBy("tenant_id", "attending_provider_id").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_distinct("mrn").alias("patients"),
        avg_stay().alias("avg_length_of_stay_days"),
        F.min("admit_datetime").alias("first_admit"),
        F.max("admit_datetime").alias("last_admit"),
    )


def patient_history(valid: DataFrame) -> DataFrame:
    return valid.groupBy("tenant_id", "mrn").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.min("admit_datetime").alias("first_admit"),
        F.max("admit_datetime").alias("last_admit"),
        F.sum("length_of_stay_days").cast("bigint").alias("total_stay_days"),
        F.count_distinct("department").alias("departments"),
    )


def top_k_per_tenant(counts: DataFrame, value: str, count: str, k: int) -> DataFrame:
    """The ``k`` largest counts per tenant, ties by value in code-point order; ranked 1..k."""
    window = Window.partitionBy("tenant_id").orderBy(F.col(count).desc(), F.col(value).asc())
    return (
        counts.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= k)
        .select("tenant_id", "rank", value, count)
    )


def frequent_patients(valid: DataFrame, k: int = 5) -> DataFrame:
    counts = valid.groupBy("tenant_id", "mrn").agg(F.count(F.lit(1)).alias("admissions"))
    return top_k_per_tenant(counts, "mrn", "admissions", k)


def top_diagnoses(valid: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        valid.where(
            F.col("admit_diagnosis_code").isNotNull() & (F.col("admit_diagnosis_code") != "")
        )
        .groupBy("tenant_id", F.col("admit_diagnosis_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("admissions"))
    )
    return top_k_per_tenant(counts, "code", "admissions", k)


def with_next_admit(valid: DataFrame, *extra: str) -> DataFrame:
    """Each admission with the same patient's next admit time (NULL for the last).

    Columns besides the patient and the times are kept when they are named in ``extra``.

    Admissions are ordered within a patient's day.  Only the last one of a day looks further,
    to the patient's next day with admissions, so a placeholder MRN that many rows share is
    spread over its days and no task holds more than one row per day of a patient at once.
    """
    day = Window.partitionBy("tenant_id", "mrn", "_day").orderBy("admit_datetime")
    days = Window.partitionBy("tenant_id", "mrn").orderBy("_day")
    columns = ["tenant_id", "mrn", "admit_datetime", "discharge_datetime", *extra]
    within = valid.select(*columns, F.to_date("admit_datetime").alias("_day")).select(
        *columns,
        "_day",
        F.lead("admit_datetime").over(day).alias("next_admit"),
        F.first("admit_datetime").over(day).alias("_first"),
        F.lead(F.lit(True)).over(day).alias("_followed"),
    )
    last = within.where(F.col("_followed").isNull())
    return (
        within.where("_followed")
        .select(*columns, "next_admit")
        .unionByName(last.select(*columns, F.lead("_first").over(days).alias("next_admit")))
    )


def is_readmitted() -> Column:
    """Whether ``next_admit`` follows the discharge within 30 days; never NULL."""
    gap = F.unix_micros(F.col("next_admit")) - F.unix_micros(F.col("discharge_datetime"))
    return F.coalesce(gap.between(0, THIRTY_DAYS_SECONDS * 1_000_000), F.lit(False))


def readmissions_30d(valid: DataFrame) -> DataFrame:
    """Admissions followed by the patient's next admission within 30 days of discharge."""
    return with_next_admit(valid).where(is_readmitted()).select(
        "tenant_id",
        "mrn",
        F.col("admit_datetime").alias("index_admit"),
        F.col("discharge_datetime").alias("index_discharge"),
        F.col("next_admit").alias("readmit"),
        whole_days_between(F.col("discharge_datetime"), F.col("next_admit")).alias("days_between"),
    )


def adjusted_readmission_rates(valid: DataFrame, as_of) -> DataFrame:
    """Each tenant's readmissions beside those its mix of departments and ages would suggest.

    Counted are admissions discharged at least 30 days before ``as_of``.  The expected number
    applies the rate of all tenants in a department and age band to the tenant's admissions there.
    """
    full_period = F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 30 DAYS")
    band = age_band(F.col("date_of_birth"), F.to_date("admit_datetime"))
    cells = (
        with_next_admit(valid, "department", "date_of_birth")
        .where(F.col("discharge_datetime") <= full_period)
        .groupBy("tenant_id", "department", band.alias("age_band"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_readmitted()).alias("back"))
    )
    # One row per tenant, department and age band is left, so this window is small.
    stratum = Window.partitionBy("department", "age_band")
    rate = F.sum("back").over(stratum) / F.sum("n").over(stratum)
    totals = (
        cells.withColumn("rate", rate)
        .groupBy("tenant_id")
        .agg(
            F.sum("n").alias("discharges"),
            F.sum("back").alias("readmitted"),
            F.sum(F.col("n") * F.col("rate")).alias("expected"),
        )
    )
    ratio = F.when(F.col("expected") > 0, F.col("readmitted") / F.col("expected"))
    return totals.select("*", ratio.alias("ratio"))


def with_patient_past(admissions: DataFrame) -> DataFrame:
    """Each valid admission with what is known of the patient's earlier ones when it begins.

    Adds ``prior_admissions`` (those that began earlier), ``recent_admissions`` (those of them
    on the 365 days before) and ``previous_discharge`` (the latest discharge of an earlier
    admission up to this admit time).  Admissions and discharges are put in order within a
    patient's day; earlier days come in as one row each, so an MRN that very many rows share is
    spread over its days.
    """
    row = F.struct(*admissions.columns)
    discharge_turn = F.when(F.col("discharge_datetime") > F.col("admit_datetime"), 0).otherwise(2)
    events = F.array(
        F.struct(F.col("admit_datetime").alias("at"), F.lit(1).alias("turn"), row.alias("row")),
        # A stay that ends as it begins is not its own past: that discharge comes after the admission.
        F.struct(
            F.col("discharge_datetime").alias("at"),
            discharge_turn.alias("turn"),
            F.when(F.lit(False), row).alias("row"),
        ),
    )
    timeline = (
        admissions.select("tenant_id", "mrn", F.explode(events).alias("e"))
        .select("tenant_id", "mrn", F.to_date("e.at").alias("day"), "e.*")
        .where(F.col("at").isNotNull())
    )
    admitted = F.count_if(F.col("turn") == 1)
    discharged = F.max(F.when(F.col("turn") != 1, F.col("at")))

    day = Window.partitionBy("tenant_id", "mrn", "day").orderBy("at", "turn")
    so_far = day.rowsBetween(Window.unboundedPreceding, -1)
    today = timeline.select(
        "tenant_id", "mrn", "day", "row",
        admitted.over(so_far).alias("_admitted"),
        discharged.over(so_far).alias("_discharged"),
    ).where(F.col("row").isNotNull())

    days = Window.partitionBy("tenant_id", "mrn").orderBy(F.unix_date("day"))
    before = days.rangeBetween(Window.unboundedPreceding, -1)
    earlier = (
        timeline.groupBy("tenant_id", "mrn", "day")
        .agg(admitted.alias("n"), discharged.alias("last"))
        .select(
            "tenant_id", "mrn", "day",
            F.sum("n").over(before).alias("_n"),
            F.sum("n").over(days.rangeBetween(-365, -1)).alias("_recent"),
            F.max("last").over(before).alias("_last"),
        )
    )
    none = F.lit(0).cast("bigint")
    return today.join(earlier, ["tenant_id", "mrn", "day"]).select(
        "row.*",
        (F.col("_admitted") + F.coalesce("_n", none)).alias("prior_admissions"),
        (F.col("_admitted") + F.coalesce("_recent", none)).alias("recent_admissions"),
        F.greatest("_discharged", "_last").alias("previous_discharge"),
    )


def readmission_features(gold: DataFrame) -> DataFrame:
    """Facts known at discharge for every discharged admission."""
    columns = ["admission_id", "tenant_id", "mrn", "admit_datetime", "discharge_datetime", "length_of_stay_days"]
    return (
        with_patient_past(gold.select(*columns))
        .where(F.col("discharge_datetime").isNotNull())
        .select(
            "admission_id",
            "tenant_id",
            "discharge_datetime",
            "prior_admissions",
            whole_days_between(F.col("previous_discharge"), F.col("admit_datetime")).alias(
                "days_since_previous_discharge"
            ),
            "length_of_stay_days",
        )
    )


def overlapping_stays(valid: DataFrame) -> DataFrame:
    """Admissions whose next admission of the same patient begins before they end."""
    nxt = with_next_admit(valid)
    return nxt.where(
        F.col("next_admit").isNotNull()
        & (F.col("discharge_datetime").isNull() | (F.col("discharge_datetime") > F.col("next_admit")))
    ).select(
        "tenant_id",
        "mrn",
        F.col("admit_datetime").alias("first_admit"),
        F.col("discharge_datetime").alias("first_discharge"),
        F.col("next_admit").alias("second_admit"),
    )


def open_encounters(valid: DataFrame, as_of, min_days: int = 30) -> DataFrame:
    days_open = whole_days_between(F.col("admit_datetime"), F.lit(as_of).cast("timestamp"))
    return (
        valid.where(F.col("discharge_datetime").isNull())
        .select("tenant_id", "mrn", "admit_datetime", "department", days_open.alias("days_open"))
        .where(F.col("days_open") >= F.lit(min_days))
    )


def los_percentiles(valid: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile stay per tenant and department.

    ``percentile_disc`` keeps a count per distinct stay value, so it aggregates partially
    and its memory is bounded by the number of distinct stays, not by group size.
    """
    stay = F.col("length_of_stay_days")
    return (
        valid.where(stay.isNotNull())
        .groupBy("tenant_id", "department")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.expr(
                "percentile_disc(0.5) WITHIN GROUP (ORDER BY length_of_stay_days)"
            ).cast("int").alias("median_stay"),
            F.expr(
                "percentile_disc(0.9) WITHIN GROUP (ORDER BY length_of_stay_days)"
            ).cast("int").alias("p90_stay"),
        )
    )


def approx_los_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile stay per tenant from a bounded-memory quantile sketch."""
    stay = F.col("length_of_stay_days")
    q = F.percentile_approx(stay, [0.5, 0.9], accuracy)
    return (
        valid.where(stay.isNotNull())
        .groupBy("tenant_id")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
        .select(
            "tenant_id",
            "stays",
            F.col("_q")[0].cast("int").alias("median_estimate"),
            F.col("_q")[1].cast("int").alias("p90_estimate"),
        )
    )


def completed_years(dob: Column, on: Column) -> Column:
    """Whole years from ``dob`` to ``on``; a birthday on ``on`` counts as completed."""
    before_birthday = (F.month(on) < F.month(dob)) | (
        (F.month(on) == F.month(dob)) & (F.dayofmonth(on) < F.dayofmonth(dob))
    )
    return F.year(on) - F.year(dob) - F.when(before_birthday, F.lit(1)).otherwise(F.lit(0))


def age_band(dob: Column, on: Column) -> Column:
    """Age band from completed years between birth and the admit date."""
    years = completed_years(dob, on)
    return (
        F.when(dob.isNull(), F.lit("unknown"))
        .when(years < 1, F.lit("0"))
        .when(years <= 17, F.lit("1-17"))
        .when(years <= 44, F.lit("18-44"))
        .when(years <= 64, F.lit("45-64"))
        .when(years <= 84, F.lit("65-84"))
        .otherwise(F.lit("85+"))
    )


def age_band_mix(valid: DataFrame) -> DataFrame:
    band = age_band(F.col("date_of_birth"), F.to_date("admit_datetime"))
    return valid.groupBy("tenant_id", "department", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("admissions")
    )


def daily_counts(valid: DataFrame) -> DataFrame:
    """Admissions and discharges per tenant and UTC day (one row per day with either)."""
    events = valid.select(
        "tenant_id",
        F.explode(
            F.array(
                F.struct(F.to_date("admit_datetime").alias("day"), F.lit(1).alias("adm"), F.lit(0).alias("dis")),
                F.struct(F.to_date("discharge_datetime").alias("day"), F.lit(0).alias("adm"), F.lit(1).alias("dis")),
            )
        ).alias("_e"),
    ).where(F.col("_e.day").isNotNull())
    return events.groupBy("tenant_id", F.col("_e.day").alias("day")).agg(
        F.sum("_e.adm").cast("bigint").alias("admissions"),
        F.sum("_e.dis").cast("bigint").alias("discharges"),
    )


def daily_census(valid: DataFrame, as_of) -> DataFrame:
    """Patients in house at each midnight, with admissions and discharges per day.

    In-house at the end of day D is the running count of admissions minus discharges up to D
    (a valid discharge never precedes its admit).  Rows are reduced to one per tenant and day
    before the running sum, and days without events are filled from a per-tenant calendar.
    """
    last_day = F.date_sub(F.to_date(F.lit(as_of).cast("timestamp")), 1)
    counts = daily_counts(valid)
    spans = counts.groupBy("tenant_id").agg(F.min("day").alias("first_day"))
    calendar = spans.select(
        "tenant_id", F.explode(F.sequence(F.col("first_day"), last_day)).alias("day")
    ).where(F.col("day") <= last_day)
    days = calendar.join(counts, ["tenant_id", "day"], "left").select(
        "tenant_id",
        "day",
        F.coalesce(F.col("admissions"), F.lit(0)).cast("bigint").alias("admissions"),
        F.coalesce(F.col("discharges"), F.lit(0)).cast("bigint").alias("discharges"),
    )
    running = Window.partitionBy("tenant_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return days.select(
        "tenant_id",
        "day",
        (F.sum("admissions").over(running) - F.sum("discharges").over(running))
        .cast("bigint")
        .alias("in_house"),
        "admissions",
        "discharges",
    ).where((F.col("in_house") > 0) | (F.col("admissions") > 0) | (F.col("discharges") > 0))


def admissions_moving_average(valid: DataFrame) -> DataFrame:
    """Daily admissions per tenant over its full admit span, with a trailing 7-day mean."""
    per_day = valid.groupBy("tenant_id", F.to_date("admit_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("admissions")
    )
    spans = per_day.groupBy("tenant_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    calendar = spans.select(
        "tenant_id", "first_day", F.explode(F.sequence("first_day", "last_day")).alias("day")
    )
    days = calendar.join(per_day, ["tenant_id", "day"], "left").select(
        "tenant_id",
        "day",
        "first_day",
        F.coalesce(F.col("admissions"), F.lit(0)).cast("bigint").alias("admissions"),
    )
    trailing = Window.partitionBy("tenant_id").orderBy("day").rowsBetween(-6, Window.currentRow)
    days_counted = F.least(F.datediff("day", "first_day") + 1, F.lit(7))
    return days.select(
        "tenant_id",
        "day",
        "admissions",
        (F.sum("admissions").over(trailing) / days_counted).cast("double").alias("avg_7d"),
    )


def metrics_rollup(valid: DataFrame) -> DataFrame:
    """Counts, distinct patients and mean stay rolled up tenant > department > admit type.

    One rollup aggregate; distinct patients are counted on (tenant, MRN) pairs with an exact
    distinct aggregate that Spark plans as a partial aggregate over an expanded key.
    """
    agg = valid.rollup("tenant_id", "department", "admit_type").agg(
        F.grouping_id("tenant_id", "department", "admit_type").alias("_gid"),
        F.count(F.lit(1)).alias("admission_count"),
        F.count_distinct("tenant_id", "mrn").alias("patient_count"),
        avg_stay().alias("avg_length_of_stay_days"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("tenant_department_type"))
        .when(F.col("_gid") == 1, F.lit("tenant_department"))
        .when(F.col("_gid") == 3, F.lit("tenant"))
        .otherwise(F.lit("all"))
    )
    return agg.select(
        level.alias("level"),
        "tenant_id",
        "department",
        "admit_type",
        "admission_count",
        "patient_count",
        "avg_length_of_stay_days",
    )
