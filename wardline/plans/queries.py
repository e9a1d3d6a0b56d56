"""Named reports and jobs over a folder of input tables.

Every function takes a Spark session and the folder holding the input tables
(``landed_lines``, ``tenant_config``, ``phi_members``, ``mask_policies`` as Parquet) and
returns a DataFrame.  Reports are lazy plans over the whole input; jobs write their tables
under a fresh folder in the shared checkpoint area and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import session
from wardline.functions import rule_sets
from wardline.operators import analytics, audit, conform, corrections, dedup, episodes, governance, linkage, publish, quality, release
from wardline.operators import bronze as bronze_ops
from wardline.plans import jobs, masks
from wardline.plans.admissions import AdmissionFeed
from wardline.plans.value_history import ValueHistory
from wardline.plans.versions import AdmissionVersions
from wardline.schema import GOLD_COLUMNS
from wardline.sources import landing


# A year too early: later admissions would count as future ones.
MISTAKEN_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _feed(spark: SparkSession, folder: str) -> AdmissionFeed:
    return AdmissionFeed.from_folder(spark, folder)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    session.prepare(spark)
    return landing.read_table(spark, folder, name)


# --- feeds and bronze -----------------------------------------------------------------


def active_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Feeds the bronze job reads; raises when there is none."""
    return landing.require_feeds(landing.active_feeds(_table(spark, folder, "tenant_config")))


def tenant_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return audit.tenant_mismatch(_feed(spark, folder).bronze)


def rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return audit.rows_per_file(_feed(spark, folder).bronze)


def raw_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return audit.raw_duplicates(_feed(spark, folder).bronze)


def unparsed_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audit.unparsed_birth_dates(_feed(spark, folder).bronze)


def unparsed_admit_times(spark: SparkSession, folder: str) -> DataFrame:
    return audit.unparsed_admit_times(_feed(spark, folder).bronze)


def unparsed_discharge_times(spark: SparkSession, folder: str) -> DataFrame:
    return audit.unparsed_discharge_times(_feed(spark, folder).bronze)


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audit.column_profile(_feed(spark, folder).bronze)


def ignored_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.classify_files(
        _table(spark, folder, "landed_lines"), _table(spark, folder, "tenant_config")
    )


def ragged_records(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder)
    feeds = landing.once_per_folder(feed.feeds)
    records = bronze_ops.feed_records(feed.lines, feeds, with_field_count=True)
    return audit.ragged_files(records)


def late_files(spark: SparkSession, folder: str, late_after_days: int = 14) -> DataFrame:
    feed = _feed(spark, folder)
    records = bronze_ops.feed_records(feed.lines, feed.feeds)
    stamped = bronze_ops.stamp_lineage(records, feed.run_ts, extra=("landed_at",))
    cleansed = conform.cleanse(stamped, extra=("landed_at",))
    return audit.late_files(cleansed, late_after_days)


# --- silver -----------------------------------------------------------------------------


def cleanse_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).cleansed


def schema_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Contract columns missing from, or typed differently in, the cleansed rows."""
    drift = conform.schema_drift(_feed(spark, folder).cleansed.schema)
    return spark.createDataFrame(
        drift, "column_name string, expected_type string, actual_type string"
    )


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).deduped


def dedup_losers(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder)
    return dedup.dedup_losers(feed.cleansed, feed.deduped)


def dedup_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_summary(_feed(spark, folder).cleansed)


def typed_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.typed_duplicates(_feed(spark, folder).cleansed)


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    return audit.resent_files(_feed(spark, folder).cleansed)


def rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder)
    return quality.rule_failures(feed.deduped, feed.as_of)


def validate_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).validated


def rule_change_preview(spark: SparkSession, folder: str, proposed: DataFrame | None = None) -> DataFrame:
    """Admissions whose errors would change under the ``proposed`` rule table, kept beside the current one."""
    feed = _feed(spark, folder)
    path = session.scratch_dir(spark, "rules")
    spark.createDataFrame(rule_sets.CURRENT_RULES, rule_sets.RULE_TABLE).write.parquet(f"{path}/current")
    if proposed is None:
        proposed = spark.createDataFrame(rule_sets.stricter_codes(), rule_sets.RULE_TABLE)
    proposed.write.parquet(f"{path}/proposed")
    current, proposed = (spark.read.parquet(f"{path}/{name}") for name in ("current", "proposed"))
    return rule_sets.changed_errors(feed.deduped, current, proposed, feed.as_of)


def silver_valid(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).valid


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).quarantine


def error_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.error_frequency(_feed(spark, folder).quarantine)


def error_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return quality.error_ranking(quality.error_frequency(_feed(spark, folder).quarantine))


def rule_failures_by_tenant(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder)
    return quality.rule_failure_counts(feed.deduped, feed.as_of)


def invalid_code_frequency(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder)
    return quality.invalid_codes(feed.deduped, feed.as_of)


def quarantine_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return audit.quarantine_by_file(_feed(spark, folder).validated)


def stay_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return audit.stay_consistency(_feed(spark, folder).valid)


def _stage_counts(feed: AdmissionFeed) -> DataFrame:
    """Per (trimmed) tenant: bronze, deduplicated, valid and quarantined rows in one pass.

    The counts come from aggregates over the cleansed and validated rows (both derived
    from one bronze scan), joined on the tenant: no layer is gathered in one task.
    """
    bronze_counts = feed.cleansed.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("bronze_rows"))
    stage_counts = feed.validated.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("dedup_rows"),
        F.count_if(F.col("validation_status") == "VALID").alias("valid_rows"),
        F.count_if(F.col("validation_status") == "INVALID").alias("quarantine_rows"),
    )
    return bronze_counts.join(stage_counts, "tenant_id", "left").select(
        "tenant_id",
        "bronze_rows",
        F.coalesce("dedup_rows", F.lit(0)).alias("dedup_rows"),
        F.coalesce("valid_rows", F.lit(0)).alias("valid_rows"),
        F.coalesce("quarantine_rows", F.lit(0)).alias("quarantine_rows"),
    )


def silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    counts = _stage_counts(_feed(spark, folder))
    removed = F.col("bronze_rows") - F.col("dedup_rows")
    return counts.select(
        "tenant_id",
        "bronze_rows",
        "valid_rows",
        "quarantine_rows",
        removed.alias("removed_rows"),
        (F.col("bronze_rows") == F.col("valid_rows") + F.col("quarantine_rows") + removed).alias(
            "balanced"
        ),
    )


def tenant_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One line per active tenant: files, rows per stage, valid share and mismatches."""
    feed = _feed(spark, folder)
    tenants = feed.feeds.select("tenant_id").distinct()
    bronze = feed.bronze.groupBy("tenant_id").agg(
        F.count_distinct("source_path").alias("files_read"),
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(audit.names_other_tenant()).alias("mismatch_rows"),
    )
    stages = feed.validated.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("dedup_rows"),
        F.count_if(F.col("validation_status") == "VALID").alias("valid_rows"),
        F.count_if(F.col("validation_status") == "INVALID").alias("quarantine_rows"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        tenants.join(bronze, "tenant_id", "left")
        .join(stages, "tenant_id", "left")
        .select(
            "tenant_id",
            F.coalesce("files_read", zero).alias("files_read"),
            F.coalesce("bronze_rows", zero).alias("bronze_rows"),
            F.coalesce("dedup_rows", zero).alias("dedup_rows"),
            F.coalesce("valid_rows", zero).alias("valid_rows"),
            F.coalesce("quarantine_rows", zero).alias("quarantine_rows"),
            F.when(
                F.coalesce("dedup_rows", zero) > 0,
                (F.col("valid_rows") / F.col("dedup_rows")).cast("double"),
            ).alias("valid_share"),
            F.coalesce("mismatch_rows", zero).alias("mismatch_rows"),
        )
    )


# --- gold -------------------------------------------------------------------------------


def admission_key(spark: SparkSession, folder: str) -> DataFrame:
    return publish.admission_keys(_feed(spark, folder).valid)


def gold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _feed(spark, folder).metrics


def gold_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` published rows with the smallest admission ids (a top-k, not a sample)."""
    return _feed(spark, folder).gold.orderBy("admission_id").limit(n)


def metrics_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return publish.metrics_by_department(_feed(spark, folder).valid)


def metrics_by_admit_type(spark: SparkSession, folder: str) -> DataFrame:
    return publish.metrics_by_admit_type(_feed(spark, folder).valid)


def metrics_by_disposition(spark: SparkSession, folder: str) -> DataFrame:
    return publish.metrics_by_disposition(_feed(spark, folder).valid)


def small_cell_suppressed_metrics(spark: SparkSession, folder: str, k: int = 11) -> DataFrame:
    return publish.suppress_small_cells(_feed(spark, folder).metrics, k)


def metrics_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.metrics_rollup(_feed(spark, folder).valid)


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per layer and tenant, from landing to publication."""
    feed = _feed(spark, folder)

    def per_tenant(df: DataFrame, layer: str) -> DataFrame:
        return df.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), "tenant_id", "row_count"
        )

    # Valid rows are published as they are, so one aggregate counts three layers.
    layers = F.when(
        F.col("validation_status") == "VALID", F.array(F.lit("silver_valid"), F.lit("gold_admissions"))
    ).otherwise(F.array(F.lit("silver_quarantine")))
    validated = (
        feed.validated.groupBy("tenant_id", "validation_status")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.explode(layers).alias("layer"), "tenant_id", "row_count")
    )
    return (
        per_tenant(feed.bronze, "bronze")
        .unionByName(validated)
        .unionByName(per_tenant(feed.metrics, "gold_metrics"))
    )


def admission_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every published version of each admission with the period it held, stored as a table."""
    feed = _feed(spark, folder)
    versions = AdmissionVersions(spark, session.scratch_dir(spark, "versions"), feed.tenant_config, feed.as_of)
    versions.extend(feed.lines)
    return versions.read()


# --- governance -------------------------------------------------------------------------


def mask_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return governance.mask_inventory(_table(spark, folder, "mask_policies"))


def phi_authorized_readers(spark: SparkSession, folder: str) -> DataFrame:
    return governance.authorized_readers(_table(spark, folder, "phi_members"))


def unmasked_phi_columns(spark: SparkSession, folder: str) -> DataFrame:
    return governance.unmasked_phi_columns(_table(spark, folder, "mask_policies"))


def masked_admissions(spark: SparkSession, folder: str, reader: str | None = None) -> DataFrame:
    """Gold admissions through the masking view, as ``reader`` (default: current user)."""
    feed = _feed(spark, folder)
    return governance.masked_admissions(
        feed.gold,
        _table(spark, folder, "phi_members"),
        _table(spark, folder, "mask_policies"),
        reader,
    )


def research_extract(spark: SparkSession, folder: str, k: int = 11) -> DataFrame:
    """Admissions without identifying values, of classes with at least ``k`` patients."""
    return governance.research_extract(_feed(spark, folder).valid, k)


def pseudonymous_release(spark: SparkSession, folder: str, secret: str = "release-one") -> DataFrame:
    """Admissions under the keys of one release, stored as a table that holds no secret."""
    path = session.scratch_dir(spark, "release")
    release.pseudonymous(_feed(spark, folder).gold, secret).write.parquet(path)
    return spark.read.parquet(path)


# --- analytics --------------------------------------------------------------------------


def monthly_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_admissions(_feed(spark, folder).valid)


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_patients(_feed(spark, folder).valid)


def provider_workload(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.provider_workload(_feed(spark, folder).valid)


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.patient_history(_feed(spark, folder).valid)


def frequent_patients(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return analytics.frequent_patients(_feed(spark, folder).valid, k)


def top_diagnoses(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return analytics.top_diagnoses(_feed(spark, folder).valid, k)


def readmissions_30d(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.readmissions_30d(_feed(spark, folder).valid)


def adjusted_readmission_rates(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder)
    return analytics.adjusted_readmission_rates(feed.valid, feed.as_of)


def overlapping_stays(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.overlapping_stays(_feed(spark, folder).valid)


def open_encounters(spark: SparkSession, folder: str, min_days: int = 30) -> DataFrame:
    feed = _feed(spark, folder)
    return analytics.open_encounters(feed.valid, feed.as_of, min_days)


def los_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.los_percentiles(_feed(spark, folder).valid)


def approx_los_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_los_quantiles(_feed(spark, folder).valid)


def age_band_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.age_band_mix(_feed(spark, folder).valid)


def daily_census(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder)
    return analytics.daily_census(feed.valid, feed.as_of)


def admissions_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.admissions_moving_average(_feed(spark, folder).valid)


def patient_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions grouped into persons by shared (tenant, MRN) or name and birth date."""
    return linkage.person_ids(session.stored(linkage.identity_columns(_feed(spark, folder).gold), "patients"))


def care_episodes(spark: SparkSession, folder: str, max_gap_hours: int = 24) -> DataFrame:
    """Stays of one person that overlap or follow closely, in whichever hospitals."""
    gold = _feed(spark, folder).gold
    gold = session.stored(linkage.identity_columns(gold, "admit_datetime", "discharge_datetime"), "stays")
    return episodes.care_episodes(gold, linkage.person_ids(gold), max_gap_hours)


def field_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of each raw field by month, from stored summaries of the files."""
    feed = _feed(spark, folder)
    history = ValueHistory(spark, session.scratch_dir(spark, "values"))
    history.extend(feed.lines, feed.tenant_config)
    return history.by_month()


def correction_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined admissions as uploaded lines with their reasons, also written as a file per tenant."""
    feed = _feed(spark, folder)
    root = session.scratch_dir(spark, "corrections")
    corrections.correction_requests(feed.lines, feed.feeds, feed.as_of).write.parquet(f"{root}/requests")
    requests = spark.read.parquet(f"{root}/requests")
    corrections.write_correction_files(requests, f"{root}/files")
    return requests
