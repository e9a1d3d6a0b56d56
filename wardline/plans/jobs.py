"""The bronze, silver and gold jobs, a full refresh and a single-tenant rerun.

Jobs are the only code that writes tables.  Each job checks what must hold before it writes
anything, then replaces its tables:

* bronze stops when no feed is active or a feed has no record of exactly 15 fields;
* silver stops on schema drift, and materializes the validated rows once (one dedup shuffle,
  one ``as_of``) before either silver table is replaced, so a bad stay value fails the job
  while every stored table is still intact;
* gold publishes keyed rows and all metrics from one read of the valid table.

Bronze and silver store their audit reports beside the tables, for the rows of that run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import schema, session
from wardline.operators import audit, bronze as bronze_ops, conform, dedup, erasure, publish, quality
from wardline.plans.tables import TABLE_COLUMNS, TableStore
from wardline.sources import landing
from wardline.sources.small import broadcast_if_small

log = logging.getLogger(__name__)


class FeedWidthError(RuntimeError):
    """A feed has no record with exactly 15 fields, so its layout cannot be trusted."""


@dataclass
class JobResult:
    """Row counts of the tables a job wrote, and its stored audit reports."""

    counts: dict[str, int]
    reports: dict[str, DataFrame] = field(default_factory=dict)


def bronze_job(
    spark: SparkSession,
    store: TableStore,
    lines: DataFrame,
    tenant_config: DataFrame,
    run_ts=bronze_ops.DEFAULT_RUN_TS,
    tenant: str | None = None,
) -> JobResult:
    """Land every active feed's files as the bronze table (or one tenant's partition)."""
    session.prepare(spark)
    feeds = landing.require_feeds(landing.active_feeds(tenant_config))
    if tenant is not None:
        feeds = feeds.where(F.col("tenant_id") == F.lit(tenant))
        if feeds.isEmpty():
            raise ValueError(f"{tenant!r} is not an active csv_admission feed")

    def require_width(narrow: DataFrame) -> None:
        found = narrow.collect()
        if found:
            names = ", ".join(f"{r['tenant_id']} ({r['feed_folder']})" for r in found)
            raise FeedWidthError(f"feeds without any 15-field record: {names}")

    def check_written(folder: str) -> None:
        require_width(bronze_ops.narrow_feeds(spark.read.format(store.fmt).load(folder), feeds))

    if tenant is None and not store.exists("erased_patients"):
        # The text is read once: field counts are stored with the rows and looked at before the table changes.
        records = bronze_ops.feed_records(lines, feeds, with_field_count=True)
        rows = bronze_ops.stamp_lineage(records, run_ts, extra=("field_count",))
        count = store.replace_all({"bronze": rows}, check_written)["bronze"]
    else:
        require_width(bronze_ops.feeds_without_full_record(lines, feeds))
        rows = bronze_ops.bronze_rows(lines, feeds, run_ts)
        if store.exists("erased_patients"):
            rows = erasure.without_patients(rows, store.read("erased_patients"))
        if tenant is None:
            count = store.replace(rows, "bronze")
        else:
            count = store.replace_tenant(rows, "bronze", tenant)
    stored = store.read("bronze")
    if tenant is not None:
        stored = stored.where(F.col("tenant_id") == F.lit(tenant))
    log.info("bronze rows written: %d", count)
    return JobResult({"bronze": count}, save_bronze_reports(store, stored))


def save_bronze_reports(store: TableStore, bronze: DataFrame) -> dict[str, DataFrame]:
    reports = {
        "tenant_mismatch": audit.tenant_mismatch(bronze),
        "rows_per_file": audit.rows_per_file(bronze),
        "raw_duplicates": audit.raw_duplicates(bronze),
    }
    return {name: store.save_report(df, name) for name, df in reports.items()}


def validated_rows(bronze: DataFrame, as_of) -> DataFrame:
    """Cleansed, contract-checked, de-duplicated and validated rows (22 columns)."""
    cleansed = conform.enforce_contract(conform.cleanse(bronze))
    return quality.validate(dedup.dedup_latest(cleansed), as_of)


def silver_job(
    spark: SparkSession,
    store: TableStore,
    as_of=quality.DEFAULT_AS_OF,
    tenant: str | None = None,
) -> JobResult:
    """Write the valid and quarantine tables from one validated set."""
    session.prepare(spark)
    bronze = store.read("bronze")
    if tenant is not None:
        bronze = bronze.where(F.col("tenant_id") == F.lit(tenant))
    validated = validated_rows(bronze, as_of)
    # Materialize once in the shared work area: a failing cast stops here, before any
    # silver table is touched, and both tables are written from the same rows.
    staged_name = f"silver_validated_{'all' if tenant is None else 'tenant'}"
    # The rows come shuffled by admission: gathered by tenant, they make few and large files.
    with session.reading_small_parts(spark):
        store.replace(validated.hint("rebalance", F.col("tenant_id")), staged_name)
    staged = store.read(staged_name, schema.QUARANTINE_COLUMNS)
    quarantine = quality.quarantine_rows(staged)
    tables = {"silver_valid": quality.valid_rows(staged), "silver_quarantine": quarantine}
    if tenant is None:
        result = store.replace_all(tables)
    else:
        result = {name: store.replace_tenant(df, name, tenant) for name, df in tables.items()}
    log.info("silver rows written: %s", result)
    return JobResult(result, {"validated": staged, **save_silver_reports(store, bronze, quarantine)})


def save_silver_reports(store: TableStore, bronze: DataFrame, quarantine: DataFrame) -> dict[str, DataFrame]:
    duplicates = store.save_report(dedup.typed_duplicates(conform.cleanse(bronze)), "typed_duplicates")
    reports = {
        "unparsed_birth_dates": audit.unparsed_birth_dates(bronze),
        "unparsed_admit_times": audit.unparsed_admit_times(bronze),
        "dedup_summary": dedup.summary_from_duplicates(bronze, duplicates),
        "error_frequency": quality.error_frequency(quarantine),
    }
    return {"typed_duplicates": duplicates} | {name: store.save_report(df, name) for name, df in reports.items()}


def gold_job(spark: SparkSession, store: TableStore, tenant: str | None = None) -> JobResult:
    """Publish keyed admission rows and the stacked metrics from the valid table."""
    session.prepare(spark)
    valid = store.read("silver_valid")
    if tenant is not None:
        valid = valid.where(F.col("tenant_id") == F.lit(tenant))
    gold = publish.gold_admissions(valid)
    metrics = publish.gold_metrics(valid)
    tables = {"gold_admissions": gold, "gold_metrics": metrics}
    if tenant is None:
        counts = store.replace_all(tables)
    else:
        for name, df in tables.items():
            store.replace_tenant(df, name, tenant)
        counts = {name: store.count(name) for name in tables}
    log.info("gold rows written: %s", counts)
    print(f"gold admissions rows: {counts['gold_admissions']}")
    return JobResult(counts)


def full_refresh(
    spark: SparkSession,
    store: TableStore,
    lines: DataFrame,
    tenant_config: DataFrame,
    as_of=quality.DEFAULT_AS_OF,
    run_ts=bronze_ops.DEFAULT_RUN_TS,
) -> dict[str, int]:
    """Bronze, silver and gold in order; a failing layer stops the run before later layers."""
    counts = {}
    counts.update(bronze_job(spark, store, lines, tenant_config, run_ts).counts)
    counts.update(silver_job(spark, store, as_of).counts)
    counts.update(gold_job(spark, store).counts)
    return counts


def undo_refresh(spark: SparkSession, store: TableStore, versions: dict[str, int]) -> dict[str, int]:
    """Give all five tables the rows they held at ``store.versions()``, and return their row counts.

    Nothing is read but the stored tables.  Audit reports keep describing the later run.
    """
    session.prepare(spark)
    store.restore({name: versions[name] for name in TABLE_COLUMNS})
    return {name: store.count(name) for name in TABLE_COLUMNS}


def tenant_rerun(
    spark: SparkSession,
    store: TableStore,
    lines: DataFrame,
    tenant_config: DataFrame,
    tenant: str,
    as_of=quality.DEFAULT_AS_OF,
    run_ts=bronze_ops.DEFAULT_RUN_TS,
) -> dict[str, int]:
    """Reprocess one tenant end to end, replacing only its partitions in every layer."""
    counts = {}
    counts.update(bronze_job(spark, store, lines, tenant_config, run_ts, tenant=tenant).counts)
    counts.update(silver_job(spark, store, as_of, tenant=tenant).counts)
    counts.update(gold_job(spark, store, tenant=tenant).counts)
    return counts


def release_repaired(spark: SparkSession, store: TableStore, as_of=quality.DEFAULT_AS_OF) -> DataFrame:
    """Mend misspelt quarantined rows and move those that then pass every rule to the valid table.

    Returns every quarantined row as judged after the repair.  The other rows stay in the
    quarantine as they were.  A row that an interrupted run had already released is not added
    again.  Gold takes the released rows up with the next gold job.
    """
    session.prepare(spark)
    session.checkpoint_root(spark)
    quarantine = store.read("silver_quarantine").checkpoint()
    judged = quality.repair(quarantine, as_of).checkpoint()
    released = quality.valid_rows(judged)
    added = released.join(store.read("silver_valid"), schema.ADMISSION_KEY, "left_anti")
    store.append(added.select(*schema.SILVER_COLUMNS), "silver_valid")
    # A released row has no NULL in its key.
    store.replace(quarantine.join(released, schema.ADMISSION_KEY, "left_anti").select(*quarantine.columns), "silver_quarantine")
    return judged


# Tables with one patient's values in each row, the staged copies of the silver job among them.
PATIENT_TABLES = [
    "bronze", "silver_valid", "silver_quarantine", "gold_admissions",
    "silver_validated_all", "silver_validated_tenant",
]


def _erase_rows(store: TableStore, name: str, path: str, patients: DataFrame) -> None:
    """Rewrite the tenants of one stored version that hold rows of ``patients``, without those rows."""
    rows = store.read(name, path=path)
    tenants = erasure.rows_of_patients(rows, patients).select("tenant_id").distinct().checkpoint()
    if tenants.isEmpty():
        return
    concerned = rows.join(broadcast_if_small(tenants), "tenant_id", "left_semi").select(*rows.columns)
    rest = erasure.without_patients(concerned, patients).checkpoint()
    if tenants.join(rest, "tenant_id", "left_anti").isEmpty():
        store.overwrite(rest, path, "dynamic")
    else:  # a tenant has no row left, and only a full rewrite removes its files
        store.overwrite(erasure.without_patients(rows, patients).checkpoint(), path)


def erase_patients(spark: SparkSession, store: TableStore, requests: DataFrame) -> DataFrame:
    """Delete patients, given as (tenant_id, mrn), from every table and report of the store.

    Earlier versions of the tables, to which they could be restored, lose these patients too.  The
    request list is kept as digests, by which the bronze job leaves these patients out when
    it reads the landed files again; it is stored first, so an interrupted run can be repeated.
    The landed files themselves, and tables outside the store, are not touched.  Returns the rows
    of each table before and after.
    """
    session.prepare(spark)
    session.checkpoint_root(spark)
    patients = erasure.patient_digests(requests)
    if store.exists("erased_patients"):
        patients = patients.unionByName(store.read("erased_patients")).distinct()
    patients = patients.checkpoint()
    store.replace(patients, "erased_patients")
    before = {name: store.count(name) for name in TABLE_COLUMNS}
    for name in PATIENT_TABLES:
        for path in store.folders(name):
            _erase_rows(store, name, path, patients)
    for metrics, valid in zip(store.folders("gold_metrics"), store.folders("silver_valid")):
        store.overwrite(publish.gold_metrics(store.read("silver_valid", path=valid)), metrics)
    save_bronze_reports(store, store.read("bronze"))
    save_silver_reports(store, store.read("bronze"), store.read("silver_quarantine"))
    return spark.createDataFrame(
        [(name, before[name], store.count(name)) for name in TABLE_COLUMNS],
        "table_name string, rows_before bigint, rows_after bigint",
    )


def written_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The row count of each written table as a small DataFrame."""
    order = ["bronze", "silver_valid", "silver_quarantine", "gold_admissions", "gold_metrics"]
    return spark.createDataFrame(
        [(name, int(counts[name])) for name in order if name in counts],
        "table_name string, row_count bigint",
    )
