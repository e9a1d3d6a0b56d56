"""Person linkage against union-find, estimate bounds, model quality, odd inputs and plan shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardline.operators import analytics, linkage, publish
from wardline.plans import queries
from wardline.plans.admissions import AdmissionFeed

from .conftest import data_dir


def union_find_persons(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for r in rows:
        find(r.admission_id)
        keys = [("p", r.tenant_id, r.mrn)]
        if r.patient_first_name is not None and r.patient_last_name is not None and r.date_of_birth is not None:
            keys.append(("i", r.patient_first_name.lower(), r.patient_last_name.lower(), r.date_of_birth))
        for k in keys:
            if k in by_key:
                union(r.admission_id, by_key[k])
            else:
                by_key[k] = r.admission_id
    return {a: find(a) for a in parent}


def test_linkage_matches_union_find(spark):
    gold = AdmissionFeed.from_folder(spark, data_dir("sf0.01")).gold.cache()
    expected = union_find_persons(gold.collect())
    actual = {r.admission_id: r.person_id for r in linkage.person_ids(gold).collect()}
    assert actual == expected
    assert len(set(actual.values())) < len(actual)


def test_linkage_on_hand_built_chain(spark):
    # Made-up admissions: A-B share an MRN, B-C share name and birth date, D stands alone.
    rows = [
        ("a1", "t1", "m1", "Ann", "Lee", "1980-01-01"),
        ("b1", "t1", "m1", "Zoe", "Ray", "1970-01-01"),
        ("c1", "t2", "m9", "ZOE", "ray", "1970-01-01"),
        ("d1", "t2", "m8", "Ann", "Lee", None),
    ]
    gold = spark.createDataFrame(
        rows, "admission_id string, tenant_id string, mrn string, patient_first_name string, "
        "patient_last_name string, dob string"
    ).withColumn("date_of_birth", F.to_date("dob"))
    result = {r.admission_id: r.person_id for r in linkage.person_ids(gold).collect()}
    assert result == {"a1": "a1", "b1": "a1", "c1": "a1", "d1": "d1"}


def test_approx_distinct_within_five_percent(spark):
    valid = AdmissionFeed.from_folder(spark, data_dir("sf0.01")).valid
    exact = analytics.monthly_admissions(valid).select("tenant_id", "month", "patients")
    approx = analytics.approx_distinct_patients(valid)
    joined = exact.join(approx, ["tenant_id", "month"], "full")
    assert joined.where(F.col("patients").isNull() | F.col("patients_estimate").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("patients_estimate") - F.col("patients")) / F.col("patients"))).first()[0]
    assert worst <= 0.05


def test_approx_quantiles_rank_within_one_percent(spark):
    valid = AdmissionFeed.from_folder(spark, data_dir("sf0.01")).valid
    estimates = {r.tenant_id: r for r in analytics.approx_los_quantiles(valid).collect()}
    stays = valid.where(F.col("length_of_stay_days").isNotNull()).groupBy("tenant_id").agg(
        F.collect_list("length_of_stay_days").alias("v")
    )
    for r in stays.collect():
        values, n, est = sorted(r.v), len(r.v), estimates[r.tenant_id]
        assert est.stays == n
        for q, e in [(0.5, est.median_estimate), (0.9, est.p90_estimate)]:
            at_most = sum(1 for x in values if x <= e)
            below = sum(1 for x in values if x < e)
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


@pytest.mark.parametrize(
    "name",
    ["silver_valid", "gold_metrics", "tenant_quality_scorecard", "ignored_files",
     "masked_admissions", "dedup_losers", "phi_authorized_readers", "layer_counts"],
)
def test_reports_run_on_odd_tables(spark, name):
    df = getattr(queries, name)(spark, data_dir("odd"))
    assert df.count() >= 0


def test_odd_tables_read_a_shared_folder_once_per_feed(spark):
    feed = AdmissionFeed.from_folder(spark, data_dir("odd"))
    per_feed = feed.bronze.groupBy("tenant_id").count()
    doubled = per_feed.where(F.col("tenant_id") == "corwenhold_gh").first()["count"]
    single = AdmissionFeed.from_folder(spark, data_dir("sf0.01")).bronze.where(
        F.col("tenant_id") == "corwenhold_gh"
    ).count()
    assert doubled == 2 * single


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_jvm_side_and_shuffle_once(spark):
    feed = AdmissionFeed.from_folder(spark, data_dir("sf0.01"))
    metrics_plan = plan_of(publish.gold_metrics(feed.valid))
    assert "BatchEvalPython" not in metrics_plan and "ArrowEvalPython" not in metrics_plan
    assert metrics_plan.count("FileScan parquet") == 2  # lines and tenant config, once each
    assert "Expand" in metrics_plan
    dedup_plan = plan_of(feed.deduped)
    assert "WindowGroupLimit" in dedup_plan
    assert "BroadcastHashJoin" in plan_of(feed.bronze)
