"""Lasting masks, rule tables, releases under a secret, episodes, value history and feed files."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from wardline.functions import rule_sets
from wardline.operators import episodes, release
from wardline.plans import masks, queries
from wardline.plans.admissions import AdmissionFeed
from wardline.plans.value_history import ValueHistory
from wardline.sources import landing

from .conftest import data_dir
from .test_jobs_and_masking import same_rows

SCALE = "sf0.001"


def test_rules_from_a_table_equal_the_rules_in_code(spark):
    feed = AdmissionFeed.from_folder(spark, data_dir("sf0.01"))
    current = spark.createDataFrame(rule_sets.CURRENT_RULES, rule_sets.RULE_TABLE)
    rows = feed.validated.withColumn("as_of", F.lit(feed.as_of).cast("timestamp"))
    assert rows.where(~rule_sets.error_by_rules(current).eqNullSafe(F.col("validation_error"))).count() == 0
    assert rule_sets.changed_errors(feed.deduped, current, current, feed.as_of).count() == 0
    proposed = spark.createDataFrame(rule_sets.stricter_codes(), rule_sets.RULE_TABLE)
    there = rule_sets.changed_errors(feed.deduped, current, proposed, feed.as_of)
    back = rule_sets.changed_errors(feed.deduped, proposed, current, feed.as_of)
    same_rows(there, back.select("tenant_id", "mrn", "admit_datetime", F.col("proposed_error").alias("current_error"), F.col("current_error").alias("proposed_error")))
    missing = (F.coalesce("admit_diagnosis_code", F.lit("")) == "") & (F.col("admit_datetime") >= "2025-01-01")
    undated = (F.coalesce("admit_diagnosis_code", F.lit("")) == "") & F.col("admit_datetime").isNull()
    assert there.where("proposed_error LIKE '%Missing admit_diagnosis_code'").count() == feed.deduped.where(missing | undated).count()


def test_release_keys_need_the_secret(spark):
    gold = AdmissionFeed.from_folder(spark, data_dir(SCALE)).gold
    one, two = (release.pseudonymous(gold, secret).checkpoint() for secret in ("one", "two"))
    assert one.count() == gold.count()
    assert not {"tenant_id", "mrn", "admission_id", "admit_datetime", "date_of_birth"} & set(one.columns)
    assert one.join(two, "patient_key").count() == 0 and one.join(two, "admission_key").count() == 0
    known = gold.orderBy("admission_id").first()
    patient = hmac.new(b"one", f"{known.tenant_id}||{known.mrn}".encode(), hashlib.sha256).hexdigest()
    own = gold.where((F.col("tenant_id") == known.tenant_id) & (F.col("mrn") == known.mrn))
    first = own.agg(F.min("admit_datetime")).first()[0].date()
    days = sorted((r.admit_datetime.date() - first).days for r in own.collect())
    assert sorted(r.day for r in one.where(F.col("patient_key") == patient).collect()) == days
    assert "s3cret" not in release.pseudonymous(gold, "s3cret")._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        release.pseudonymous(gold, "")


def test_episodes_join_transfers_and_stays_inside_longer_ones(spark):
    def at(day, hour=0):
        return dt.datetime(2025, 1, day, hour)

    stays = [
        ("a", "t", at(1), at(9), "p"), ("b", "t", at(2), at(3), "p"), ("c", "u", at(10), None, "p"),  # a day after the first ends
        ("d", "u", at(11, 1), at(12), "p"), ("e", "t", at(1), None, "q"), ("f", "t", at(1), None, "q"),
    ]
    schema = "admission_id string, tenant_id string, admit_datetime timestamp, discharge_datetime timestamp, person_id string"
    gold = spark.createDataFrame(stays, schema)
    found = sorted(map(tuple, episodes.care_episodes(gold.drop("person_id"), gold.select("admission_id", "person_id")).collect()))
    assert found == [("p", at(1), at(10), 3, 2), ("p", at(11, 1), at(12), 1, 1), ("q", at(1), at(1), 2, 1)]


def test_value_history_adds_new_files_only_and_stays_close_to_exact_counts(spark, scratch):
    feed = AdmissionFeed.from_folder(spark, data_dir("sf0.01"))
    history = ValueHistory(spark, scratch)
    early = F.col("landed_at") < "2025-06-01"
    history.extend(feed.lines.where(early), feed.tenant_config)
    before = history.sketches().count()
    history.extend(feed.lines, feed.tenant_config)
    history.extend(feed.lines, feed.tenant_config)
    files = history.sketches().select("tenant_id", "file_path").distinct().count()
    assert before < history.sketches().count() == 15 * files
    exact = {(r.tenant_id, r.column_name): r.distinct_count for r in queries.bronze_column_profile(spark, data_dir("sf0.01")).collect()}
    estimated = {(r.tenant_id, r.column_name): r.distinct_values for r in history.distinct_values().collect()}
    last = {}
    for r in history.by_month().orderBy("month").collect():
        last[r.tenant_id, r.column_name] = r.values_to_date
    assert last.keys() == exact.keys() == estimated.keys()
    assert all(abs(last[k] - n) <= 0.05 * n and abs(estimated[k] - n) <= 0.05 * n for k, n in exact.items())


def test_only_folders_of_the_feeds_are_read(spark, scratch):
    for folder in ("in/a", "in/b", "in/a/archive", "in/{odd}, [x]"):
        os.makedirs(f"{scratch}/{folder}")
        for name in ("f_1.txt", "f_2.csv"):
            with open(f"{scratch}/{folder}/{name}", "w") as out:
                out.write(f"{folder}\n")
    schema = "tenant_id string, display_name string, source_path string"
    feeds = spark.createDataFrame([("a", "A", "in/a/"), ("o", "O", "in/{odd}, [x]"), ("c", "C", "in/none")], schema)
    lines = landing.read_feed_files(spark, scratch, feeds)
    assert {os.path.basename(os.path.dirname(f)) for f in lines.inputFiles()} == {"a", "%7Bodd%7D,%20%5Bx%5D"}
    assert sorted((r.file_path, r.line) for r in lines.collect()) == [("in/a/f_1.txt", "in/a"), ("in/{odd}, [x]/f_1.txt", "in/{odd}, [x]")]
    assert landing.read_feed_files(spark, scratch, feeds.where("tenant_id = 'c'")).collect() == []
