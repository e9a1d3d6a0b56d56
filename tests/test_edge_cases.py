"""Hand-written feed lines exercising parsing, cleansing, de-duplication and the rules.

All names, record numbers and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.operators import audit, bronze, conform, dedup, publish, quality
from wardline.plans.admissions import AdmissionFeed
from wardline.schema import LANDED_LINES
from wardline.sources import landing

LANDED = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)

GOOD = "ta,MRN1,Ann,Lee,1980-05-17,F,2024-03-01 08:30:00,2024-03-04 10:00:00,Emergency,Cardiology,PRV1,I10,I10,Home,3"


def with_fields(line: str, **changes) -> str:
    names = [
        "source_file_tenant_id", "mrn", "patient_first_name", "patient_last_name", "date_of_birth",
        "gender", "admit_datetime", "discharge_datetime", "admit_type", "department",
        "attending_provider_id", "admit_diagnosis_code", "discharge_diagnosis_code",
        "discharge_disposition", "length_of_stay_days",
    ]
    fields = line.split(",")
    for key, value in changes.items():
        fields[names.index(key)] = value
    return ",".join(fields)


def make_feed(spark, files: dict[str, list[str]], landed=None, config=None) -> AdmissionFeed:
    rows = []
    for path, lines in files.items():
        for n, line in enumerate(lines, start=1):
            rows.append((path, n, (landed or {}).get(path, LANDED), line))
    lines_df = spark.createDataFrame(rows, LANDED_LINES)
    config = config or [
        ("ta", "Tenant A", "landing/ta", "csv_admission", True),
        ("tb", "Tenant B", "landing/tb/", "csv_admission", True),
        ("tc", "Tenant C", "landing/tc", "csv_admission", False),
        ("td", "Tenant D", "landing/td", "csv_admission", None),
        ("te", "Tenant E", "landing/te", "hl7_admission", True),
    ]
    config_df = spark.createDataFrame(
        config, "tenant_id string, display_name string, source_path string, source_type string, active_flag boolean"
    )
    return AdmissionFeed(spark, lines_df, config_df)


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_active_feeds_exact_type_and_flag(spark):
    feed = make_feed(spark, {"landing/ta/a_1.txt": [GOOD]})
    assert sorted(r.tenant_id for r in feed.feeds.collect()) == ["ta", "tb"]


def test_no_active_feed_raises(spark):
    feed = make_feed(
        spark, {"landing/ta/a_1.txt": [GOOD]}, config=[("ta", "A", "landing/ta", "csv_admission", False)]
    )
    with pytest.raises(ValueError):
        feed.feeds


def test_file_selection_and_blank_lines(spark):
    feed = make_feed(
        spark,
        {
            "landing/ta/a_1.txt": [GOOD, "", GOOD],
            "landing/ta/a_2.csv": [GOOD],
            "landing/ta/_a_3.txt": [GOOD],
            "landing/ta/archive/a_4.txt": [GOOD],
            "landing/tb/b_1.txt": [GOOD.replace("ta,", "tb,", 1)],
            "landing/tc/c_1.txt": [GOOD],
            "landing/zz/z_1.txt": [GOOD],
        },
    )
    per_file = {(r.tenant_id, r.source_path): r.row_count for r in audit.rows_per_file(feed.bronze).collect()}
    assert per_file == {("ta", "landing/ta/a_1.txt"): 2, ("tb", "landing/tb/b_1.txt"): 1}
    reasons = {
        r.file_path: (r.reason, r.line_count)
        for r in landing.classify_files(feed.lines, feed.tenant_config).collect()
    }
    assert reasons == {
        "landing/ta/a_2.csv": ("not_txt", 1),
        "landing/ta/_a_3.txt": ("hidden", 1),
        "landing/ta/archive/a_4.txt": ("subfolder", 1),
        "landing/tc/c_1.txt": ("feed_not_read", 1),
        "landing/zz/z_1.txt": ("no_feed", 1),
    }


def test_quoting_padding_and_width(spark):
    quoted = with_fields(GOOD, patient_last_name='"Lee, Jr"', gender=" m ", department='""')
    short = ",".join(GOOD.split(",")[:14])
    long = GOOD + ",extra"
    feed = make_feed(spark, {"landing/ta/a_1.txt": [quoted, short, long, "junk without commas"]})
    rows = feed.bronze.collect()
    assert rows[0].patient_last_name == "Lee, Jr"
    assert rows[0].gender == " m "
    assert rows[0].department is None
    assert rows[1].length_of_stay_days is None
    assert rows[2].length_of_stay_days == "3"
    assert rows[3].source_file_tenant_id == "junk without commas" and rows[3].mrn is None
    records = bronze.feed_records(feed.lines, feed.feeds, with_field_count=True)
    ragged = one(audit.ragged_files(records))
    assert (ragged.short_records, ragged.long_records, ragged.records) == (2, 1, 4)


def test_feed_without_full_width_record_is_reported(spark):
    feed = make_feed(spark, {"landing/ta/a_1.txt": ["a,b,c"], "landing/tb/b_1.txt": [GOOD]})
    narrow = bronze.feeds_without_full_record(feed.lines, feed.feeds).collect()
    assert [r.tenant_id for r in narrow] == ["ta"]


@pytest.mark.parametrize(
    "dob,expected",
    [
        ("1980-05-17", dt.date(1980, 5, 17)),
        ("17-05-1980", dt.date(1980, 5, 17)),
        (" 1980-05-17", None),
        ("2020-3-4", None),
        ("2020-02-30", None),
        ("19800517", None),
        ("12345-05-17", None),
    ],
)
def test_birth_date_formats(spark, dob, expected):
    feed = make_feed(spark, {"landing/ta/a_1.txt": [with_fields(GOOD, date_of_birth=dob)]})
    assert one(feed.cleansed).date_of_birth == expected


@pytest.mark.parametrize(
    "admit,expected",
    [
        ("2024-03-01 08:30:00", dt.datetime(2024, 3, 1, 8, 30)),
        ("01-03-2024 08:30:15", dt.datetime(2024, 3, 1, 8, 30, 15)),
        ("2024-03-01 08:30", dt.datetime(2024, 3, 1, 8, 30)),
        ("01-03-2024 08:30", dt.datetime(2024, 3, 1, 8, 30)),
        ("2024-03-01", None),
        ("2024-03-01T08:30:00", None),
        ("2024-03-01 08:30:00.5", None),
        ("2024-03-01 24:00", None),
        ("unknown", None),
    ],
)
def test_timestamp_formats(spark, admit, expected):
    feed = make_feed(spark, {"landing/ta/a_1.txt": [with_fields(GOOD, admit_datetime=admit)]})
    assert one(feed.cleansed.select("admit_datetime"))[0] == expected


def test_cleansing_trims_spaces_only(spark):
    line = with_fields(GOOD, mrn="\tMRN1 ", gender="  ", admit_type=" Emergency ")
    row = one(make_feed(spark, {"landing/ta/a_1.txt": [line]}).cleansed)
    assert row.mrn == "\tMRN1"
    assert row.gender == ""
    assert row.admit_type == "Emergency"


def test_non_integer_stay_fails(spark):
    feed = make_feed(spark, {"landing/ta/a_1.txt": [with_fields(GOOD, length_of_stay_days="3.5")]})
    with pytest.raises(Exception, match="not an integer"):
        feed.cleansed.collect()


def messages_of(spark, **changes):
    feed = make_feed(spark, {"landing/ta/a_1.txt": [with_fields(GOOD, **changes)]})
    return one(feed.validated).validation_error


def test_rules_on_single_rows(spark):
    assert messages_of(spark) == ""
    assert messages_of(spark, gender="") == ""
    assert messages_of(spark, gender="  ") == "Invalid gender value"
    assert messages_of(spark, mrn="   ") == "Missing or blank MRN"
    assert messages_of(spark, discharge_datetime="pending") == ""
    assert messages_of(spark, length_of_stay_days="-1") == ""
    assert messages_of(spark, date_of_birth="2024-03-01", discharge_datetime="2024-03-01 08:30:00") == ""
    assert messages_of(spark, date_of_birth="2999-01-01") == (
        "Future date_of_birth; date_of_birth is after admit_datetime"
    )
    assert messages_of(spark, admit_datetime="2026-01-01 00:00:00", discharge_datetime="") == ""
    assert messages_of(spark, admit_datetime="2026-01-01 00:00:01", discharge_datetime="") == (
        "Future admit_datetime"
    )
    assert messages_of(spark, admit_diagnosis_code="S72.001A", discharge_diagnosis_code="") == ""
    for bad in ["i10", "E119", "E11.", "E11.12345"]:
        assert messages_of(spark, admit_diagnosis_code=bad) == "Invalid admit_diagnosis_code format (ICD-10)"
    assert messages_of(spark, admit_datetime="x", date_of_birth="bad", mrn="") == (
        "Missing or blank MRN; Unparseable or missing admit_datetime; Unparseable date_of_birth"
    )


def test_dedup_newest_file_wins_even_when_invalid(spark):
    copy = with_fields(GOOD, attending_provider_id="PRV-RESENT", gender="X")
    feed = make_feed(spark, {"landing/ta/a_1.txt": [GOOD], "landing/ta/a_2.txt": [copy]})
    row = one(feed.validated)
    assert row.source_path == "landing/ta/a_2.txt" and row.validation_status == "INVALID"
    assert feed.valid.count() == 0


def test_dedup_path_order_is_text_order(spark):
    copy = with_fields(GOOD, attending_provider_id="PRV9")
    feed = make_feed(spark, {"landing/ta/a_9.txt": [copy], "landing/ta/a_10.txt": [GOOD]})
    assert one(feed.deduped).source_path == "landing/ta/a_9.txt"


def test_dedup_format_variants_coincide(spark):
    variant = with_fields(GOOD, admit_datetime="01-03-2024 08:30")
    base = with_fields(GOOD, admit_datetime="2024-03-01 08:30:00")
    feed = make_feed(spark, {"landing/ta/a_1.txt": [base, variant]})
    assert audit.raw_duplicates(feed.bronze).count() == 0
    assert one(dedup.typed_duplicates(feed.cleansed))["count"] == 2
    assert feed.deduped.count() == 1


def test_dedup_is_independent_of_partitioning_and_idempotent(spark):
    lines = [with_fields(GOOD, patient_first_name=name, discharge_disposition=d)
             for name in ["Ann", "Bea", None or ""] for d in ["Home", "", "Hospice"]]
    feed = make_feed(spark, {"landing/ta/a_1.txt": lines})
    expected = one(feed.deduped).asDict()
    for n in [1, 3, 7]:
        shuffled = feed.cleansed.repartition(n).orderBy(F.rand(n))
        assert one(dedup.dedup_latest(shuffled)).asDict() == expected
    assert one(dedup.dedup_latest(feed.deduped)).asDict() == expected


def test_dedup_losers_keep_one_copy_of_winner_out(spark):
    copy = with_fields(GOOD, attending_provider_id="PRV2")
    feed = make_feed(
        spark, {"landing/ta/a_1.txt": [GOOD, copy], "landing/ta/a_2.txt": [GOOD, GOOD, GOOD]}
    )
    losers = sorted(
        (r.source_path, r.winner_source_path, r.same_values)
        for r in dedup.dedup_losers(feed.cleansed, feed.deduped).collect()
    )
    # Four rows lose: both rows of the older file and two of the three copies of the winner.
    assert losers == [
        ("landing/ta/a_1.txt", "landing/ta/a_2.txt", False),
        ("landing/ta/a_1.txt", "landing/ta/a_2.txt", False),
        ("landing/ta/a_2.txt", "landing/ta/a_2.txt", True),
        ("landing/ta/a_2.txt", "landing/ta/a_2.txt", True),
    ]


def test_null_keys_group_together_and_null_differs_from_empty(spark):
    a = with_fields(GOOD, mrn="", admit_datetime="unknown")
    b = with_fields(GOOD, mrn="", admit_datetime="bad", attending_provider_id="PRV2")
    c = with_fields(GOOD, mrn="   ", admit_datetime="bad")
    feed = make_feed(spark, {"landing/ta/a_1.txt": [a, b, c]})
    # '' (empty field) parses to NULL, '   ' trims to '': two different keys.
    assert feed.deduped.count() == 2


def test_same_patient_in_two_tenants_gets_two_keys(spark):
    feed = make_feed(
        spark, {"landing/ta/a_1.txt": [GOOD], "landing/tb/b_1.txt": [GOOD.replace("ta,", "tb,", 1)]}
    )
    keys = publish.admission_keys(feed.valid).collect()
    assert len({k.admission_id for k in keys}) == 2
    import hashlib

    expected = hashlib.sha256("ta||MRN1||2024-03-01 08:30:00".encode()).hexdigest()
    assert expected in {k.admission_id for k in keys}


def test_tenant_mismatch_reports_wrong_but_not_null(spark):
    wrong = with_fields(GOOD, source_file_tenant_id="tz")
    upper = with_fields(GOOD, source_file_tenant_id="TA", mrn="MRN2")
    empty = with_fields(GOOD, source_file_tenant_id="", mrn="MRN3")
    feed = make_feed(spark, {"landing/ta/a_1.txt": [wrong, upper, empty]})
    assert [r.source_file_tenant_id for r in audit.tenant_mismatch(feed.bronze).collect()] == ["tz"]


def test_half_up_mean(spark):
    lines = [with_fields(GOOD, mrn=f"M{i}", length_of_stay_days="2" if i == 0 else "1") for i in range(200)]
    lines[1] = with_fields(lines[1], length_of_stay_days="")
    lines.append(with_fields(GOOD, mrn="M999", length_of_stay_days="1"))
    feed = make_feed(spark, {"landing/ta/a_1.txt": lines})
    # 200 stays summing to 201.
    row = one(publish.metrics_by_department(feed.valid))
    assert row.admission_count == 201 and row.avg_length_of_stay_days == 1.01


def test_gold_metrics_labels_and_blanks(spark):
    lines = [GOOD, with_fields(GOOD, mrn="M2", department="", admit_type="", discharge_disposition="")]
    feed = make_feed(spark, {"landing/ta/a_1.txt": lines})
    rows = {(r.metric_type, r.dimension): r for r in feed.metrics.collect()}
    assert set(rows) == {
        ("by_department", "Cardiology"), ("by_department", None),
        ("by_admit_type", "Emergency"), ("by_admit_type", None),
        ("by_discharge_disposition", "Home"), ("by_discharge_disposition", None),
    }
    assert rows[("by_admit_type", None)].min_length_of_stay_days is None
    assert rows[("by_discharge_disposition", "Home")].avg_length_of_stay_days is None
    assert rows[("by_department", None)].max_length_of_stay_days == 3


def test_schema_drift_detection(spark):
    feed = make_feed(spark, {"landing/ta/a_1.txt": [GOOD]})
    assert conform.schema_drift(feed.cleansed.schema) == []
    drifted = feed.cleansed.withColumn("length_of_stay_days", F.col("length_of_stay_days").cast("string")).drop("gender")
    assert conform.schema_drift(drifted.schema) == [
        ("gender", "string", None),
        ("length_of_stay_days", "int", "string"),
    ]
    with pytest.raises(conform.SchemaDriftError):
        conform.enforce_contract(drifted)


def test_rule_failures_are_one_row_per_failed_rule(spark):
    feed = make_feed(spark, {"landing/ta/a_1.txt": [with_fields(GOOD, date_of_birth="2999-01-01")]})
    rules = sorted((r.rule_no, r.message) for r in quality.rule_failures(feed.deduped).collect())
    assert rules == [(6, "Future date_of_birth"), (7, "date_of_birth is after admit_datetime")]
