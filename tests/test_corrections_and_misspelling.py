"""Lines returned to tenants for correction, and patients registered twice by a typing error."""

from __future__ import annotations

import datetime as dt
import glob
import random

from pyspark.sql import functions as F

from wardline.operators import corrections, misspelling
from wardline.plans.admissions import AdmissionFeed

from .conftest import data_dir

RECORD = "tenant_id string, mrn string, patient_first_name string, patient_last_name string, date_of_birth date, gender string"


def test_requests_cover_the_quarantine_and_fail_again(spark, scratch):
    feed = AdmissionFeed.from_folder(spark, data_dir("sf0.001"))
    requests = corrections.correction_requests(feed.lines, feed.feeds).cache()
    columns = ["tenant_id", "source_path", "validation_error"]
    quarantine = feed.quarantine
    assert sorted(map(str, requests.select(columns).collect())) == sorted(map(str, quarantine.select(columns).collect()))
    stored = feed.lines.select(F.col("file_path").alias("source_path"), "line_no", "line")
    assert requests.join(stored, ["source_path", "line_no", "line"], "left_anti").isEmpty()
    # Sent again, the lines give the same quarantined admissions.
    place = requests.select(F.col("source_path").alias("file_path"), "line_no")
    again = AdmissionFeed(spark, feed.lines.join(place, ["file_path", "line_no"], "left_semi"), feed.tenant_config)
    assert again.valid.isEmpty()
    assert sorted(map(str, again.quarantine.collect())) == sorted(map(str, quarantine.collect()))

    corrections.write_correction_files(requests, f"{scratch}/files")
    wanted = {}
    for r in sorted(requests.collect(), key=lambda r: (r.source_path, r.line_no)):
        wanted.setdefault(r.tenant_id, []).append(r.line)
    for tenant, lines in wanted.items():
        (path,) = glob.glob(f"{scratch}/files/tenant_id={tenant}/*.txt")
        with open(path, encoding="utf-8", newline="\n") as file:
            assert file.read() == "".join(f"{line}\n" for line in lines)


def test_first_of_equal_lines_is_asked_for(spark):
    # Made-up admission without an MRN, uploaded twice with different padding.
    line = "t1,,Ann,Lee,1980-01-01,F,2025-01-01 08:00:00,2025-01-02 08:00:00,ER,Surgery,P1,A10,A10,Home,1"
    path = "feeds/t1/a.txt"
    lines = spark.createDataFrame(
        [(path, 3, dt.datetime(2025, 1, 3), line), (path, 2, dt.datetime(2025, 1, 3), line.replace("Ann", " Ann "))],
        "file_path string, line_no int, landed_at timestamp, line string",
    )
    feeds = spark.createDataFrame([("t1", "One", "feeds/t1/")], "tenant_id string, display_name string, source_path string")
    found = corrections.correction_requests(lines, feeds).collect()
    assert [(r.line_no, " Ann " in r.line) for r in found] == [(2, True)]
    assert corrections.correction_requests(lines.limit(0), feeds).isEmpty()


def _differs_by_one(a: str, b: str) -> bool:
    letters = "abc"
    made = {a[:i] + a[i + 1 :] for i in range(len(a))}
    made |= {a[:i] + x + a[i:] for i in range(len(a) + 1) for x in letters}
    made |= {a[:i] + x + a[i + 1 :] for i in range(len(a)) for x in letters}
    made |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return b in made - {a}


def test_spelling_errors_equal_a_direct_search_and_share_a_half(spark):
    rng = random.Random(1)
    names = sorted({"".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(150)})
    table = spark.createDataFrame([(n,) for n in names], "name string")
    pairs = table.select(F.col("name").alias("a")).join(table.select(F.col("name").alias("b")), F.col("a") < F.col("b"))
    shared = F.arrays_overlap(misspelling._halves(F.col("a")), misspelling._halves(F.col("b")))
    for r in pairs.select("a", "b", misspelling.is_misspelt(F.col("a"), F.col("b")).alias("near"), shared.alias("shared")).collect():
        assert r.near == _differs_by_one(r.a, r.b), r
        assert r.shared or not r.near, r


def test_double_registrations_are_found_and_strangers_are_not(spark):
    # Made-up patients: common values by chance, one typing error in each copy.
    rng = random.Random(2)

    def name() -> str:
        return "".join(rng.choices("abcdefghijklmnop", k=7))

    firsts, lasts = [name() for _ in range(30)], [name() for _ in range(60)]
    day = dt.date(1950, 1, 1)
    rows = [
        ("t1", f"m{i:04}", rng.choice(firsts), rng.choice(lasts), day + dt.timedelta(rng.randrange(20000)), "F")
        for i in range(1500)
    ]
    copies = []
    for i, (t, m, first, last, born, sex) in enumerate(rows[:60]):
        made = [
            (first[:-1], last, born),
            (first, last[0] + last[2] + last[1] + last[3:], born),
            (first.upper(), f"{last} ", born + dt.timedelta(1)),
        ]
        copies.append((t, f"{m}x", *made[i % 3], sex))
    copies.append(("t2", "other", *rows[60][2:]))  # in another tenant
    # A placeholder that very many records share proves nothing.
    unknown = [(t, f"u{i:04}", "unknown", "unknown", dt.date(1900, 1, 1), "U") for i in range(700)]
    odd = [(t, "n1", None, last, born, sex), (t, "n2", first, "", born, None), (None, None, first, last, None, sex)]
    records = spark.createDataFrame(rows + copies + unknown + odd, RECORD)
    found = misspelling.misspelt_patients(records).collect()
    pairs = {(r.mrn_a, r.mrn_b) for r in found}
    right = {(m, f"{m}x") for _, m, *_ in rows[:60]}
    assert len(pairs & right) >= 54 and len(found) == len(pairs)
    assert len(pairs - right) <= len(pairs) // 10
    assert all(0.5 <= r.probability <= 1 for r in found)
    assert misspelling.misspelt_patients(records.limit(0)).isEmpty()


def test_a_patient_is_described_by_the_earliest_admission(spark):
    gold = AdmissionFeed.from_folder(spark, data_dir("sf0.001")).gold
    found = {(r.tenant_id, r.mrn): r.admission_id for r in misspelling.patient_records(gold).collect()}
    first = {}
    for r in gold.collect():
        key = (r.tenant_id, r.mrn)
        first[key] = min(first.get(key, (r.admit_datetime, r.admission_id)), (r.admit_datetime, r.admission_id))
    assert found == {key: value[1] for key, value in first.items()}
