"""Paths and field counts by their fast forms, and tasks that stay small however large the tables are."""

from __future__ import annotations

from pyspark.sql import functions as F
from wardline.sources.landing import folder_of, name_of
from wardline.sources.records import field_count


def test_folder_and_name_of_paths(spark):
    paths = ["a/b/c.txt", "c.txt", "/c.txt", "a/b/", "a//c d.txt", "é/ü.txt", ""]
    rows = spark.createDataFrame([(p,) for p in paths], "p string").select("p", folder_of(F.col("p")), name_of(F.col("p")))
    assert {tuple(r) for r in rows.collect()} == {(p, p.rpartition("/")[0], p.rpartition("/")[2]) for p in paths}


def test_field_count_with_and_without_quotes(spark):
    # Lines made up for this test.
    lines = {"a,b,c": 3, "": 1, ",,": 3, '"a,b",c': 2, 'a"b,c"': 2, '"a ""b,c"" d",e,': 3, '"open,a': 1}
    rows = spark.createDataFrame([(line,) for line in lines], "line string").select("line", field_count(F.col("line")))
    assert {r[0]: r[1] for r in rows.collect()} == lines


def test_parts_of_a_shuffle_are_many_before_they_are_merged(spark):
    plan = spark.range(9).groupBy((F.col("id") % 3).alias("k")).count()._jdf.queryExecution().executedPlan().toString()
    assert ", 1000)" in plan
