"""Every deterministic report equals its reference SQL, evaluated by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from wardline.plans import queries as q
from wardline.plans import reference_sql as sql

from .compare import assert_same, duckdb_over
from .conftest import data_dir

ORDERED = {"error_ranking"}


@pytest.fixture(scope="module")
def con():
    return duckdb_over(data_dir("sf0.01"))


def test_error_ranking_matches_reference_sql(spark, con):
    df = q.error_ranking(spark, data_dir("sf0.01"))
    assert_same(df, con, sql.ERROR_RANKING_SQL, ordered=True)


def test_gold_preview_matches_reference_sql(spark, con):
    df = q.gold_preview(spark, data_dir("sf0.01"))
    assert_same(df, con, sql.GOLD_PREVIEW_SQL, ordered=True)
