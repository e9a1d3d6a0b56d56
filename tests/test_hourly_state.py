"""The hourly stream keeps its state in few parts, and goes on with them after a stop."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from wardline.schema import LANDED_LINES
from wardline.streaming.landing_stream import read_hourly_admissions, start_hourly_admissions


def _line(mrn: str, admit: str) -> str:
    """A made-up admission record."""
    return f"t1,{mrn},Ann,Lee,1980-01-01,F,{admit},2025-03-09 08:00:00,ER,Surgery,P1,A10.1,A10.1,Home,2"


def test_state_has_few_parts_and_survives_a_stop(spark, scratch):
    config = spark.createDataFrame(
        [("t1", "One", "feeds/t1/", "csv_admission", True)],
        "tenant_id string, display_name string, source_path string, source_type string, active_flag boolean",
    )

    def after(name: str, *lines: str) -> dict[int, int]:
        landed = datetime(2025, 4, 1, tzinfo=timezone.utc)
        rows = [(f"feeds/t1/{name}.txt", n, landed, line) for n, line in enumerate(lines)]
        spark.createDataFrame(rows, LANDED_LINES).write.mode("append").parquet(f"{scratch}/landing")
        query = start_hourly_admissions(spark, f"{scratch}/landing", config, f"{scratch}/out", f"{scratch}/checkpoint")
        query.awaitTermination()
        found = read_hourly_admissions(spark, f"{scratch}/out").selectExpr("hour(hour) AS hour", "admissions")
        return {r.hour: r.admissions for r in found.collect()}

    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        first = after("a", _line("1", "2025-03-08 08:00:00"), _line("2", "2025-03-08 08:30:00"))
        second = after("b", _line("1", "2025-03-08 08:00:00"), _line("3", "2025-03-08 09:00:00"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
    assert (first, second) == ({8: 2}, {8: 2, 9: 1})
    parts = [name for name in os.listdir(f"{scratch}/checkpoint/state/0") if name.isdigit()]
    assert len(parts) == 2 * spark.sparkContext.defaultParallelism
