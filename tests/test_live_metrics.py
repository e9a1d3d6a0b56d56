"""Metrics kept while files arrive: corrections, emptied months, stops, and folders of other feeds."""

from __future__ import annotations

import os

from wardline.streaming.live_metrics import start_live_metrics


def _line(mrn: str, admit: str, discharge: str, days: int, department: str = "Surgery") -> str:
    """A made-up admission record."""
    times = f"{admit} 08:00:00,{discharge} 08:00:00"
    return f"t1,{mrn},Ann,Lee,1980-01-01,F,{times},ER,{department},P1,A10.1,A10.1,Home,{days}\n"


def test_metrics_follow_arrivals_corrections_and_stops(spark, scratch):
    config = spark.createDataFrame(
        [("t1", "One", "feeds/t1/", "csv_admission", True), ("t2", "Two", "feeds/t2/", "csv_admission", False)],
        "tenant_id string, display_name string, source_path string, source_type string, active_flag boolean",
    )
    root = f"{scratch}/landing"
    for tenant in ("t1", "t2"):
        os.makedirs(f"{root}/feeds/{tenant}")

    def arrive(path: str, text: str, landed: int) -> None:
        with open(f"{scratch}/incoming", "w", encoding="utf-8") as file:
            file.write(text)
        os.utime(f"{scratch}/incoming", (landed, landed))
        os.rename(f"{scratch}/incoming", f"{root}/{path}")

    def departments() -> dict[str, tuple]:
        query, live = start_live_metrics(
            spark, root, config, f"{scratch}/state", f"{scratch}/checkpoint", available_now=True
        )
        query.awaitTermination()
        rows = live.metrics().where("metric_type = 'by_department'").collect()
        return {r.dimension: tuple(r)[4:] for r in rows}

    start = 1_750_000_000
    first = _line("1", "2025-01-10", "2025-01-12", 2) + _line("2", "2025-02-10", "2025-02-19", 9)
    arrive("feeds/t1/a.txt", first + _line("3", "2025-02-11", "2025-02-12", 1, "Burns"), start)
    arrive("feeds/t2/a.txt", _line("9", "2025-01-10", "2025-01-12", 2, "Other feed"), start)
    assert departments() == {"Surgery": (2, 5.5, 2, 9), "Burns": (1, 1.0, 1, 1)}
    # The longest stay is corrected, and the only one in Burns is withdrawn by an impossible discharge.
    fixed = _line("2", "2025-02-10", "2025-02-13", 3) + _line("3", "2025-02-11", "2025-02-01", 1, "Burns")
    arrive("feeds/t1/b.txt", fixed, start + 60)
    assert departments() == {"Surgery": (2, 2.5, 2, 3)}
    # A month that loses its last admission leaves no trace; nothing new changes nothing.
    arrive("feeds/t1/c.txt", _line("1", "2025-01-10", "2025-01-01", 2), start + 120)
    assert departments() == {"Surgery": (1, 3.0, 3, 3)}
    assert departments() == {"Surgery": (1, 3.0, 3, 3)}
