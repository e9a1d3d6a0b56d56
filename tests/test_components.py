"""Connected components on chains, stars, loops and repeated edges."""

from __future__ import annotations

from wardline.operators.components import connected_components


def test_long_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(1000, 1300)]
    star = [(i, 5000) for i in range(5001, 5100)] + [(5000, 2000)]
    odd = [(7, 7), (8, 9), (9, 8), (8, 9), (None, 3), (3, None)]
    edges = spark.createDataFrame(chain + star + odd, "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    expected = {n: 1000 for n in range(1000, 1301)} | {n: 2000 for n in [2000, *range(5000, 5100)]} | {8: 8, 9: 8}
    assert found == expected
    assert connected_components(edges.limit(0), "a", "b").count() == 0
