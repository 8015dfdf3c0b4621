from __future__ import annotations

from farebox.llm.components import connected_components


def test_chains_stars_and_odd_links(spark):
    chain = [(n, n + 1) for n in range(100, 160)]
    star = [(500, n) for n in range(501, 560)]
    odd = [(7, 7), (None, 3), (2, 1), (1, 2), (2, 1)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect()}
    assert roots == {n: 100 for n in range(100, 161)} | {n: 500 for n in range(500, 560)} | {1: 1, 2: 1}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
