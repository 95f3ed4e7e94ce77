"""Connected components against a plain union-find."""

import numpy as np
import pytest

from barrelhouse.llm.components import connected_components


def plain_components(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    linked = {x for a, b in links if a != b for x in (a, b)}
    return {x: find(x) for x in linked}


rng = np.random.default_rng(5)
GRAPHS = {
    "empty": [],
    "only self-links": [(3, 3)],
    "repeats and both directions": [(1, 2), (2, 1), (1, 2), (2, 2)],
    "chain": [(k, k + 1) for k in range(0, 60)],
    "hub with the smallest id": [(0, k) for k in range(1, 2000)],
    "hub with the largest id": [(5000, k) for k in range(2000)],
    "random": [tuple(map(int, pair)) for pair in rng.integers(0, 400, (250, 2))],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_match_union_find(spark, name):
    links = spark.createDataFrame(GRAPHS[name], "a long, b long")
    rows = connected_components(links).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == plain_components(GRAPHS[name])
