from __future__ import annotations

import numpy as np
import pytest

from namesieve.llm.nearest import nearest


def brute_force(rows, k):
    usable = {}
    for i, v in rows:
        if v is not None and all(x is not None and np.isfinite(x) for x in v):
            usable[i] = [int(np.floor(256 * float(x))) for x in v]
    found = set()
    for q, v in usable.items():
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in usable.items() if i != q and len(w) == len(v))
            found |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])}
    return found


@pytest.mark.parametrize("pivots, block", [(8, 50), (0, 7), (500, 2048)])
def test_matches_brute_force(spark, pivots, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + 0.1 * rng.normal(size=6)).tolist()) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(200, 230)]  # many copies, so ties
    rows += [(300, None), (301, [None] * 6), (305, [float("nan")] * 6), (310, [float("inf")] * 6), (315, [1.0, 2.0])]
    rows += [(320, []), (325, [1e6] * 6)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id bigint, embedding array<double>, query string, rank int")
    found = nearest(table, "vec_id % 5 = 0", pivots=pivots, block=block).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 5)
    assert len(found) == len(brute_force(rows, 5))


def test_no_rows(spark):
    assert nearest(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), "vec_id % 5 = 0").count() == 0
