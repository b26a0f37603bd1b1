"""Top matches against all inner products, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglift.llm import nearest

SCHEMA = "vec_id long, vector array<double>, cell int, row string"


def brute(rows, k):
    """All (query_id, rank, vec_id, score); rows are (vec_id, vector), their place tells repeated ids apart."""
    sound = [(at, i, v) for at, (i, v, *_) in enumerate(rows) if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, i, v in sound:
        if i is None or i % 5:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for other, j, w in sound if other != at)
        out += [(i, rank, j, int(-score)) for rank, (score, j, _) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in far-apart clusters, with copies, NULLs, short and empty ones."""
    pick = np.random.default_rng(4)
    centres = pick.integers(-900, 900, (6, 8))
    made = [(i, (centres[i % 6] + pick.integers(-9, 9, 8)).astype(float).tolist(), 1, "x") for i in range(600)]
    made += [(i, made[0][1], 1, "x") for i in range(600, 800)]
    odd = [None, [1.0, None], [math.inf, 1.0], [math.nan], [], [3.0, -4.0], [0.0] * 8]
    return made + [(800 + 5 * i, v, 1, "x") for i, v in enumerate(odd)]


@pytest.mark.parametrize("queries,slice_rows", [(2048, 100_000), (7, 90)])
def test_matches_equal_all_products(spark, monkeypatch, rows, queries, slice_rows):
    monkeypatch.setattr(nearest, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(nearest.query_groups, "__defaults__", (queries,))
    found = nearest.top_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == brute(rows, 5)


def test_bounds_rule_out_far_cells():
    pivots = np.array([[0.0, 0.0], [100.0, 0.0], [0.0, 5.0]])
    low, high = nearest.needed_gaps(pivots, np.array([1.0, 1.0, 1.0]), [np.array([0.0, 1.0])] * 3, 2)
    assert low[0, 1] > 90 and low[0, 2] < 5 < high[0, 2]


def test_few_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest.top_matches(empty, F.lit(True)).collect() == []
    one = spark.createDataFrame([(5, [1.0], 0, ""), (6, [2.0], 0, "")], SCHEMA)
    assert nearest.top_matches(one, F.col("vec_id") == 7).collect() == []
    assert [tuple(r) for r in nearest.top_matches(one, F.col("vec_id") == 5).collect()] == [(5, 1, 6, 2)]
