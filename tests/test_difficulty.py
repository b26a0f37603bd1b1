"""Checkpoint difficulties against plain gradient descent over all players and checkpoints together."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from loglift.reports.difficulty import difficulty_of


def fitted(battles, steps=20000, rate=0.02):
    s, d = Counter(), Counter()
    for _ in range(steps):
        ds, dd = Counter(s), Counter(d)
        for player, spot, won in battles:
            off = 1 / (1 + math.exp(d[spot] - s[player])) - won
            ds[player] += off
            dd[spot] -= off
        for k in ds:
            s[k] -= rate * ds[k]
        for k in dd:
            d[k] -= rate * dd[k]
    typical = sum(s[p] for p in {p for p, *_ in battles}) / len({p for p, *_ in battles})
    return {spot: 1 / (1 + math.exp(d[spot] - typical)) for _, spot, _ in battles}


def test_difficulties_are_at_the_minimum(spark):
    rng = random.Random(5)
    battles = [(p, (1, rng.randrange(4)), int(rng.random() < 0.15 * p)) for p in range(1, 7) for _ in range(6)]  # made up for the test
    battles += [(9, (2, 1), 0)] * 30 + [(8, (2, 2), 1)]
    rows = spark.createDataFrame([(p, m, c, bool(w)) for p, (m, c), w in battles], "user_id long, map_id long, check_id long, won boolean")
    expected = fitted(battles, steps=4000)
    found = difficulty_of(rows).collect()
    assert {(r.map_id, r.check_id) for r in found} == set(expected)
    for r in found:
        own = [w for _, spot, w in battles if spot == (r.map_id, r.check_id)]
        assert (r.battles, r.wins, r.win_rate) == (len(own), sum(own), sum(own) / len(own))
        assert r.typical_win_rate == pytest.approx(expected[r.map_id, r.check_id], rel=1e-4)


def test_no_battles(spark):
    assert difficulty_of(spark.createDataFrame([], "user_id long, map_id long, check_id long, won boolean")).count() == 0
