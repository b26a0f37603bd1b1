"""Bucketed ordered operators and salted top-k against plain-Python brute force.

Inputs are small rows built here, with ties, repeats, NULL-free keys, events on
bucket boundaries and one key far more frequent than the others.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from loglift.operators.graph import bipartite_components
from loglift.operators.ordered import asof_join, longest_streak, running_count, sessionize, value_runs
from loglift.operators.quantiles import exact_lower_quantile
from loglift.operators.topk import top_k

HOUR = 3_600_000


def _events(seed=7, n=400):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 6)  # key 1 is the hot key
        t = rnd.choice([rnd.randint(0, 30 * HOUR), rnd.randint(0, 30) * HOUR, rnd.randint(0, 30) * HOUR - 1])
        out.append((key, t, rnd.randint(1, 3)))
    return out


def test_sessionize_matches_brute_force(spark):
    rows = _events()
    gap = 40 * 60 * 1000
    df = spark.createDataFrame(rows, "k bigint, t bigint, v bigint")
    got = sorted(tuple(r) for r in sessionize(df, ["k"], "t", gap, bucket_ms=HOUR).collect())
    by_key = defaultdict(list)
    for k, t, _ in rows:
        by_key[k].append(t)
    want = []
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                want.append((k, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        want.append((k, start, prev, n))
    assert got == sorted(want)


def test_value_runs_matches_brute_force(spark):
    rows = _events(seed=11)
    df = spark.createDataFrame(rows, "k bigint, t bigint, v bigint")
    got = sorted(tuple(r) for r in value_runs(df, ["k"], "t", "v", bucket_ms=HOUR).collect())
    by_key = defaultdict(list)
    for k, t, v in rows:
        by_key[k].append((t, v))
    want = []
    for k, items in by_key.items():
        items.sort()
        starts = [items[0]] + [b for a, b in zip(items, items[1:]) if a[1] != b[1]]
        for i, (t, v) in enumerate(starts):
            want.append((k, v, t, starts[i + 1][0] if i + 1 < len(starts) else None))
    assert got == sorted(want, key=lambda r: (r[0], r[1], r[2], -1 if r[3] is None else r[3]))


def test_running_count(spark):
    rows = [(1, t, t % 3 == 0) for t in range(0, 10 * HOUR, HOUR // 4)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, f boolean")
    got = sorted((r.t, r.n) for r in running_count(df, ["k"], ["t"], "f", "n").collect())
    acc, want = 0, []
    for _, t, f in rows:
        acc += int(f)
        want.append((t, acc))
    assert got == want


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(3)
    left = [(rnd.randint(1, 3), rnd.randint(0, 20 * HOUR), i) for i in range(300)]
    right = [(rnd.randint(1, 3), rnd.choice([rnd.randint(0, 20 * HOUR), 5 * HOUR]), rnd.randint(1, 5))
             for _ in range(120)]
    ldf = spark.createDataFrame(left, "k bigint, t bigint, id bigint")
    rdf = spark.createDataFrame(right, "k bigint, rt bigint, lvl bigint").withColumn("label", F.concat(
        F.lit("r"), F.col("rt").cast("string")))
    got = sorted(tuple(r) for r in asof_join(ldf, rdf, ["k"], "t", "rt", ["label", "lvl"], ["lvl"],
                                              bucket_ms=HOUR).collect())
    want = []
    for k, t, i in left:
        cands = [(rt, lvl) for rk, rt, lvl in right if rk == k and rt <= t]
        best = max(cands) if cands else None
        want.append((k, t, i, f"r{best[0]}" if best else None, best[1] if best else None))
    assert got == sorted(want)


def test_longest_streak(spark):
    rows = [(1, d) for d in [1, 2, 3, 3, 7, 8, 9, 20]] + [(2, d) for d in [5, 9, 10]]
    df = spark.createDataFrame(rows, "k bigint, d int")
    got = sorted(tuple(r) for r in longest_streak(df, ["k"], "d").collect())
    assert got == [(1, 3, 1), (2, 2, 9)]


def test_salted_top_k_is_exact(spark):
    rnd = random.Random(5)
    rows = [(g, u, rnd.randint(0, 50)) for g in ("coin", "gem") for u in range(500)]
    df = spark.createDataFrame(rows, "g string, u bigint, total bigint")
    got = sorted(tuple(r) for r in top_k(df, ["g"], [F.col("total").desc(), F.col("u").asc()], 10, ["u"], salts=16)
                 .select("g", "rank", "u", "total").collect())
    want = []
    for g in ("coin", "gem"):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        want += [(g, i + 1, u, t) for i, (_, u, t) in enumerate(ranked)]
    assert got == sorted(want)


def test_exact_lower_quantile_matches_sorting(spark):
    rnd = random.Random(9)
    rows = [(g, rnd.choice([rnd.randint(-50, 50), rnd.randint(0, 10**6), 7])) for g in ("a", "b", "c") for _ in range(
        {"a": 5000, "b": 3, "c": 1}[g])]
    df = spark.createDataFrame(rows, "g string, v bigint")
    for q in (0.5, 0.9, 0.01):
        got = {r.g: r.m for r in exact_lower_quantile(df, ["g"], "v", q, "m", accuracy=200).collect()}
        for g in ("a", "b", "c"):
            vals = sorted(v for k, v in rows if k == g)
            assert got[g] == vals[math.ceil(q * len(vals)) - 1], (g, q)


def test_components_of_a_long_chain(spark):
    """A made-up chain of accounts in random order, a star, and an account on its own."""
    pick = random.Random(8)
    ids = pick.sample(range(10, 100_000), 1300)
    links = [(account, f"link {i + step}") for i, account in enumerate(ids) for step in (0, 1)]
    links += [(i, "hub") for i in range(1, 9)] + [(0, "alone")]
    found = dict(map(tuple, bipartite_components(spark.createDataFrame(links, "entity long, resource string")).collect()))
    assert found == {0: 0} | dict.fromkeys(range(1, 9), 1) | dict.fromkeys(ids, min(ids))
