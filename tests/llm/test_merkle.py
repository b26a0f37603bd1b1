"""The dataset manifest against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from loglift.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, part string, digest int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a tree and each leaf's siblings, level by level."""
    paths, spots, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, spot in zip(paths, spots):
            start = spot - spot % 3
            path.append(("".join(level[start:spot]), "".join(level[spot + 1:start + 3])))
        level = [digest("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
        spots = [spot // 3 for spot in spots]
    return level[0], paths


def manifest(rows, received) -> set:
    """What the manifest must hold, source by source."""
    groups = {}
    for row, copy in zip(rows, received):
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0, leaf_of(row)), leaf_of(copy), row[0]))
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([key[2] for key, _, _ in sorted(groups[s])]) for s in sources}
    root, tops = climb([trees[s][0] for s in sources])
    out = []
    for source, top in zip(sources, tops):
        for (key, copy, doc_id), path in zip(sorted(groups[source]), trees[source][1]):
            node = copy
            for left, right in path + top:
                node = digest(left + node + right)
            proof = digest("".join(left + right for left, right in path + top))
            out.append((doc_id, key[2], trees[source][0], root, proof, node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 900, None: 1, "é": 3, "b": 4, "c": 729, "": 28}])
def test_manifest_matches_plain_trees(spark, sizes):
    pick, rows = random.Random(1), []
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((len(rows), source, pick.choice(["en", None]), pick.choice([7, None]),
                         pick.choice(["", None, "one\ntwo", "Ünï\n" * 50]), "x", 1))
    if len(rows) > 1:
        rows += [rows[5], rows[5], (None, "a", None, None, None, None, None)]
    pick.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.struct(*[F.replace("text", F.lit("\n"), F.lit("")).alias("text") if c == "text" else F.col(c)
                         for c in merkle.FIELDS])
    found = merkle.dataset_manifest(docs, changed).drop("siblings")
    want = manifest(rows, [(*r[:4], r[4] and r[4].replace("\n", ""), *r[5:]) for r in rows])
    assert sorted(map(tuple, found.collect()), key=str) == want
    assert {row[-1] for row in want} == {True, False} or len(rows) == 1


def test_manifest_of_no_rows(spark):
    assert merkle.dataset_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
