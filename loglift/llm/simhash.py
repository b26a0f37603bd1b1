"""SimHash near-duplicates: fingerprints within a few bits of each other, found with BK-trees.

Fingerprints are first reduced to distinct values, so copies cost nothing.  Two fingerprints that
differ in at most ``radius`` bits agree on at least two of ``radius + 2`` blocks of bits; each pair
of blocks therefore deals the fingerprints into shards such that linked ones meet in some shard.
Each shard holds a BK-tree (children keyed by their Hamming distance to the parent), and a search
follows only edges within the radius.  A shard reports a spanning set of links, not all pairs.
The number of fingerprints grows with the corpus, so the shard trees are built where the shuffle
puts their members instead of being broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.llm.text import ROW_KEY, keep_rows, stored_rows, with_row_key
from loglift.operators.graph import connected_components
from loglift.plans.workspace import cut_lineage

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text, as a signed integer; a text without words has 0."""
    tokens = (text or "").encode().translate(_LOWER).split()
    if not tokens:
        return 0
    size = min(shingle_words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size))))
    total = len(tokens) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), "<u8", total)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _CHUNK):
        part = hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


class BKTree:
    """Integers indexed by Hamming distance."""

    def __init__(self, root: int) -> None:
        self.root = (root, {})

    def add(self, value: int) -> None:
        node = self.root
        while (distance := (node[0] ^ value).bit_count()):
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        pending = [self.root]
        while pending:
            own, children = pending.pop()
            distance = (own ^ value).bit_count()
            if distance <= radius:
                yield own
            pending += [child for edge, child in children.items() if abs(edge - distance) <= radius]


def spanning_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect the same values as all pairs within ``radius`` would."""
    leader: dict[int, int] = {}

    def find(value: int) -> int:
        while leader[value] != value:
            leader[value] = value = leader[leader[value]]
        return value

    links, tree = [], None
    mask = (1 << 64) - 1
    for value in (v & mask for v in values):
        leader[value] = value
        if tree is None:
            tree = BKTree(value)
            continue
        for other in tree.within(value, radius):
            if (a := find(value)) != (b := find(other)):
                leader[a] = b
                links.append((value, other))
        tree.add(value)
    signed = np.array(links, np.uint64).astype(np.int64).tolist()
    return [tuple(pair) for pair in signed]


def _shard_links(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, members = None, []
        for batch in batches:
            keys = list(zip(batch["blocks"].tolist(), batch["bits"].tolist()))
            values = batch["fp"].tolist()
            links = []
            for key, value in zip(keys, values):
                if key != shard:
                    if len(members) > 1:
                        links += spanning_links(members, radius)
                    shard, members = key, []
                members.append(value)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
        if len(members) > 1:
            yield pd.DataFrame(spanning_links(members, radius), columns=["a", "b"], dtype="int64")
    return run


def fingerprint_links(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints ``fp`` within ``radius`` bits."""
    edges = np.linspace(0, 64, radius + 3).astype(int).tolist()
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    masks = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]
    shards = F.explode(F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                                 for i, m in enumerate(masks)])).alias("s")
    return (fingerprints.select("fp", shards).select("s.blocks", "s.bits", "fp")
            .repartition("blocks", "bits").sortWithinPartitions("blocks", "bits", "fp")
            .mapInPandas(_shard_links(radius), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its fingerprint and group of near copies.

    A group is everything reachable over links of at most ``radius`` differing bits; its id is its
    smallest ``doc_id`` (NULL if it has none).  Texts without words, NULL ones included, have
    fingerprint zero and link like any other.  The row with the smallest id is ``kept``; of
    repeated rows the first stored one.  An empty table gives no rows.
    """
    def fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"file": batch["file"], "row": batch["row"], "doc_id": batch["doc_id"],
                                "fp": [fingerprint(t, shingle_words) for t in batch["text"]]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = (with_row_key(docs.select("doc_id", "text"))
            .select(f"{ROW_KEY}.file", f"{ROW_KEY}.row", F.col("doc_id").cast("string").alias("doc_id"), "text")
            .mapInPandas(fingerprints, "file long, row long, doc_id string, fp long")
            .select(F.struct("file", "row").alias(ROW_KEY), F.col("doc_id").cast(id_type), "fp"))
    rows = cut_lineage(rows)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)
    distinct = cut_lineage(rows.groupBy("fp").agg(F.min(order).alias("first")))
    groups = connected_components(fingerprint_links(distinct.select("fp"), radius))
    member = (distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first", F.coalesce("component", "fp").alias("component")))
    member = cut_lineage(member)
    first = member.groupBy("component").agg(F.min("first").alias("leader"))
    return (rows.join(member.drop("first").join(first, "component"), "fp")
            .select(ROW_KEY, "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                    F.col("leader.doc_id").alias("component_id"),
                    (F.col(f"leader.{ROW_KEY}") == F.col(ROW_KEY)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies."""
    docs = stored_rows(docs)
    return keep_rows(docs, near_duplicates(docs, shingle_words, radius).where("kept"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet")).drop(ROW_KEY, "kept")
