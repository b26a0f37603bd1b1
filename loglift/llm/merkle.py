"""A manifest that proves each document's place in a dataset: Merkle trees kept as strings of digests.

Documents are the leaves of one tree per source; the roots of these trees, ordered by source, are the leaves
of the dataset's tree.  Every three neighbours have one parent.  Leaves travel in aligned blocks, and a block
keeps each of its levels as one string of digests: fixed-width substrings of a level are hashed to give
the level above, and what flanks a node in its run of three is its siblings.  Blocks end in one digest each,
which are the leaves of the next round, so no task ever holds more than a block of a tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglift.llm.places import stored, with_places

#: Children of a node, and hexadecimal digits of a digest.
FAN, WIDTH = 3, 64
#: Levels that a block covers.
HEIGHT = 6
BLOCK = FAN ** HEIGHT

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_PATH = "array<struct<left: string, right: string>>"


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 over the fields, each ``-`` if NULL, else its length in bytes, a colon and its text."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with the given siblings."""
    return F.aggregate(siblings, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` (part, place, total, digest, item) in aligned blocks, with every level and the digest on top."""
    order = F.array_sort(F.collect_list(F.struct("place", "digest", "item")))
    blocks = nodes.groupBy("part", (F.col("place") / BLOCK).cast("long").alias("block")).agg(
        F.first("total").alias("total"), order.alias("nodes"))
    blocks = blocks.select("part", "block", "total", F.col("nodes.item").alias("items"),
                           F.array_join("nodes.digest", "").cast("binary").alias("level0"))
    for height in range(HEIGHT):
        below, run = F.col(f"level{height}"), FAN * WIDTH
        runs = F.sequence(F.lit(0), ((F.octet_length(below) - 1) / run).cast("int"))
        parents = F.transform(runs, lambda i: F.sha2(F.substring(below, i * run + 1, F.lit(run)), 256))
        blocks = blocks.withColumn(f"level{height + 1}", F.when(
            F.col("total") > FAN ** height, F.array_join(parents, "").cast("binary")))
    top = F.coalesce(*[F.col(f"level{height}") for height in range(HEIGHT, -1, -1)])
    return stored(blocks.withColumn("top", top.cast("string")), "blocks")


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each round, from the leaves up, and the top (part, round, digest) of each tree."""
    rounds, largest = [], nodes.agg(F.max("total")).first()[0] or 0
    while not rounds or largest > 1:
        rounds.append(_blocks(nodes))
        nodes = rounds[-1].where(F.col("total") > BLOCK).select(
            "part", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"),
            F.col("top").alias("digest"), F.lit(None).cast("string").alias("item"))
        largest = -(-largest // BLOCK)
    tops = [blocks.where(F.col("total") <= BLOCK).select("part", F.lit(number).alias("round"), F.col("top").alias("digest"))
            for number, blocks in enumerate(rounds)]
    return rounds, _stacked(tops)


def _stacked(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def _siblings() -> Column:
    """What flanks the node ``at`` of a block and its ancestors in their runs, level by level."""
    sides = []
    for height in range(HEIGHT):
        level, node = F.col(f"level{height}"), (F.col("at") / FAN ** height).cast("int")
        before = node % FAN
        left = F.substring(level, (node - before) * WIDTH + 1, before * WIDTH)
        right = F.substring(level, (node + 1) * WIDTH + 1, (FAN - 1 - before) * WIDTH)
        sides.append(F.when(F.col("total") > FAN ** height,
                            F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))))
    return F.array_compact(F.array(*sides))


def _proved(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves (item, digest) with their siblings up to the path of ``tops`` (part, round, path, about)."""
    above = None
    for number in reversed(range(len(rounds))):
        ends = tops.where(F.col("round") == number).select("part", F.lit(0).cast("long").alias("block"), "path", "about")
        if above is not None:
            ends = ends.unionByName(above.select("part", F.col("place").alias("block"), "path", "about"))
        # What comes from above is larger than the blocks that it is read from; it is not for a broadcast.
        nodes = rounds[number].join(ends.hint("merge"), ["part", "block"]).select("*", F.posexplode("items").alias("at", "item"))
        above = nodes.select("part", (F.col("block") * BLOCK + F.col("at")).alias("place"), "item",
                             F.substring("level0", F.col("at") * WIDTH + 1, F.lit(WIDTH)).cast("string").alias("digest"),
                             F.concat(_siblings(), "path").alias("path"), "about")
    return above


def dataset_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """One row per document: its digest, its way to the root, and whether another copy of it leads there too.

    ``docs`` has the columns ``FIELDS``; others take no part.  ``received`` is a struct of the same fields as another
    copy of the dataset holds them, the row itself if None.  Returns ``doc_id``, ``leaf``, ``subroot`` (of the
    source's tree), ``root``, ``siblings`` (from the leaf up), ``proof_sha256`` (of all siblings in a row),
    ``folded_root`` (from the received copy) and ``verified``.  NULL differs from an empty text; a NULL source is a
    source of its own and comes first; rows that repeat an id are ordered by digest.  No rows give no rows.
    """
    leaf = row_digest([F.col(c) for c in FIELDS])
    copy = leaf if received is None else row_digest([received[c] for c in FIELDS])
    leaves = stored(docs.select(F.struct("source").alias("part"), "doc_id", leaf.alias("digest"), copy.alias("copy")),
                    "leaves")
    placed = with_places(leaves, "part", ["doc_id", "digest"])
    rounds, subroots = _grow(placed.withColumn("item", F.struct("doc_id", "copy")))

    sources = with_places(subroots.select(F.struct(F.lit(0).alias("dataset")).alias("part"), F.col("part").alias("source"),
                                          F.struct("part", "round").alias("item"), "digest"), "part", ["source"])
    source_rounds, roots = _grow(sources)
    ends = _proved(source_rounds, roots.select("part", "round", F.array().cast(_PATH).alias("path"),
                                               F.col("digest").alias("about")))
    ends = ends.select("item.part", "item.round", "path", F.struct(F.col("digest").alias("subroot"),
                                                                   F.col("about").alias("root")).alias("about"))
    proved = _proved(rounds, ends)
    row = F.array_join(F.transform("path", lambda side: F.concat(side["left"], side["right"])), "")
    return proved.select(
        "item.doc_id", F.col("digest").alias("leaf"), "about.subroot", "about.root", F.col("path").alias("siblings"),
        F.sha2(row, 256).alias("proof_sha256"), folded(F.col("item.copy"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
