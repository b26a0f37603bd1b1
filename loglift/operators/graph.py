"""Connected components of a bipartite entity-resource graph, by label propagation with shortcuts.

Entities (accounts) are linked through shared resources (devices, addresses).
Each entity starts labelled with its own id.  Every round, a resource takes the
smallest label of its entities, and an entity and the entity that it is labelled
with take the smallest label of its resources; then every entity takes the label
of the one that it is labelled with.  So labels jump ahead instead of moving one
link at a time, and long chains settle in few rounds.  When no label changes, each
label is the smallest entity id of its component.

Every round is a few joins and grouped ``min`` aggregations, which combine
map-side, so a resource shared by very many entities is reduced before the
shuffle; AQE splits the skewed join partition of such a resource.  The labels
are checkpointed to shared storage each round, which keeps the plan short and
lets a round restart from the last checkpoint after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglift.plans.workspace import cut_lineage


def bipartite_components(links: DataFrame, entity: str = "entity", resource: str = "resource") -> DataFrame:
    """``(entity, component)`` for every entity in ``links``; component = smallest entity id.

    ``links`` holds one row per (entity, resource) pair; entity ids must be orderable.
    """
    edges = cut_lineage(links.select(F.col(entity).alias("e"), F.col(resource).alias("r")).distinct())
    labels = cut_lineage(edges.select("e").distinct().withColumn("label", F.col("e")))
    changed = True
    while changed:  # labels only ever get smaller, so this ends
        smallest = edges.join(labels, "e").groupBy("r").agg(F.min("label").alias("offer"))
        offers = edges.join(smallest, "r").groupBy("e").agg(F.min("offer").alias("offer"))
        own = labels.join(offers, "e").select("e", "label", "offer")
        offers = own.select("e", "offer").union(own.select(F.col("label").alias("e"), "offer")).groupBy("e").agg(F.min("offer").alias("offer"))
        hooked = cut_lineage(labels.join(offers, "e").select("e", F.col("label").alias("before"), F.least("label", "offer").alias("label")))
        ahead = hooked.select(F.col("e").alias("label"), F.col("label").alias("next"))
        labels = cut_lineage(hooked.join(ahead, "label").select("e", F.col("next").alias("label"), (F.col("next") < F.col("before")).alias("moved")))
        changed = not labels.where("moved").isEmpty()
        labels = labels.drop("moved")
    return labels.select(F.col("e").alias(entity), F.col("label").alias("component"))


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an undirected graph; component = smallest node reachable.

    Alternates two steps until the links stand still: each node hands its larger neighbours
    (large star), then its smaller ones (small star), to the smallest neighbour it knows.  A long
    chain folds onto its smallest node in few rounds, because every round shortens all paths at
    once.  Links are checkpointed each round.
    """
    a, b = F.col(left), F.col(right)
    edges = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while (now := _edge_state(edges)) != state:
        state = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        stars = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        stars = cut_lineage(stars)
        smallest = stars.groupBy("u").agg(F.min("v").alias("m"))
        joined = stars.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(joined.union(smallest.select("u", F.col("m").alias("v"))).distinct())
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _edge_state(edges: DataFrame) -> tuple:
    """A fingerprint of the set of links, equal for equal sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
