"""Chat formatting: root-to-leaf paths of reply trees, each written as one training conversation.

Paths are enumerated by self-joins that double their reach each time, so a thread of a thousand
replies takes about twenty joins of narrow id pairs; texts are joined once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglift.plans.workspace import cut_lineage

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Give every ``<|``, ``<_|``, ``<__|`` ... one more underscore, so that no text holds a control string."""
    return F.regexp_replace(text, r"<(_*)\|", r"<_$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<_(_*)\|", r"<$1|")


def reply_paths(nodes: DataFrame) -> DataFrame:
    """``(leaf, node, height)`` for every node between a leaf and its root; a leaf has height 0.

    ``nodes`` has unique ``node`` ids and their ``parent``; a NULL or unknown parent makes a root.
    Replies that form a circle have no root and raise ``ValueError``.
    """
    ids = nodes.select("node")
    step = cut_lineage(nodes.where("parent IS NOT NULL").select("node", F.col("parent").alias("up"))
                       .join(ids.withColumnRenamed("node", "up"), "up", "left_semi").select("node", "up"))
    longest = step.count().bit_length()
    leaves = ids.join(step.select(F.col("up").alias("node")), "node", "left_anti")
    jumps = []
    while not step.isEmpty():
        if len(jumps) > longest:
            raise ValueError("replies form a circle")
        jumps.append(step)
        further = step.select(F.col("node").alias("up"), F.col("up").alias("top"))
        step = cut_lineage(step.join(further, "up").select("node", F.col("top").alias("up")))
    paths = leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).alias("height"))
    for k in reversed(range(len(jumps))):
        paths = cut_lineage(paths.union(
            paths.join(jumps[k], "node").select("leaf", "up", F.col("height") + F.lit(1 << k))))
    return paths


def format_replies(nodes: DataFrame, branches: int | None = None) -> DataFrame:
    """One formatted conversation per root-to-leaf path.

    ``nodes``: ``node``, ``parent``, ``score``, ``role``, ``text``.  The paths of a root are ranked by their
    summed score (NULL counts as 0, ties go to the smaller leaf id); ``branches`` keeps only the best
    ones.  NULL roles and texts are empty.  Returns ``root``, ``leaf``, ``branch`` (rank from 1),
    ``formatted`` and ``loss``: the start (from 1) and length of each assistant text in ``formatted``.
    """
    paths = reply_paths(nodes)
    ranked = (paths.join(nodes.select("node", "score"), "node").groupBy("leaf")
              .agg(F.max_by("node", "height").alias("root"), F.sum(F.coalesce("score", F.lit(0.0))).alias("score"))
              .withColumn("branch", F.row_number().over(
                  Window.partitionBy("root").orderBy(F.desc("score"), "leaf"))))
    if branches is not None:
        ranked = ranked.where(F.col("branch") <= branches)
    role, body = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    turns = (nodes.select("node", (role == "assistant").alias("learned"), body.alias("body"),
                          F.concat(F.lit(OPEN), F.url_encode(role), F.lit("\n")).alias("head")))
    size = F.length("head") + F.length("body") + len(CLOSE)
    in_order = Window.partitionBy("leaf").orderBy(F.desc("height"))
    placed = (paths.join(ranked.select("leaf", "root", "branch"), "leaf").join(turns, "node")
              .withColumn("end", F.sum(size).over(in_order)))
    segment = F.struct(F.col("end"), F.concat("head", "body", F.lit(CLOSE)).alias("part"), "learned",
                       (F.col("end") - len(CLOSE) - F.length("body") + 1).cast("int").alias("start"),
                       F.length("body").alias("length"))
    return (placed.groupBy("leaf", "root", "branch").agg(F.array_sort(F.collect_list(segment)).alias("s"))
            .select("root", "leaf", "branch", F.array_join("s.part", "").alias("formatted"),
                    F.transform(F.filter("s", lambda s: s["learned"]),
                                lambda s: F.struct(s["start"], s["length"])).alias("loss")))


def conversation_nodes(conversations: DataFrame) -> DataFrame:
    """Flat conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees with a single branch.

    Rows with equal turns, repeated rows included, follow each other by role and text; rows
    without a ``conv_id`` form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    name = lambda at: F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("none")), at.cast("string"))
    at = F.col("at")
    return (conversations.select("conv_id", "turn", "role", "text").withColumn("at", F.row_number().over(order))
            .select("conv_id", name(at).alias("node"), F.when(at > 1, name(at - 1)).alias("parent"),
                    F.lit(0.0).alias("score"), "role", "text"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``(role, text)`` structs, as they were before formatting."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        F.url_decode(F.regexp_extract(part, r"\A<\|im_start\|>([^\n]*)\n", 1)).alias("role"),
        unescape(F.regexp_replace(part, r"\A<\|im_start\|>[^\n]*\n", "")).alias("text")))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation's size and digests, read back from its formatted text and loss mask."""
    nodes = cut_lineage(conversation_nodes(conversations))
    done = format_replies(nodes).join(nodes.select("conv_id", F.col("node").alias("root")), "root")
    learned = F.array_join(F.transform("loss", lambda s: unescape(
        F.substr(F.col("formatted"), s["start"], s["length"]))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (done.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
