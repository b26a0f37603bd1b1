"""Benchmark decontamination as a prefix-filtered set join, in built-in expressions only.

Every benchmark item is cut into windows of consecutive words.  A document contains a window only
if it contains all of its words, so one necessary word per window suffices as its join prefix: the
one that is rarest in the documents.  Joining document words to these gives few candidates; the
word's offset in the window fixes where the window would start, positional and length bounds
discard what does not fit, and the remaining candidates are compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglift.llm.text import ROW_KEY, keep_rows, stored_rows, with_row_key, words
from loglift.plans.workspace import cut_lineage

#: Words of benchmark windows that one broadcast may carry; larger benchmarks are joined in blocks.
BROADCAST_WORDS = 2_000_000


def _blocks(table: DataFrame, weight: int, key: str) -> list[DataFrame]:
    """``table`` split by ``key`` so that each part is small enough to broadcast."""
    count = -(-weight // BROADCAST_WORDS) or 1
    if count == 1:
        return [F.broadcast(table)]
    return [F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(count)) == i)) for i in range(count)]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Per row of ``docs``: how many of its words lie in a window of a benchmark item, and which items.

    A window is ``window_words`` consecutive words of an item, or the whole item if it has fewer.
    NULL and wordless texts hit nothing; repeated items count once per ``item_id``; items without an
    id mark words but are not listed.  Returns ``row_key``, ``doc_id``, ``n_words``, ``n_hit`` and ``items``
    (ids as sorted strings).
    """
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w"))
             .where(F.size("w") > 0))
    size = F.least(F.size("w"), F.lit(window_words))
    windows = cut_lineage(
        items.select("item_id", size.alias("size"), "w",
                     F.explode(F.sequence(F.lit(1), F.size("w") - size + 1)).alias("start"))
        .select("item_id", F.slice("w", F.col("start"), F.col("size")).alias("window"))
        .groupBy("window").agg(F.collect_set("item_id").alias("item_ids")))
    weight = windows.agg(F.coalesce(F.sum(F.size("window")), F.lit(0))).first()[0]
    texts = (with_row_key(docs.select("doc_id", "text"))
             .select(ROW_KEY, "doc_id", words(F.col("text")).alias("w")))

    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    seen = texts.select(F.explode("w").alias("word"))
    frequency = cut_lineage(reduce(DataFrame.union, [
        seen.join(part, "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        for part in _blocks(vocabulary, weight, "word")]))
    rank = Window.partitionBy("window").orderBy(F.coalesce("n", F.lit(0)), "word", "offset")
    prefixes = cut_lineage(
        windows.select("window", "item_ids", F.posexplode("window").alias("offset", "word"))
        .join(frequency, "word", "left").withColumn("rank", F.row_number().over(rank))
        .where("rank = 1").select("word", "offset", "window", "item_ids"))

    places = texts.select(ROW_KEY, "w", F.posexplode("w").alias("at", "word"))
    start = F.col("at") - F.col("offset")
    found = reduce(DataFrame.union, [
        places.join(part, "word")
        .where((start >= 0) & (start + F.size("window") <= F.size("w")))
        .where(F.slice("w", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
        .select(ROW_KEY, start.alias("start"), (start + F.size("window")).alias("end"), "item_ids")
        for part in _blocks(prefixes, weight, "word")])
    # Windows are merged from left to right: each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda so_far, span: F.struct(
            F.greatest(so_far["end"], span["end"]).alias("end"),
            (so_far["n"] + F.greatest(span["end"] - F.greatest(so_far["end"], span["start"]), F.lit(0))).alias("n")),
        lambda so_far: so_far["n"])
    hits = (found.groupBy(ROW_KEY)
            .agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("item_ids").alias("ids"))
            .select(ROW_KEY, covered.alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("ids"))).alias("items")))
    return (texts.select(ROW_KEY, "doc_id", F.size("w").cast("long").alias("n_words")).join(hits, ROW_KEY, "left")
            .select(ROW_KEY, "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a window of a benchmark item."""
    docs = stored_rows(docs)
    return keep_rows(docs, benchmark_hits(docs, benchmark).where("n_hit = 0"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document comes from the benchmark."""
    hits = benchmark_hits(spark.read.parquet(f"{root}/documents.parquet"),
                          spark.read.parquet(f"{root}/benchmark.parquet"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))
