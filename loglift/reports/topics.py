"""Reports over message topics: traffic concentration and the JSON fields each topic carries."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.jobs.loads import feed_path
from loglift.plans.workspace import cut_lineage
from loglift.sources.files import read_landed
from loglift.streaming.topics import json_body, message_text


def topic_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, feed_path(root, "topic_messages"))


def heavy_hitters_of(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys with more than ``share`` of their topic's messages, with exact counts.

    Counting is a grouped aggregation (combined map-side); the per-topic totals
    are one row per topic, which AQE broadcasts after measuring them.
    """
    keyed = messages.select("topic", message_text("key").alias("key"))
    totals = keyed.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    counts = keyed.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("messages_estimate"))
    return (counts.join(totals, "topic")
                  .where(F.col("messages_estimate") > F.col("n") * F.lit(share))
                  .select("topic", "key", "messages_estimate"))


def heavy_hitter_keys(spark: SparkSession, root: str) -> DataFrame:
    """Message keys carrying more than 1% of their topic's traffic."""
    return heavy_hitters_of(topic_messages(spark, root))


HEAVY_HITTER_KEYS_SQL = """
WITH k AS (SELECT topic, try(decode("key")) AS key FROM topic_messages),
n AS (SELECT topic, count(*) AS n FROM k GROUP BY topic)
SELECT k.topic, k.key, count(*) AS messages_estimate
FROM k JOIN n ON k.topic = n.topic WHERE k.key IS NOT NULL
GROUP BY k.topic, k.key, n.n HAVING count(*) > 0.01 * n.n
"""


def wilson_bounds(hits: Column, total: Column, z: float = 1.96) -> tuple[Column, Column]:
    """Bounds of the Wilson score interval of a share; exactly 0 without hits, and 1 if all are hits."""
    share, spread = hits / total, z * z / total
    middle, reach = share + spread / 2, z * F.sqrt(share * (1 - share) / total + spread / (4 * total))
    return (F.when(hits == 0, 0.0).otherwise((middle - reach) / (1 + spread)),
            F.when(hits == total, 1.0).otherwise((middle + reach) / (1 + spread)))


def conversion_of(players: DataFrame) -> DataFrame:
    """Share of buyers per test group, from rows (ab_group, user_id, bought) of which a player may have many."""
    each = players.groupBy("ab_group", "user_id").agg(F.max("bought").alias("bought"))
    groups = each.groupBy("ab_group").agg(F.count("*").alias("players"), F.count_if("bought").alias("buyers"))
    low, high = wilson_bounds(F.col("buyers"), F.col("players"))
    return groups.withColumns({"conversion": F.col("buyers") / F.col("players"), "conversion_low": low, "conversion_high": high})


def experiment_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Buyers among the players of each test group of the running experiment, with the share's uncertainty."""
    bodies = topic_messages(spark, root).where("topic = 'mx3-records'").select(json_body("value").alias("body"))
    record = F.from_json("body", "name string, value struct<abGroup: string, userID: string>")
    rows = bodies.where("body IS NOT NULL").select(record.alias("r")).where("r.value.abGroup IS NOT NULL AND r.value.userID IS NOT NULL")
    return conversion_of(rows.select(F.col("r.value.abGroup").alias("ab_group"), F.col("r.value.userID").alias("user_id"),
                                     F.coalesce(F.col("r.name") == "ComsumeReport", F.lit(False)).alias("bought")))


EXPERIMENT_CONVERSION_SQL = """
WITH m AS (SELECT try(decode(value)) AS body FROM topic_messages WHERE topic = 'mx3-records'),
j AS (SELECT CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' THEN body END AS body FROM m),
p AS (SELECT json_extract_string(body, '$.value.abGroup') AS ab_group, json_extract_string(body, '$.value.userID') AS user_id,
             coalesce(json_extract_string(body, '$.name') = 'ComsumeReport', false) AS bought FROM j),
g AS (SELECT ab_group, count(DISTINCT user_id) AS n, count(DISTINCT user_id) FILTER (bought) AS b
      FROM p WHERE ab_group IS NOT NULL AND user_id IS NOT NULL GROUP BY ab_group),
w AS (SELECT *, b / n AS p, 1.96 * 1.96 AS zz FROM g)
SELECT ab_group, n AS players, b AS buyers, p AS conversion,
       CASE WHEN b = 0 THEN 0.0 ELSE (p + zz / (2 * n) - 1.96 * sqrt(p * (1 - p) / n + zz / (4 * n * n))) / (1 + zz / n) END AS conversion_low,
       CASE WHEN b = n THEN 1.0 ELSE (p + zz / (2 * n) + 1.96 * sqrt(p * (1 - p) / n + zz / (4 * n * n))) / (1 + zz / n) END AS conversion_high
FROM w
"""


def json_kind(schema_text: Column) -> Column:
    """JSON type name of a value from its variant schema text."""
    return (F.when(schema_text.startswith("ARRAY"), F.lit("array"))
             .when(schema_text == "STRING", F.lit("string"))
             .when(schema_text == "BOOLEAN", F.lit("boolean"))
             .when(schema_text == "VOID", F.lit("null"))
             .otherwise(F.lit("number")))


def leaf_fields(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """One row per message and JSON leaf: (topic, partition, offset, timestamp, field_path, json_type).

    Objects are opened one level per pass with ``variant_explode``.  Each
    level's nested objects are persisted, so every message is parsed once and
    each pass reads only the objects found one level up; the loop ends when a
    level holds no object.  Returns the leaves and the persisted levels, which
    the caller releases once the leaves are consumed.
    """
    spark = messages.sparkSession
    ids = ["topic", "partition", "offset", "timestamp"]
    level = (messages.select(*ids, F.try_parse_json(json_body("value")).alias("v"))
                     .where(F.schema_of_variant("v").startswith("OBJECT"))
                     .withColumn("prefix", F.lit(None).cast("string"))
                     .persist(StorageLevel.MEMORY_AND_DISK))
    cached = [level]
    leaves = None
    while True:
        opened = level.lateralJoin(spark.tvf.variant_explode(F.col("v").outer()))
        opened = opened.select(
            *ids, F.when(F.col("prefix").isNull(), F.col("key"))
                   .otherwise(F.concat(F.col("prefix"), F.lit("."), F.col("key"))).alias("path"),
            F.col("value"), F.schema_of_variant("value").alias("kind"))
        found = opened.where(~F.col("kind").startswith("OBJECT")).select(
            *ids, F.col("path").alias("field_path"), json_kind(F.col("kind")).alias("json_type"))
        leaves = found if leaves is None else leaves.unionByName(found)
        level = (opened.where(F.col("kind").startswith("OBJECT"))
                       .select(*ids, F.col("value").alias("v"), F.col("path").alias("prefix"))
                       .persist(StorageLevel.MEMORY_AND_DISK))
        cached.append(level)
        if level.limit(1).count() == 0:
            break
    return leaves, cached


def topic_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, every JSON leaf path and type seen, in how many messages, and first seen when.

    The result (one row per topic, path and type) is written to the
    checkpoint folder before the per-level caches are released.
    """
    leaves, cached = leaf_fields(topic_messages(spark, root))
    try:
        per_message = leaves.groupBy("topic", "partition", "offset", "field_path", "json_type").agg(
            F.min("timestamp").alias("ts"))
        profile = per_message.groupBy("topic", "field_path", "json_type").agg(
            F.count(F.lit(1)).alias("messages"), F.min("ts").alias("first_seen"))
        return cut_lineage(profile)
    finally:
        for df in cached:
            df.unpersist()
