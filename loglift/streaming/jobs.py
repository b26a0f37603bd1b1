"""Structured Streaming jobs over message topics.

Each job is a function from a streaming ``DataFrame`` of broker messages to a
started ``StreamingQuery`` with a checkpoint; the ``(spark, root)`` functions
run a job to completion over the landed ``topic_messages`` table under
``root`` (``trigger(availableNow=True)``, then a restart from the same
checkpoint, which must add nothing) and return what the job wrote, read back.

Sinks are exactly-once: file and table sinks commit through their own metadata
log; ``foreachBatch`` sinks either overwrite a snapshot, append rows keyed by
the batch id (readers keep the latest batch per key), or write each batch as a
load of its own, which a replay replaces.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglift.functions.timefmt import epoch_date
from loglift.jobs.loads import ensure_load_table, feed_path, load, read_back, write_spec_rows
from loglift.jobs.logins import SCENE_LOGINS_SQL, landing_days
from loglift.plans.route import Routed
from loglift.plans.spec import apply_spec
from loglift.plans.specs import RECORD_SPECS, SCENE_LOGINS
from loglift.plans.workspace import scratch_path, scratch_table
from loglift.sources.files import read_landed
from loglift.sources.schemas import RECORD_DDL, SCENE_LINE_DDL
from loglift.streaming.sinks import batch_load_id, stop_after
from loglift.streaming.topics import (
    decode_message,
    json_body,
    message_text,
    parse_messages,
    read_landed_topic,
    split_by_arrival,
)

log = logging.getLogger(__name__)

SCENE_TOPIC = "sg07-scene"
RECORD_TOPIC = "mx3-records"
#: The landed topic table.  As a pattern it matches a single file as well as a folder of files; a file
#: stream refuses the plain path of a single file.
TOPIC_TABLE = "topic_messages.parque[t]"


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def _replay(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    return read_landed_topic(spark, f"{root}/{TOPIC_TABLE}", topics=topics)


def _run_twice(start) -> None:
    """Run a job to the end, then restart it from its checkpoint (which must add nothing)."""
    for _ in range(2):
        run_to_end(start())


# --- tail: key and body as text, printed per micro-batch -------------------------------------------------------

def tail(stream: DataFrame, checkpoint: str | None = None, rows: int = 20) -> StreamingQuery:
    """Print each micro-batch's decoded key and body; returns the running query."""
    writer = decode_message(stream).writeStream.format("console").option("numRows", str(rows))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def tail_to_files(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                  preview_rows: int = 20) -> StreamingQuery:
    """Decoded key and body of every message: each micro-batch is previewed in the log and
    written to its own ``batch=<id>`` folder, which a replayed batch overwrites."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for r in batch.limit(preview_rows).collect():
            log.info("batch %s: %s", batch_id, r)
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        batch.unpersist()

    return (decode_message(stream).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def topic_tail(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    """Every message's key and body as text, from the start of the subscribed topics (all unless ``topics`` lists some)."""
    out, ck = scratch_path(spark, "topic_tail"), scratch_path(spark, "topic_tail_ck")
    run_to_end(tail_to_files(_replay(spark, root, topics), out, ck))
    return spark.read.parquet(out).select("key", "value")


# --- landing: bodies appended to files, exactly once across restarts ----------------------------------------

def land_messages(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append (topic, partition, offset, body text) of every message to Parquet files."""
    rows = stream.select("topic", "partition", "offset", message_text("value").alias("value"))
    return (rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())


def topic_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land message bodies, stop part-way, go on from the checkpoint, and read the landed files back."""
    out, ck = scratch_path(spark, "topic_landing"), scratch_path(spark, "topic_landing_ck")
    topic = split_by_arrival(spark, f"{root}/topic_messages.parquet")
    start = lambda: land_messages(read_landed_topic(spark, topic, max_files_per_trigger=2), out, ck)
    stop_after(start(), 2)
    run_to_end(start())
    return spark.read.parquet(out).select("topic", "partition", "offset", "value")


# --- scene logins as a stream into the login table ---------------------------------------------------------------

def scene_login_stream(stream: DataFrame) -> DataFrame:
    """Scene topic messages shaped by the scene login spec (declared schema, no inference)."""
    return apply_spec(parse_messages(stream, SCENE_LINE_DDL, topic=SCENE_TOPIC), SCENE_LOGINS)


def stream_scene_logins(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append scene logins to a login table that batch loads may write too.

    Every micro-batch is a load of its own in the table, as a landing day is, so a replayed batch replaces its first try.
    """
    spark = stream.sparkSession
    ensure_load_table(spark, SCENE_LOGINS, table)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_spec_rows(batch, SCENE_LOGINS, table, load_id=batch_load_id(batch, batch_id))
        spark.catalog.refreshTable(table)  # for sessions that have read the table before

    return (scene_login_stream(stream).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def streaming_scene_logins(spark: SparkSession, root: str) -> DataFrame:
    """Scene logins streamed into a login table, restarted once; returns the table."""
    table, ck = scratch_table("dwd_user_login_stream"), scratch_path(spark, "scene_logins_ck")
    _run_twice(lambda: stream_scene_logins(_replay(spark, root), table, ck))
    return spark.table(table).select(*[f"`{c}`" for c in SCENE_LOGINS.column_names])


def live_login_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One login table from day folders and the live topic, written in turns; returns the table.

    Half of the landing days are loaded, the stream runs, is stopped and goes on, the other days are loaded, and the
    stream goes on once more.  The topic table is split by arrival time, so that there are several micro-batches.
    """
    table, checkpoint = table or scratch_table("dwd_user_login_live"), scratch_path(spark, "live_logins_ck")
    log_rows, topic = read_landed(spark, feed_path(root, "scene_log")), split_by_arrival(spark, f"{root}/topic_messages.parquet")
    days = landing_days(log_rows)

    def load_days(some: list[str]) -> None:
        for day in some:
            load(log_rows.where(F.col("landing_day") == day), SCENE_LOGINS, table, load_id=f"scene_log/{day}")

    def go_on() -> StreamingQuery:
        return stream_scene_logins(read_landed_topic(spark, topic, max_files_per_trigger=2), table, checkpoint)

    load_days(days[:len(days) // 2])
    stop_after(go_on(), 1)
    stop_after(go_on(), 1)
    load_days(days[len(days) // 2:])
    run_to_end(go_on())
    return read_back(spark, table, SCENE_LOGINS)


# --- four record tables from one stream ---------------------------------------------------------------------------

def stream_record_tables(stream: DataFrame, tables: dict[str, str], checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Route record messages into the four detail tables, one pass per micro-batch.

    In each table a micro-batch is a load of its own, so a batch that failed half-way is written anew, not twice.
    """
    spark = stream.sparkSession
    for spec in RECORD_SPECS:
        ensure_load_table(spark, spec, tables[spec.name])
    records = parse_messages(stream, RECORD_DDL, topic=RECORD_TOPIC)

    def each(batch: DataFrame, batch_id: int) -> None:
        routed = Routed(batch, RECORD_SPECS)
        try:
            for spec in RECORD_SPECS:
                write_spec_rows(routed.table(spec.name), spec, tables[spec.name], load_id=batch_load_id(batch, batch_id))
                spark.catalog.refreshTable(tables[spec.name])
        finally:
            routed.release()

    return (records.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def streaming_record_tables(spark: SparkSession, root: str) -> DataFrame:
    """Record messages streamed into the four tables; returns rows per target."""
    tables = {s.name: scratch_table(s.name + "_stream") for s in RECORD_SPECS}
    ck = scratch_path(spark, "record_tables_ck")
    _run_twice(lambda: stream_record_tables(_replay(spark, root), tables, ck))
    counts = [spark.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("target"), "rows")
              for n, t in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- stateful counts -------------------------------------------------------------------------------------------

def event_type(topic_col: str = "topic", value_col: str = "value") -> F.Column:
    """The event tag of a body: ``event_name`` on the scene topic, ``name`` on the record topic."""
    body = json_body(value_col)
    return (F.when(F.col(topic_col) == SCENE_TOPIC, F.get_json_object(body, "$.event_name"))
             .when(F.col(topic_col) == RECORD_TOPIC, F.get_json_object(body, "$.name")))


def _snapshot_writer(path: str):
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return each


def stream_event_counts(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running message counts per topic and event type; each batch rewrites the (small) snapshot."""
    counts = stream.groupBy("topic", event_type().alias("event_type")).agg(F.count(F.lit(1)).alias("messages"))
    return (counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(path))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def streaming_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Message counts per topic and event type after the stream, restarted once."""
    out, ck = scratch_path(spark, "event_counts"), scratch_path(spark, "event_counts_ck")
    _run_twice(lambda: stream_event_counts(_replay(spark, root), out, ck))
    return spark.read.parquet(out).select("topic", "event_type", "messages")


def _keyed_log_writer(path: str):
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return each


def latest_per_key(log_rows: DataFrame, keys: list[str]) -> DataFrame:
    """From rows appended per batch in update mode, each key's row of the latest batch."""
    vals = [c for c in log_rows.columns if c not in keys and c != "batch_id"]
    latest = log_rows.groupBy(*keys).agg(F.max_by(F.struct(*vals), "batch_id").alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in vals])


def _batch_folders(path: str):
    """Write each micro-batch to its own folder, which a replayed batch overwrites."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return each


def stream_windowed_counts(stream: DataFrame, path: str, checkpoint: str, window: str = "10 minutes",
                           trigger: dict | None = None) -> StreamingQuery:
    """Messages per topic in aligned windows of arrival time, counted within each micro-batch.

    No state is kept between batches, so no message is too late to count; ``window_totals`` adds
    the batches up.
    """
    write = _batch_folders(path)

    def each(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("topic", F.window("timestamp", window).alias("w")).agg(F.count(F.lit(1)).alias("messages"))
              .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages"),
              batch_id)

    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def window_totals(counts: DataFrame) -> DataFrame:
    """Messages per topic and window over all micro-batches that ``stream_windowed_counts`` wrote."""
    return counts.groupBy("topic", "window_start", "window_end").agg(F.sum("messages").alias("messages"))


def streaming_windowed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per topic and ten-minute arrival window, after the stream."""
    out, ck = scratch_path(spark, "windowed_counts"), scratch_path(spark, "windowed_counts_ck")
    _run_twice(lambda: stream_windowed_counts(_replay(spark, root), out, ck))
    return window_totals(spark.read.parquet(out))


def stream_dedup(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per distinct (topic, key, body): copies and the first copy's time, partition and offset."""
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    agg = (stream.groupBy("topic", "key", "value").agg(F.count(F.lit(1)).alias("copies"), first)
                 .select("topic", "key", "value", "copies", F.col("first.timestamp").alias("first_timestamp"),
                         F.col("first.partition").alias("first_partition"),
                         F.col("first.offset").alias("first_offset")))
    return (agg.writeStream.outputMode("update").foreachBatch(_keyed_log_writer(path))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def drop_retries(stream: DataFrame, within: str = "3 days") -> DataFrame:
    """The message stream without producer retries: the first copy of each (topic, key, body) passes.

    State is bounded: a copy is recognised only while the first one is less
    than ``within`` (of arrival time) behind the watermark, which is how long
    producers may retry.  Use this to clean a live stream; ``stream_dedup``
    keeps exact per-message copy counts for the whole stream instead.
    """
    return (stream.withWatermark("timestamp", within)
                  .dropDuplicatesWithinWatermark(["topic", "key", "value"]))


def streaming_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct message after the stream, with its copy count and first copy."""
    out, ck = scratch_path(spark, "dedup"), scratch_path(spark, "dedup_ck")
    _run_twice(lambda: stream_dedup(_replay(spark, root), out, ck))
    return latest_per_key(spark.read.parquet(out), ["topic", "key", "value"]).select(
        "topic", "key", "value", "copies", "first_timestamp", "first_partition", "first_offset")


def stream_active_players(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Distinct (UTC event day, player) pairs of main-scene entries in each micro-batch.

    No state is kept between batches, so late messages count however late they are; a pair may
    come from several batches, which a distinct count over the output evens out.
    """
    lines = parse_messages(stream, SCENE_LINE_DDL, topic=SCENE_TOPIC)
    ms = F.col("event_created_at")
    pairs = (lines.where((F.col("event_name") == "MAIN_SCENE") & F.col("event_payload.userInfo.id").isNotNull()
                         & ms.isNotNull())
             .select(epoch_date(ms, "ms").alias("date_str"), F.col("event_payload.userInfo.id").alias("user_id")))
    write = _batch_folders(path)
    return (pairs.writeStream.foreachBatch(lambda batch, batch_id: write(batch.distinct(), batch_id))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def streaming_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct main-scene players per UTC event day, after the stream."""
    out, ck = scratch_path(spark, "active_users"), scratch_path(spark, "active_users_ck")
    _run_twice(lambda: stream_active_players(_replay(spark, root), out, ck))
    return (spark.read.parquet(out).groupBy("date_str")
                 .agg(F.count_distinct("user_id").alias("active_users")))


# --- per-batch schema discovery -----------------------------------------------------------------------------------

def batch_schema(batch: DataFrame, column: str = "value") -> str | None:
    """The JSON schema of a batch's bodies, inferred by Spark, as DDL; None for an empty batch."""
    inferred = batch.select(F.schema_of_variant_agg(F.try_parse_json(json_body(column))).alias("s")).first()
    text = inferred["s"] if inferred else None
    if not text or not text.startswith("OBJECT<"):
        return None
    return text.replace("OBJECT<", "STRUCT<")


def stream_json_preview(stream: DataFrame, path: str, checkpoint: str, rows: int = 10,
                        trigger: dict | None = None) -> StreamingQuery:
    """Parse every micro-batch with the schema inferred from that batch and keep ten rows of it."""
    def each(batch: DataFrame, batch_id: int) -> None:
        ddl = batch_schema(batch)
        if ddl is None:
            return
        parsed = batch.select(F.from_json(json_body("value"), ddl).alias("r")).where(F.col("r").isNotNull())
        sample = parsed.limit(rows).select(F.lit(batch_id).cast("long").alias("batch_id"),
                                           F.lit(ddl).alias("schema"), F.to_json("r").alias("row"))
        for r in sample.collect():
            log.info("batch %s: %s", batch_id, r["row"])
        sample.write.mode("append").parquet(path)

    return (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def topic_json_preview(spark: SparkSession, root: str) -> DataFrame:
    """Ten parsed rows per micro-batch, each batch parsed with its own inferred schema."""
    out, ck = scratch_path(spark, "json_preview"), scratch_path(spark, "json_preview_ck")
    run_to_end(stream_json_preview(read_landed_topic(spark, f"{root}/{TOPIC_TABLE}"), out, ck))
    return spark.read.parquet(out)



# --- equivalent SQL (DuckDB dialect) over the landed topic_messages table ---------------------------------------

_BODIES = """
WITH m AS (SELECT *, try(decode(value)) AS body FROM topic_messages),
j AS (SELECT *, CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' THEN body END AS obj FROM m)
"""

# Scene logins parsed from the scene topic.
STREAMING_SCENE_LOGINS_SQL = _BODIES + """
, s AS (SELECT json_extract_string(obj, '$.event_name') AS event_name,
               TRY_CAST(json_extract(obj, '$.event_created_at') AS BIGINT) AS event_created_at,
               json_extract_string(obj, '$.tracking_id') AS tracking_id,
               TRY_CAST(json_extract(obj, '$.event_payload.userInfo.id') AS BIGINT) AS id,
               json_extract_string(obj, '$.event_payload.userInfo.name') AS name,
               TRY_CAST(json_extract(obj, '$.event_payload.userInfo.rank_lev') AS BIGINT) AS rank_lev,
               TRY_CAST(json_extract(obj, '$.event_payload.userInfo.accLoginTime') AS BIGINT) AS acc
        FROM j WHERE topic = 'sg07-scene' AND obj IS NOT NULL)
SELECT tracking_id AS game_id, id AS user_id, name AS user_name, rank_lev AS rank_level, acc AS login_duration,
       strftime(make_timestamp((event_created_at // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS time_str,
       strftime(make_timestamp((event_created_at // 1000) * 1000000), '%Y-%m-%d') AS date_str
FROM s WHERE event_name = 'MAIN_SCENE'
"""

# Equivalent SQL of the table that day folders and the stream fill together.
LIVE_LOGIN_TABLE_SQL = f"({SCENE_LOGINS_SQL}) UNION ALL ({STREAMING_SCENE_LOGINS_SQL})"

# Rows routed to each record table from the record topic.
STREAMING_RECORD_TABLES_SQL = _BODIES + """
, t(target, tag) AS (VALUES ('level_progress', 'BurPointRecord'), ('custom_events', 'CustomReport'),
                            ('device_logins', 'LoginRecord'), ('item_purchases', 'ComsumeReport'))
SELECT t.target, count(j.obj) AS rows
FROM t LEFT JOIN j ON j.topic = 'mx3-records' AND j.obj IS NOT NULL AND json_extract_string(j.obj, '$.name') = t.tag
GROUP BY t.target
"""

# Messages per topic and event tag.
STREAMING_EVENT_COUNTS_SQL = _BODIES + """
SELECT topic,
       CASE WHEN topic = 'sg07-scene' THEN json_extract_string(obj, '$.event_name')
            WHEN topic = 'mx3-records' THEN json_extract_string(obj, '$.name') END AS event_type,
       count(*) AS messages
FROM j GROUP BY ALL
"""

# Messages per topic and ten-minute arrival window.
STREAMING_WINDOWED_COUNTS_SQL = """
SELECT topic, time_bucket(INTERVAL 10 MINUTES, "timestamp") AS window_start,
       time_bucket(INTERVAL 10 MINUTES, "timestamp") + INTERVAL 10 MINUTES AS window_end, count(*) AS messages
FROM topic_messages GROUP BY ALL
"""

# Distinct messages with copy counts and their first copy.
STREAMING_DEDUP_SQL = """
SELECT topic, "key", "value", count(*) AS copies, min("timestamp") AS first_timestamp,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM topic_messages GROUP BY topic, "key", "value"
"""

# Distinct main-scene players per UTC event day, from the scene topic.
STREAMING_ACTIVE_USERS_SQL = _BODIES + """
, s AS (SELECT TRY_CAST(json_extract(obj, '$.event_created_at') AS BIGINT) AS ms,
               TRY_CAST(json_extract(obj, '$.event_payload.userInfo.id') AS BIGINT) AS id
        FROM j WHERE topic = 'sg07-scene' AND obj IS NOT NULL AND json_extract_string(obj, '$.event_name') = 'MAIN_SCENE')
SELECT strftime(make_timestamp((ms // 1000) * 1000000), '%Y-%m-%d') AS date_str, count(DISTINCT id) AS active_users
FROM s WHERE ms IS NOT NULL AND id IS NOT NULL GROUP BY 1
"""
