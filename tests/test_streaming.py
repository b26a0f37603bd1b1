"""Streaming jobs: stream equals batch, and a restart from the checkpoint loses and repeats nothing.

The broker is replaced by Parquet files with the broker's columns; files are
added between two runs of the same query, which is how a stop and restart
looks to the checkpoint.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import oracle
import pytest
from pyspark.sql import functions as F

from loglift.jobs.loads import load
from loglift.plans.specs import SCENE_LOGINS
from loglift.plans.workspace import scratch_table
from loglift.streaming import jobs
from loglift.streaming.topics import read_landed_topic


@pytest.fixture(scope="module")
def split_topic(spark, sf_dir):
    """The topic table as four files, two landed before the first run and two after it."""
    base = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    src = os.path.join(base, "all")
    spark.read.parquet(os.path.join(sf_dir, "topic_messages.parquet")).repartition(4).write.parquet(src)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    return base, src, files


def _feed(split_topic, name):
    base, src, files = split_topic
    folder = os.path.join(base, name)
    os.makedirs(folder)
    return folder, src, files


def _land(src, folder, files):
    for f in files:
        shutil.copy(os.path.join(src, f), os.path.join(folder, f))


def test_landing_is_exactly_once_across_restart(spark, split_topic, duck):
    folder, src, files = _feed(split_topic, "landing")
    out, ck = os.path.join(folder + "_out"), os.path.join(folder + "_ck")
    _land(src, folder, files[:2])
    jobs.run_to_end(jobs.land_messages(read_landed_topic(spark, folder, max_files_per_trigger=1), out, ck))
    _land(src, folder, files[2:])
    jobs.run_to_end(jobs.land_messages(read_landed_topic(spark, folder, max_files_per_trigger=1), out, ck))
    jobs.run_to_end(jobs.land_messages(read_landed_topic(spark, folder, max_files_per_trigger=1), out, ck))
    landed = spark.read.parquet(out)
    total = duck.execute("SELECT count(*) FROM topic_messages").fetchone()[0]
    assert landed.count() == total
    assert landed.select("topic", "partition", "offset").distinct().count() == total


def test_streamed_scene_logins_equal_batch(spark, split_topic, duck):
    folder, src, files = _feed(split_topic, "scene")
    table, ck = scratch_table("stream_logins"), folder + "_ck"
    _land(src, folder, files[:1])
    jobs.run_to_end(jobs.stream_scene_logins(read_landed_topic(spark, folder, max_files_per_trigger=1), table, ck))
    _land(src, folder, files[1:])
    for _ in range(2):
        jobs.run_to_end(jobs.stream_scene_logins(read_landed_topic(spark, folder, max_files_per_trigger=1), table, ck))
    cols = ["game_id", "user_id", "user_name", "rank_level", "login_duration", "time_str", "date_str"]
    oracle.assert_same_rows(spark.table(table).select(*cols), duck, jobs.STREAMING_SCENE_LOGINS_SQL)


def test_event_counts_resume_without_recounting(spark, split_topic, duck):
    folder, src, files = _feed(split_topic, "counts")
    out, ck = folder + "_out", folder + "_ck"
    _land(src, folder, files[:2])
    jobs.run_to_end(jobs.stream_event_counts(read_landed_topic(spark, folder, max_files_per_trigger=1), out, ck))
    _land(src, folder, files[2:])
    jobs.run_to_end(jobs.stream_event_counts(read_landed_topic(spark, folder, max_files_per_trigger=1), out, ck))
    oracle.assert_same_rows(spark.read.parquet(out).select("topic", "event_type", "messages"), duck,
                            jobs.STREAMING_EVENT_COUNTS_SQL)


def test_dedup_and_windows_over_several_batches(spark, split_topic, duck):
    folder, src, files = _feed(split_topic, "dedup")
    _land(src, folder, files)
    dd_out, dd_ck, w_out, w_ck = (folder + s for s in ("_d", "_dc", "_w", "_wc"))
    jobs.run_to_end(jobs.stream_dedup(read_landed_topic(spark, folder, max_files_per_trigger=1), dd_out, dd_ck))
    jobs.run_to_end(jobs.stream_windowed_counts(read_landed_topic(spark, folder, max_files_per_trigger=1), w_out,
                                                w_ck))
    dedup = jobs.latest_per_key(spark.read.parquet(dd_out), ["topic", "key", "value"]).select(
        "topic", "key", "value", "copies", "first_timestamp", "first_partition", "first_offset")
    oracle.assert_same_rows(dedup, duck, jobs.STREAMING_DEDUP_SQL)
    oracle.assert_same_rows(jobs.window_totals(spark.read.parquet(w_out)), duck, jobs.STREAMING_WINDOWED_COUNTS_SQL)


def _forget_last_commit(checkpoint):
    """Leave the checkpoint as a crash does that comes after a batch was written and before it was noted as done."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))


def test_record_tables_take_a_replayed_batch_once(spark, split_topic, duck):
    folder, src, files = _feed(split_topic, "records")
    _land(src, folder, files)
    tables = {s: scratch_table(s) for s in ("level_progress", "custom_events", "device_logins", "item_purchases")}
    ck = folder + "_ck"
    start = lambda: jobs.stream_record_tables(read_landed_topic(spark, folder, max_files_per_trigger=2), tables, ck)
    want = dict(duck.execute(jobs.STREAMING_RECORD_TABLES_SQL).fetchall())
    for _ in range(2):
        jobs.run_to_end(start())
        assert {n: spark.table(t).count() for n, t in tables.items()} == want
        _forget_last_commit(ck)
    replayed = start()
    jobs.run_to_end(replayed)
    assert replayed.lastProgress["batchId"] == 1 and {n: spark.table(t).count() for n, t in tables.items()} == want


def test_stream_and_day_folders_share_a_login_table(spark, split_topic, duck):
    """Both writers' rows show in a session that has read the table before, in date partitions, and a replay adds none."""
    folder, src, files = _feed(split_topic, "shared")
    _land(src, folder, files[:2])
    table, ck = scratch_table("shared_logins"), folder + "_ck"
    history = spark.createDataFrame(
        [("MAIN_SCENE", 1704067199999, "g")], "event_name string, event_created_at bigint, tracking_id string").withColumn(
        "event_payload", F.from_json(F.lit("{}"), "userInfo struct<id: bigint, name: string, rank_lev: bigint, accLoginTime: bigint>"))
    start = lambda: jobs.stream_scene_logins(read_landed_topic(spark, folder, max_files_per_trigger=1), table, ck)
    load(history, SCENE_LOGINS, table, load_id="scene_log/a")
    assert spark.table(table).count() == 1
    jobs.run_to_end(start())
    _land(src, folder, files[2:])
    _forget_last_commit(ck)
    jobs.run_to_end(start())
    load(history, SCENE_LOGINS, table, load_id="scene_log/a")
    load(history, SCENE_LOGINS, table, load_id="scene_log/b")
    streamed = len(duck.execute(jobs.STREAMING_SCENE_LOGINS_SQL).fetchall())
    assert spark.table(table).count() == streamed + 2
    assert spark.table(table).where("date_str = '2023-12-31'").count() == 2
    assert spark.sql(f"SHOW PARTITIONS {table}").where("partition LIKE '%/date_str=2023-12-31'").count() == 2


def test_active_users_count_late_messages(spark, sf_dir, duck):
    oracle.assert_same_rows(jobs.streaming_active_users(spark, sf_dir), duck, jobs.STREAMING_ACTIVE_USERS_SQL)


def test_topic_table_stored_as_a_folder_is_read_in_full(spark, split_topic, duck):
    """Files in mixed time order, one per micro-batch: late messages count too."""
    folder, src, files = _feed(split_topic, "landed")
    table = os.path.join(folder, "topic_messages.parquet")
    os.makedirs(table)
    _land(src, table, files)
    oracle.assert_same_rows(jobs.streaming_windowed_counts(spark, folder), duck, jobs.STREAMING_WINDOWED_COUNTS_SQL)
    assert jobs.topic_json_preview(spark, folder).count() == 10
    out, ck = folder + "_players", folder + "_players_ck"
    for _ in range(2):
        jobs.run_to_end(jobs.stream_active_players(read_landed_topic(spark, table, max_files_per_trigger=1), out, ck))
    players = spark.read.parquet(out).groupBy("date_str").agg(F.count_distinct("user_id").alias("active_users"))
    oracle.assert_same_rows(players, duck, jobs.STREAMING_ACTIVE_USERS_SQL)


def test_tail_and_preview_cover_every_message(spark, sf_dir, duck):
    total = duck.execute("SELECT count(*) FROM topic_messages").fetchone()[0]
    assert jobs.topic_tail(spark, sf_dir).count() == total
    preview = jobs.topic_json_preview(spark, sf_dir).collect()
    assert 0 < len(preview) <= 10 and all(r.schema.startswith("STRUCT<") for r in preview)


def test_tail_reads_every_topic_unless_some_are_listed(spark):
    """The messages are made up."""
    root = tempfile.mkdtemp(prefix="topics-", dir="/tmp")
    rows = [(b"a", b"1", "sg07-scene"), (b"b", b"2", "another-topic"), (None, b"3", "mx3-records")]
    (spark.createDataFrame(rows, "key binary, value binary, topic string").coalesce(1)
          .write.parquet(f"{root}/topic_messages.parquet"))
    assert {tuple(r) for r in jobs.topic_tail(spark, root).collect()} == {("a", "1"), ("b", "2"), (None, "3")}
    assert [tuple(r) for r in jobs.topic_tail(spark, root, ["another-topic"]).collect()] == [("b", "2")]


def test_generic_sinks_round_trip(spark, sf_dir, duck):
    from loglift.streaming import sinks
    from loglift.streaming.topics import decode_message

    base = tempfile.mkdtemp(prefix="sinks-", dir="/tmp")
    stream = read_landed_topic(spark, sf_dir, file_glob="topic_messages.parquet")
    jobs.run_to_end(sinks.stream_to_files(decode_message(stream), base + "/files", base + "/ck1", every=None))
    seen = []
    jobs.run_to_end(sinks.each_batch(stream, lambda b, i: seen.append((i, b.count())), base + "/ck2", every=None))
    total = duck.execute("SELECT count(*) FROM topic_messages").fetchone()[0]
    assert spark.read.parquet(base + "/files").count() == total
    assert sum(n for _, n in seen) == total


def test_drop_retries_keeps_one_copy_per_message(spark, split_topic, duck):
    folder, src, files = _feed(split_topic, "retries")
    _land(src, folder, files)
    out, ck = folder + "_out", folder + "_ck"
    cleaned = jobs.drop_retries(read_landed_topic(spark, folder, max_files_per_trigger=1), within="30 days")
    jobs.run_to_end(cleaned.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck)
                    .trigger(availableNow=True).start())
    distinct = duck.execute("SELECT count(*) FROM (SELECT DISTINCT topic, key, value FROM topic_messages)").fetchone()[0]
    assert spark.read.parquet(out).count() == distinct


def test_read_topic_uses_the_kafka_source(spark):
    from loglift.streaming.topics import read_topic

    # No broker or connector here: building the stream must fail on the missing Kafka source itself.
    with pytest.raises(Exception, match="(?i)kafka"):
        read_topic(spark, "localhost:9", ["sg07-scene", "mx3-records"], starting_offsets="earliest", group_id="g")
