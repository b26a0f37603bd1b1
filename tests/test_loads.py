"""Loads: golden rows through the JSON readers, sink round trips, and whole-table comparisons."""

from __future__ import annotations

import json
import os
import tempfile

import oracle
import pytest
from pyspark.sql import functions as F

from loglift.jobs import logins, records
from loglift.jobs.loads import load, load_routed, read_back
from loglift.plans.spec import apply_spec
from loglift.plans.specs import (
    BATTLE_PLAYS,
    CUSTOM_EVENTS,
    DEVICE_LOGINS,
    GAMEPLAY_SPECS,
    ITEM_PURCHASES,
    LEVEL_PROGRESS,
    PLAYER_DEATHS,
    SCENE_LOGINS,
    SESSION_LOGINS,
)
from loglift.plans.workspace import scratch_table
from loglift.sinks.tables import ensure_table, repair_partitions
from loglift.sources.files import FeedMissingError, read_day, read_escaped_json, read_json, read_topic_dump
from loglift.sources.schemas import GAMEPLAY_LOG_DDL, RECORD_DDL, SCENE_LOG_DDL, SESSION_LOG_DDL


def write_lines(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


# Login lines of one day, made up for the test: the last millisecond of a day, a tag in the wrong case,
# a row with no payload, and a line cut short.
SCENE_LINES = [
    '{"event_name":"MAIN_SCENE","event_created_at":1704067199999,"tracking_id":"game_a",'
    '"event_payload":{"userInfo":{"id":7,"name":"玩家7","rank_lev":12,"accLoginTime":3600}}}',
    '{"event_name":"main_scene","event_created_at":1704067200000,"tracking_id":"game_a"}',
    '{"event_name":"MAIN_SCENE","tracking_id":"game_a"}',
    '{"event_name":',
]


@pytest.fixture()
def feed_root():
    return tempfile.mkdtemp(prefix="feed-", dir="/tmp")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_scene_golden_rows(spark, feed_root):
    root = os.path.join(feed_root, "streaming")
    write_lines(os.path.join(root, "2024-01-01"), "part-0.json", SCENE_LINES)
    raw = read_day(spark, root, "2024-01-01", schema=SCENE_LOG_DDL)
    got = sorted(rows(apply_spec(raw, SCENE_LOGINS)), key=str)
    assert got == sorted([("game_a", 7, "玩家7", 12, 3600, "2023-12-31 23:59:59", "2023-12-31"),
                          ("game_a", None, None, None, None, None, None)], key=str)
    bad = raw.where(F.col("_corrupt_record").isNotNull()).select("event_name", "_corrupt_record").collect()
    assert bad == [(None, '{"event_name":')]
    assert {r[0] for r in raw.select("landing_day").collect()} == {"2024-01-01"}


def test_day_folders_and_nested_subfolders(spark, feed_root):
    root = os.path.join(feed_root, "logs")
    write_lines(os.path.join(root, "2024-01-01"), "a.json", SCENE_LINES[:1])
    write_lines(os.path.join(root, "2024-01-02", "03"), "b.json", SCENE_LINES[:1])
    every = read_day(spark, root, schema=SCENE_LOG_DDL)
    assert sorted(r[0] for r in every.select("landing_day").collect()) == ["2024-01-01", "2024-01-02"]
    one = read_day(spark, root, "2024-01-02", schema=SCENE_LOG_DDL)
    assert one.count() == 1


def test_missing_feed_fails_before_work(spark, feed_root):
    with pytest.raises(FeedMissingError):
        read_day(spark, os.path.join(feed_root, "absent"), schema=SCENE_LOG_DDL)
    with pytest.raises(FeedMissingError):
        logins.scene_logins(spark, os.path.join(feed_root, "absent"))


def test_session_golden_rows(spark, feed_root):
    # Made-up session reports: a login on the day before its event, and a negative duration.
    lines = ['{"eventName":"userinfo","eventCreatedAt":1704067260500,"trackingId":"game_b",'
             '"eventPayload":{"simple":{"uid":8,"level":3,"loginTime":1704067140}}}',
             '{"eventName":"userinfo","eventCreatedAt":1704067200000,"trackingId":"game_b",'
             '"eventPayload":{"simple":{"uid":9,"level":1,"loginTime":1704067205}}}']
    write_lines(os.path.join(feed_root, "2024-01-01"), "p.json", lines)
    raw = read_json(spark, feed_root, SESSION_LOG_DDL)
    assert sorted(rows(apply_spec(raw, SESSION_LOGINS))) == [
        ("game_b", 8, "NaN", 3, 120500, "2023-12-31 23:59:00", "2023-12-31"),
        ("game_b", 9, "NaN", 1, -5000, "2024-01-01 00:00:05", "2024-01-01")]


GAMEPLAY_LINES = [
    '{"eventName":"attribute","eventCreatedAt":1704067200000,"trackingId":"game_c","eventPayload":{"login":{"uid":5},'
    '"check":{"mapId":2,"checkId":21},"battle":{"battleTime":95,"onlineTime":1800,"isFirst":true,'
    '"battleResult":"win"},"attribute":{"core":1,"attack":2,"defense":3,"auciliary":4},"deaths":{"deathsCount":6}}}',
    '{"eventName":"attribute","eventCreatedAt":1704067201000,"trackingId":"game_c","eventPayload":{"login":{"uid":6}}}',
    '{"eventName":"battle","eventCreatedAt":1704067202000,"trackingId":"game_c"}',
]


def test_gameplay_golden_rows_and_one_scan(spark, feed_root):
    write_lines(os.path.join(feed_root, "2024-01-01"), "g.json", GAMEPLAY_LINES)
    raw = read_json(spark, feed_root, GAMEPLAY_LOG_DDL)
    assert sorted(rows(apply_spec(raw, BATTLE_PLAYS)), key=str) == sorted([
        ("game_c", 5, 2, 21, 95, 1800, True, "win", "2024-01-01 00:00:00", "2024-01-01"),
        ("game_c", 6, None, None, None, None, None, None, "2024-01-01 00:00:01", "2024-01-01")], key=str)
    assert sorted(rows(apply_spec(raw, PLAYER_DEATHS)), key=str) == sorted([
        ("game_c", 5, 1, 2, 3, 4, 6, "2024-01-01 00:00:00", "2024-01-01"),
        ("game_c", 6, None, None, None, None, None, "2024-01-01 00:00:01", "2024-01-01")], key=str)
    tables = {s.name: scratch_table(s.name) for s in GAMEPLAY_SPECS}
    counts = {r.target: r.rows for r in load_routed(raw, GAMEPLAY_SPECS, tables).collect()}
    assert counts == {"battle_plays": 2, "player_deaths": 2}
    assert spark.table(tables["player_deaths"]).count() == 2


RECORD_LINES = [
    '{"name":"BurPointRecord","value":{"triggerTime":1704067200,"bugSteps":5,"levelNum":14,"playerID":7,"winLevel":14}}',
    '{"name":"CustomReport","value":{"createTime":1704067201,"accountID":"acct_7","eventCnt":2,"eventID":30,'
    '"eventValue":"v1","userID":7}}',
    '{"name":"LoginRecord","value":{"createTime":1704067202,"accountID":"acct_7","iP":"192.0.2.7","screenX":1080,'
    '"screenY":1920,"userID":7}}',
    '{"name":"ComsumeReport","value":{"statTime":1704067203,"accountID":"acct_7","itemCnt":3,"moneyType":"gem",'
    '"price":199,"userID":7}}',
    '{"name":"ConsumeReport","value":{"statTime":1704067204,"userID":7}}',
]

RECORD_EXPECTED = {
    "level_progress": [(5, "2024-01-01", "2024-01-01 00:00:00", None, None, None, None, None, None, None, None, 14,
                        None, 7, None, None, None, None, None, None, None, None, None, 14)],
    "custom_events": [("acct_7", None, None, "2024-01-01", "2024-01-01 00:00:01", None, None, 2, 30, "v1", None,
                       None, 7)],
    "device_logins": [("acct_7", None, None, None, None, "2024-01-01", "2024-01-01 00:00:02", None, None, None,
                       "192.0.2.7", None, None, 1080, 1920, None, None, 7)],
    "item_purchases": [("acct_7", None, 3, None, "gem", "2024-01-01", "2024-01-01 00:00:03", None, 199, None, None,
                        7)],
}


def test_record_golden_rows_plain_and_escaped(spark, feed_root):
    write_lines(os.path.join(feed_root, "plain", "2024"), "r.json", RECORD_LINES)
    escaped = [json.dumps(line) for line in RECORD_LINES] + ['""' + json.dumps(RECORD_LINES[0])[1:], "", "#heartbeat",
                                                              RECORD_LINES[1][:20]]
    write_lines(os.path.join(feed_root, "escaped"), "r.txt", escaped)
    plain = read_json(spark, os.path.join(feed_root, "plain"), RECORD_DDL)
    decoded = read_escaped_json(spark, os.path.join(feed_root, "escaped"), RECORD_DDL)
    assert decoded.where("_rejected").count() == 3
    for spec in (LEVEL_PROGRESS, CUSTOM_EVENTS, DEVICE_LOGINS, ITEM_PURCHASES):
        want = RECORD_EXPECTED[spec.name]
        assert rows(apply_spec(plain, spec)) == want
        from_text = rows(apply_spec(decoded.where(~F.col("_rejected")), spec))
        assert from_text == want * (2 if spec is LEVEL_PROGRESS else 1)


def test_append_twice_doubles_and_null_dates_read_back(spark):
    table = scratch_table("logins")
    df = spark.createDataFrame([("g", 1, "n", 1, 1, None, None), ("g", 2, "n", 1, 1, "2024-01-01 00:00:00",
                                                                   "2024-01-01")],
                               "game_id string, user_id bigint, user_name string, rank_level bigint, "
                               "login_duration bigint, time_str string, date_str string")
    spec_rows = df.select(*SCENE_LOGINS.column_names)
    from loglift.jobs.loads import write_spec_rows

    write_spec_rows(spec_rows, SCENE_LOGINS, table)
    write_spec_rows(spec_rows, SCENE_LOGINS, table)
    back = read_back(spark, table, SCENE_LOGINS)
    assert back.count() == 4
    assert back.where(F.col("date_str").isNull()).count() == 2
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    assert "date_str=__HIVE_DEFAULT_PARTITION__" in parts


def test_repair_registers_folders_written_outside(spark):
    table = scratch_table("repair")
    ensure_table(spark, table, "a bigint, d string", ("d",))
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    spark.createDataFrame([(1,)], "a bigint").write.orc(location + "/d=2024-01-05")
    assert spark.table(table).count() == 0
    repair_partitions(spark, table)
    assert spark.table(table).count() == 1


def test_replace_table_drops_old_dates(spark):
    table = scratch_table("replace")
    two = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "eventID bigint, createDate string")
    one = spark.createDataFrame([(3, "2024-01-03")], "eventID bigint, createDate string")
    from loglift.sinks.tables import replace_table

    replace_table(two, table, ("createDate",))
    replace_table(one, table, ("createDate",))
    assert [tuple(r) for r in spark.table(table).collect()] == [(3, "2024-01-03")]


def test_rerunnable_load_replaces_only_its_load(spark, sf_dir):
    table = scratch_table("loads")
    raw = spark.read.parquet(os.path.join(sf_dir, "scene_log.parquet"))
    session = spark.read.parquet(os.path.join(sf_dir, "session_log.parquet"))
    logins.rerun_safe_load(spark, raw, "scene_log", SCENE_LOGINS, table, ["2024-03-05", "2024-03-06"])
    logins.rerun_safe_load(spark, session, "session_log", SESSION_LOGINS, table, ["2024-03-05"])
    before = spark.table(table).count()
    logins.rerun_safe_load(spark, raw, "scene_log", SCENE_LOGINS, table, ["2024-03-05"])
    assert spark.table(table).count() == before
    # A rerun whose rows no longer produce some dates removes those stale dates too.
    logins.rerun_safe_load(spark, raw.where(F.lit(False)), "scene_log", SCENE_LOGINS, table, ["2024-03-06"])
    assert spark.table(table).where(F.col("load_id") == "scene_log/2024-03-06").count() == 0
    assert spark.table(table).where(F.col("load_id") == "session_log/2024-03-05").count() > 0


def test_escaped_record_tables_account_for_every_line(spark, sf_dir, duck):
    counts = {r.target: r.rows for r in records.escaped_record_tables(spark, sf_dir).collect()}
    total = duck.execute("SELECT count(*) FROM record_lines").fetchone()[0]
    assert sum(counts.values()) == total
    assert set(counts) <= {"level_progress", "custom_events", "device_logins", "item_purchases", "other", "rejected"}
    assert counts["rejected"] > 0 and counts["level_progress"] > 0


def test_load_into_named_table(spark, sf_dir):
    table = scratch_table("named")
    raw = spark.read.parquet(os.path.join(sf_dir, "gameplay_log.parquet"))
    load(raw, BATTLE_PLAYS, table)
    assert read_back(spark, table, BATTLE_PLAYS).columns == BATTLE_PLAYS.column_names


def test_single_load_rerun_ignores_session_overwrite_mode(spark, sf_dir):
    table = scratch_table("loads_dynamic")
    raw = spark.read.parquet(os.path.join(sf_dir, "scene_log.parquet"))
    logins.rerun_safe_load(spark, raw, "scene_log", SCENE_LOGINS, table, ["2024-03-07"])
    assert spark.table(table).count() > 0
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        logins.rerun_safe_load(spark, raw.where(F.lit(False)), "scene_log", SCENE_LOGINS, table, ["2024-03-07"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert spark.table(table).count() == 0


def test_folders_are_told_apart_below_the_whole_root(spark):
    """Made-up feeds whose root repeats a folder name, and whose topic was dumped by partition."""
    base = tempfile.mkdtemp(prefix="roots +-", dir="/tmp")
    write_lines(os.path.join(base, "logs", "logs", "2024-01-02", "logs"), "a.json", ['{"a":1}'])
    write_lines(os.path.join(base, "dump", "partition=3"), "a.json", ['{"a":1}'])
    write_lines(os.path.join(base, "dump", "2024"), "a.json", ['{"a":2}'])
    assert read_day(spark, os.path.join(base, "logs", "logs"), schema="a int").first().landing_day == "2024-01-02"
    dump = read_topic_dump(spark, "file://" + os.path.join(base, "dump"), schema="a int")
    assert {tuple(r) for r in dump.select("a", "partition").collect()} == {(1, 3), (2, None)}


def test_every_target_of_escaped_lines_is_counted(spark):
    """One made-up line that no table takes."""
    root = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    spark.createDataFrame([('"{\\"name\\":\\"HeartBeat\\"}"',)], "line string").write.parquet(f"{root}/record_lines.parquet")
    found = dict(map(tuple, records.escaped_record_tables(spark, root).collect()))
    assert found == dict.fromkeys([*records.TABLE_NAMES, "other", "rejected"], 0) | {"other": 1}
