"""Stored tables over time: loads from several processes, upkeep in place, and writers that fail and start again."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglift.jobs import upkeep, warehouse
from loglift.plans.workspace import scratch_table
from loglift.sinks import rewrite
from loglift.sinks.merge import fold_batches, merge_batch, merge_batches
from loglift.sinks.tables import append_table, default_location, ensure_table, replace_table
from loglift.sources.schemas import FEED_DDL

DDL = "user_id bigint, note string, date_str string"
#: Made-up rows with copies, NULLs and a partition of each kind.
ROWS = [(1, "a", "2024-01-01"), (1, "a", "2024-01-01"), (7, "a", "2024-01-01"), (2, None, "2024-01-02"), (2, None, "2024-01-02"),
        (7, "b", "2024-01-03"), (17, "b", "2024-01-03"), (3, "c", None), (None, "c", None), (7, "c", None), (4, "d", "2024-01-04")]


@pytest.fixture
def table(spark):
    name = scratch_table("upkeep")
    ensure_table(spark, name, DDL, ("date_str",))
    for row in ROWS:
        append_table(spark.createDataFrame([row], DDL), name)
    return name


def rows_of(spark, table):
    return Counter(tuple(r) for r in spark.table(table).select("user_id", "note", "date_str").collect())


def files_of(spark, table):
    return spark.table(table).select("date_str", "_metadata.file_path").distinct().collect()


def test_cleaning_keeps_one_of_each_row_in_few_files(spark, table):
    assert set(upkeep.clean_table(spark, table)) == {"2024-01-01", "2024-01-02", "2024-01-03", None}
    assert rows_of(spark, table) == Counter(set(ROWS))
    files = files_of(spark, table)
    assert len(files) == 5
    assert upkeep.clean_table(spark, table) == [] and files_of(spark, table) == files


def test_erased_players_leave_no_file_behind(spark, table):
    requests = spark.createDataFrame([(7,), (7,), (17,), (99,), (None,)], "user_id bigint")
    report = upkeep.erase_players(spark, {"t": table}, requests, scratch_table("requests"))
    assert {tuple(r) for r in report.collect()} == {("t", "2024-01-01", 3, 1, 2), ("t", "2024-01-02", 2, 0, 2),
                                                    ("t", "2024-01-03", 2, 2, 0), ("t", None, 3, 1, 2), ("t", "2024-01-04", 1, 0, 1)}
    left = Counter(r for r in ROWS if r[0] not in (7, 17))
    assert rows_of(spark, table) == left
    stored = spark.read.option("recursiveFileLookup", "true").orc(default_location(spark, table))
    assert stored.count() == left.total() and stored.where("user_id IN (7, 17)").isEmpty()
    again = upkeep.erase_players(spark, {"t": table}, requests, scratch_table("requests"))
    assert again.agg(F.sum("rows_erased")).first()[0] == 0


def test_rewrite_that_breaks_off_loses_nothing(spark, table, monkeypatch):
    """The table is emptied where an overwrite would have been between removing old files and moving new ones."""
    overwrite = rewrite.overwrite_mode

    def broken(session, mode):
        if mode == "dynamic":
            with overwrite(session, "static"):
                session.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (date_str = '2024-01-01') SELECT 1, 'x' WHERE false")
            raise KeyboardInterrupt
        return overwrite(session, mode)

    monkeypatch.setattr(rewrite, "overwrite_mode", broken)
    with pytest.raises(KeyboardInterrupt):
        upkeep.clean_table(spark, table)
    monkeypatch.undo()
    assert not any(date == "2024-01-01" for _, _, date in rows_of(spark, table))
    assert rewrite.finish_rewrites(spark, table) == 1 and rewrite.finish_rewrites(spark, table) == 0
    upkeep.clean_table(spark, table)
    assert rows_of(spark, table) == Counter(set(ROWS))


def test_replaced_table_takes_new_columns(spark):
    name = scratch_table("replaced")
    replace_table(spark.createDataFrame([(1, "x")], "a int, d string"), name, ("d",))
    replace_table(spark.createDataFrame([(2, 3, "y")], "a int, b int, d string"), name, ("d",))
    assert [tuple(r) for r in spark.table(name).collect()] == [(2, 3, "y")]


def test_a_day_writes_its_gameplay_tables_in_turn(spark, monkeypatch):
    """The second begins when the first has cached the gameplay rows.  Made-up events, two of them of no or another type; both login logs are empty."""
    logs = {feed: spark.createDataFrame([], FEED_DDL[feed]) for feed in warehouse.DAY_FEEDS}
    events = [("2024-01-01", name, 1704067200000, "r", None, None) for name in ("attribute", "attribute", "other", None)]
    logs["gameplay_log"] = spark.createDataFrame(events, FEED_DDL["gameplay_log"])
    steps, write = [], warehouse.write_spec_rows

    def noted(rows, spec, *args, **options):
        steps.append(f"{spec.name} begun")
        write(rows, spec, *args, **options)
        steps.append(f"{spec.name} ended")

    monkeypatch.setattr(warehouse, "write_spec_rows", noted)
    tables = {name: scratch_table(table) for name, table in warehouse.TABLES.items()}
    warehouse.load_day(logs, tables)
    assert steps.index("battle_plays ended") < steps.index("player_deaths begun")
    assert [spark.table(tables[name]).count() for name in ("user_login_table", "battle_plays", "player_deaths")] == [0, 2, 2]


def test_merging_a_day_touches_that_day_alone(spark):
    """Made-up states of three days: late, repeated and folded batches give the same totals."""
    name = scratch_table("merged")
    least = lambda rows: rows.groupBy("k").agg(F.min("v").alias("v"))
    days = {"1": [(1, 5), (2, 9)], "2": [(1, 3)], "3": [(2, 9), (None, 1)]}
    state = {day: spark.createDataFrame(rows, "k int, v int") for day, rows in days.items()}
    for day in ("3", "1", "2"):
        merge_batch(state[day], name, day)
    files = lambda: {(r.batch, r.file_path) for r in spark.table(name).select("batch", "_metadata.file_path").distinct().collect()}
    before = files()
    merge_batch(state["2"], name, "2")
    assert {f for f in before if f[0] != "2"} == {f for f in files() if f[0] != "2"}
    for _ in range(2):
        assert {tuple(r) for r in least(spark.table(name)).collect()} == {(1, 3), (2, 9), (None, 1)}
        assert fold_batches(spark, name, least) in (3, 2)
        assert spark.table(name).count() == 3
        merge_batch(state["1"], name, "1")


def test_folding_keeps_rows_in_the_tasks_that_combined_them(spark):
    """A further shuffle would gather these few made-up rows, some without a key, in one file."""
    name = scratch_table("folded")
    rows = [(k, v) for k in (None, *range(40)) for v in (3, 1)]
    for batch in ("1", "2"):
        merge_batch(spark.createDataFrame(rows, "k int, v int"), name, batch)
    assert fold_batches(spark, name, lambda state: state.groupBy("k").agg(F.min("v").alias("v")).repartition(3, "k")) == 2
    assert Counter(map(tuple, spark.table(name).select("k", "v").collect())) == Counter((k, 1) for k in (None, *range(40)))
    assert spark.table(name).select("_metadata.file_path").distinct().count() == 3


def test_many_batches_merge_in_one_write(spark):
    """Merged again, a batch takes the place of its own rows only."""
    name = scratch_table("many_batches")
    merge_batches(spark.createDataFrame([("x", 1, "1"), ("y", 2, "1"), ("x", 3, "2")], "k string, v int, batch string"), name)
    merge_batches(spark.createDataFrame([("x", 4, "2"), ("z", 5, "3")], "k string, v int, batch string"), name)
    found = spark.table(name).select("k", "v", "batch").collect()
    assert sorted(map(tuple, found)) == [("x", 1, "1"), ("x", 4, "2"), ("y", 2, "1"), ("z", 5, "3")]
