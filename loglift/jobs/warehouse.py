"""Daily runs that fill every detail table from its raw feed.

The three day-folder logs are loaded one landing day per run; each run appends to the tables that earlier runs
left, also in an earlier process (see ``loglift.sinks.tables.ensure_table``).  Account records and the name/value feed
arrive as whole dumps: the accounts are appended, the four record tables replaced.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.jobs.accounts import ACCOUNT_SESSIONS_SQL
from loglift.jobs.gameplay import BATTLE_PLAYS_SQL, PLAYER_DEATHS_SQL
from loglift.jobs.loads import feed_path, load, load_routed, show_preview, write_spec_rows
from loglift.jobs.logins import LOGIN_TABLE, USER_LOGIN_TABLE_SQL, landing_days, scene_login_rows, session_login_rows
from loglift.jobs.records import (
    CUSTOM_EVENTS_SQL,
    DEVICE_LOGINS_SQL,
    ITEM_PURCHASES_SQL,
    LEVEL_PROGRESS_SQL,
    TABLE_NAMES,
)
from loglift.plans.route import Routed
from loglift.plans.spec import apply_spec
from loglift.plans.specs import ACCOUNT_SESSIONS, GAMEPLAY_SPECS, LEVEL_PROGRESS, RECORD_SPECS, SCENE_LOGINS
from loglift.plans.workspace import unique_suffix
from loglift.sinks.tables import ensure_table, repair_partitions
from loglift.sources.files import read_landed

DAY_FEEDS = ("scene_log", "session_log", "gameplay_log")
DUMP_FEEDS = ("account_log", "record_feed")
#: Each detail table's name in the catalog.
TABLES = {"user_login_table": LOGIN_TABLE, "battle_plays": "dwd_user_game_play", "player_deaths": "dwd_dark_death",
          "account_sessions": "myaccount", **TABLE_NAMES}
SPECS = {"user_login_table": SCENE_LOGINS, **{spec.name: spec for spec in (*GAMEPLAY_SPECS, ACCOUNT_SESSIONS, *RECORD_SPECS)}}
#: The date column that each table is partitioned by.
DATES = {name: spec.partition_by[0] for name, spec in SPECS.items()}


def load_day(logs: dict[str, DataFrame], tables: dict[str, str] = TABLES) -> None:
    """Append one landing day of the three day-folder logs to the login, game-play and death tables.

    The gameplay log's two tables are written one after the other, so that the second finds the rows that the first has
    cached.  Written at once, both would read the log wherever their tasks run on different executors.
    """
    logins = scene_login_rows(logs["scene_log"]).unionByName(session_login_rows(logs["session_log"]))
    plays = Routed(logs["gameplay_log"], GAMEPLAY_SPECS)
    try:
        with ThreadPoolExecutor(1) as beside:
            written = beside.submit(write_spec_rows, logins, SCENE_LOGINS, tables["user_login_table"], repair=False)
            for spec in GAMEPLAY_SPECS:
                write_spec_rows(plays.table(spec.name), spec, tables[spec.name], repair=False)
            written.result()
    finally:
        plays.release()


def load_dumps(dumps: dict[str, DataFrame], tables: dict[str, str] = TABLES) -> None:
    """Append the account records and replace the four record tables, each after a preview."""
    show_preview(apply_spec(dumps["account_log"], ACCOUNT_SESSIONS), 20)
    load(dumps["account_log"], ACCOUNT_SESSIONS, tables["account_sessions"])
    show_preview(apply_spec(dumps["record_feed"], LEVEL_PROGRESS), 10)
    load_routed(dumps["record_feed"], RECORD_SPECS, tables, mode="replace")


def table_dates(spark: SparkSession, tables: dict[str, str] = TABLES) -> DataFrame:
    """Rows per table and date, counted in the stored tables; a table that no run has filled yet has none."""
    for name, spec in SPECS.items():
        ensure_table(spark, tables[name], spec.ddl(), spec.partition_by)
    counts = [spark.table(tables[name]).groupBy(F.col(date).alias("partition_date")).agg(F.count("*").alias("rows"))
              .select(F.lit(name).alias("target"), "partition_date", "rows") for name, date in DATES.items()]
    out = counts[0]
    for count in counts[1:]:
        out = out.unionByName(count)
    return out


def warehouse_refresh(spark: SparkSession, root: str, tables: dict[str, str] | None = None) -> DataFrame:
    """Fill all eight tables from the feeds under ``root``, day by day; returns their rows per date.

    All feeds are opened first, so a missing one stops the run before anything is written.
    """
    run = unique_suffix()
    tables = tables or {name: f"{table}_{run}" for name, table in TABLES.items()}
    feeds = {feed: read_landed(spark, feed_path(root, feed)) for feed in DAY_FEEDS + DUMP_FEEDS}
    for day in sorted({day for feed in DAY_FEEDS for day in landing_days(feeds[feed])}):
        load_day({feed: feeds[feed].where(F.col("landing_day") == day) for feed in DAY_FEEDS}, tables)
    load_dumps({feed: feeds[feed] for feed in DUMP_FEEDS}, tables)
    for table in tables.values():
        repair_partitions(spark, table)
    return table_dates(spark, tables)


_ROWS = {"user_login_table": USER_LOGIN_TABLE_SQL, "battle_plays": BATTLE_PLAYS_SQL, "player_deaths": PLAYER_DEATHS_SQL,
         "account_sessions": ACCOUNT_SESSIONS_SQL, "level_progress": LEVEL_PROGRESS_SQL, "custom_events": CUSTOM_EVENTS_SQL,
         "device_logins": DEVICE_LOGINS_SQL, "item_purchases": ITEM_PURCHASES_SQL}
# Equivalent SQL of the finished tables' rows per date (DuckDB dialect).
WAREHOUSE_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS target, \"{DATES[name]}\" AS partition_date, count(*) AS rows FROM ({sql}) GROUP BY 2"
    for name, sql in _ROWS.items())
