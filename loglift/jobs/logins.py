"""Login loads: both games' login feeds into one date-partitioned login table.

* ``scene_logins``: login-scene events of the snake_case log (event time).
* ``session_logins``: session reports of the camelCase log (session start).
* ``user_login_table``: both feeds appended to one table, seven shared columns.
* ``scene_logins_backfill``: rebuild the scene login table from every day at
  once; a second run replaces rather than appends.
* ``rerunnable_login_load``: one load per feed and landing day, partitioned by
  ``(load_id, date_str)`` so rerunning a load replaces exactly that load.

Each ``(spark, root)`` function runs the load against the landed feed tables
under ``root`` into a fresh table of the current catalog and returns the table
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.jobs.loads import feed_path, load, read_back
from loglift.plans.spec import TableSpec, apply_spec
from loglift.plans.specs import SCENE_LOGINS, SESSION_LOGINS
from loglift.plans.workspace import scratch_table
from loglift.sinks.tables import ensure_table, overwrite_table, repair_partitions, replace_loads
from loglift.sources.files import read_landed

LOGIN_TABLE = "dwd_user_login"

# Equivalent SQL of the scene login rows (DuckDB dialect), over the landed scene_log table.
SCENE_LOGINS_SQL = """
SELECT tracking_id AS game_id,
       event_payload.userInfo.id AS user_id,
       event_payload.userInfo.name AS user_name,
       event_payload.userInfo.rank_lev AS rank_level,
       event_payload.userInfo.accLoginTime AS login_duration,
       strftime(make_timestamp((event_created_at // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS time_str,
       strftime(make_timestamp((event_created_at // 1000) * 1000000), '%Y-%m-%d') AS date_str
FROM scene_log
WHERE event_name = 'MAIN_SCENE'
"""

# Equivalent SQL of the session login rows (DuckDB dialect), over the landed session_log table.
SESSION_LOGINS_SQL = """
SELECT trackingId AS game_id,
       eventPayload.simple.uid AS user_id,
       'NaN' AS user_name,
       eventPayload.simple.level AS rank_level,
       CASE WHEN abs(eventPayload.simple.loginTime) < 9223372036854775
            THEN TRY_CAST(eventCreatedAt::HUGEINT - eventPayload.simple.loginTime::HUGEINT * 1000 AS BIGINT)
       END AS login_duration,
       CASE WHEN eventPayload.simple.loginTime BETWEEN -62135596800 AND 253402300799
            THEN strftime(make_timestamp(eventPayload.simple.loginTime * 1000000), '%Y-%m-%d %H:%M:%S') END AS time_str,
       CASE WHEN eventPayload.simple.loginTime BETWEEN -62135596800 AND 253402300799
            THEN strftime(make_timestamp(eventPayload.simple.loginTime * 1000000), '%Y-%m-%d') END AS date_str
FROM session_log
WHERE eventName = 'userinfo'
"""

# Equivalent SQL of the combined login table.
USER_LOGIN_TABLE_SQL = f"({SCENE_LOGINS_SQL}) UNION ALL ({SESSION_LOGINS_SQL})"


def scene_login_rows(raw: DataFrame) -> DataFrame:
    """Login rows of the scene feed, shaped to the login table."""
    return apply_spec(raw, SCENE_LOGINS)


def session_login_rows(raw: DataFrame) -> DataFrame:
    """Login rows of the session feed, shaped to the login table."""
    return apply_spec(raw, SESSION_LOGINS)


def login_rows(spark: SparkSession, root: str, day: str | None = None,
               landing_days: list[str] | None = None) -> DataFrame:
    """Both feeds' login rows, as the combined login table holds them (optionally some landing days only)."""
    feeds = []
    for feed in ("scene_log", "session_log"):
        raw = read_landed(spark, feed_path(root, feed), day)
        if landing_days is not None:
            raw = raw.where(F.col("landing_day").isin(landing_days))
        feeds.append(raw)
    return scene_login_rows(feeds[0]).unionByName(session_login_rows(feeds[1]))


def _run_single(spark: SparkSession, root: str, feed: str, spec: TableSpec, table: str | None,
                day: str | None) -> DataFrame:
    raw = read_landed(spark, feed_path(root, feed), day)
    target = table or scratch_table(LOGIN_TABLE)
    load(raw, spec, target, mode="append")
    return read_back(spark, target, spec)


def scene_logins(spark: SparkSession, root: str, day: str | None = None, table: str | None = None) -> DataFrame:
    """Append the scene feed's login rows to the login table; returns the table."""
    return _run_single(spark, root, "scene_log", SCENE_LOGINS, table, day)


def session_logins(spark: SparkSession, root: str, day: str | None = None, table: str | None = None) -> DataFrame:
    """Append the session feed's login rows to the login table; returns the table."""
    return _run_single(spark, root, "session_log", SESSION_LOGINS, table, day)


def user_login_table(spark: SparkSession, root: str, day: str | None = None, table: str | None = None) -> DataFrame:
    """Both feeds appended to one login table (two loads, one table); returns the table."""
    target = table or scratch_table(LOGIN_TABLE)
    load(read_landed(spark, feed_path(root, "scene_log"), day), SCENE_LOGINS, target, mode="append")
    load(read_landed(spark, feed_path(root, "session_log"), day), SESSION_LOGINS, target, mode="append")
    return read_back(spark, target, SCENE_LOGINS)


def backfill_scene_logins(spark: SparkSession, raw: DataFrame, table: str) -> None:
    """Rebuild ``table`` from ``raw`` (every day): replaces the rows of any earlier backfill."""
    ensure_table(spark, table, SCENE_LOGINS.ddl(), SCENE_LOGINS.partition_by)
    overwrite_table(scene_login_rows(raw).hint("rebalance", "date_str"), table)
    repair_partitions(spark, table)


def scene_logins_backfill(spark: SparkSession, root: str, table: str | None = None, runs: int = 2) -> DataFrame:
    """Backfill the scene login table from all days, ``runs`` times; returns the table."""
    target = table or scratch_table(LOGIN_TABLE + "_backfill")
    raw = read_landed(spark, feed_path(root, "scene_log"))
    for _ in range(runs):
        backfill_scene_logins(spark, raw, target)
    return read_back(spark, target, SCENE_LOGINS)


RERUNNABLE_DDL = SCENE_LOGINS.ddl() + ", `load_id` string"


def load_rows(raw: DataFrame, feed: str, spec: TableSpec) -> DataFrame:
    """A feed's login rows tagged with ``load_id = <feed>/<landing_day>``."""
    load_id = F.concat(F.lit(feed + "/"), F.col("landing_day"))
    return raw.where(spec.keep()).select(*spec.projection(), load_id.alias("load_id"))


def rerun_safe_load(spark: SparkSession, raw: DataFrame, feed: str, spec: TableSpec, table: str,
                    days: list[str]) -> None:
    """Load the given landing days of one feed so that a rerun replaces exactly those loads."""
    ensure_table(spark, table, RERUNNABLE_DDL, ("load_id", "date_str"))
    rows = load_rows(raw.where(F.col("landing_day").isin(days)), feed, spec)
    replace_loads(rows, table, [f"{feed}/{d}" for d in days])
    repair_partitions(spark, table)


def landing_days(raw: DataFrame) -> list[str]:
    """The distinct landing days of a feed (one short string per day folder)."""
    return sorted(r[0] for r in raw.select("landing_day").distinct().collect() if r[0] is not None)


def rerunnable_login_load(spark: SparkSession, root: str, table: str | None = None, runs: int = 2) -> DataFrame:
    """Load every feed-day of both login feeds ``runs`` times; returns the table.

    Each run replaces all of its loads with one partition drop and one insert,
    instead of one write per feed-day; every load is still replaced exactly.
    """
    target = table or scratch_table(LOGIN_TABLE + "_loads")
    ensure_table(spark, target, RERUNNABLE_DDL, ("load_id", "date_str"))
    feeds = [(feed, spec, read_landed(spark, feed_path(root, feed)))
             for feed, spec in (("scene_log", SCENE_LOGINS), ("session_log", SESSION_LOGINS))]
    days = {feed: landing_days(raw) for feed, _, raw in feeds}
    load_ids = [f"{feed}/{d}" for feed, _, _ in feeds for d in days[feed]]
    for _ in range(runs):
        frames = [load_rows(raw.where(F.col("landing_day").isin(days[feed])), feed, spec) for feed, spec, raw in feeds]
        replace_loads(frames[0].unionByName(frames[1]), target, load_ids)
        repair_partitions(spark, target)
    cols = [*SCENE_LOGINS.column_names, "load_id"]
    return spark.table(target).select(*[f"`{c}`" for c in cols])


# Equivalent SQL of the rerunnable load's final table: one copy of every load.
RERUNNABLE_LOGIN_LOAD_SQL = f"""
SELECT * EXCLUDE (landing_day), 'scene_log/' || landing_day AS load_id FROM ({SCENE_LOGINS_SQL.replace(
    "SELECT tracking_id", "SELECT landing_day, tracking_id")})
UNION ALL
SELECT * EXCLUDE (landing_day), 'session_log/' || landing_day AS load_id FROM ({SESSION_LOGINS_SQL.replace(
    "SELECT trackingId", "SELECT landing_day, trackingId")})
"""
