"""Current-state tables maintained by keyed merges: player profiles, level attempts, account profiles.

Each table is merged day by day with ``loglift.sinks.merge``.  It keeps the least state that a later day can still
change: a player's login instants, an attempt's greatest record, an account's sessions.  The profile is what this
state adds up to, so days can come in any order, late or twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglift.jobs.accounts import account_records, lenient_long_sql
from loglift.jobs.loads import feed_path
from loglift.jobs.logins import USER_LOGIN_TABLE_SQL, landing_days, login_rows
from loglift.jobs.records import LEVEL_PROGRESS_SQL
from loglift.plans.spec import apply_spec
from loglift.plans.specs import ACCOUNT_SESSIONS, LEVEL_PROGRESS
from loglift.plans.workspace import scratch_table
from loglift.sinks.merge import BATCH, fold_batches, latest_non_null, merge_batch, merge_batches
from loglift.sources.files import read_landed

PLAYER = ["game_id", "user_id"]


# --- player profiles ------------------------------------------------------------------------------------------------

def login_instants(logins: DataFrame) -> DataFrame:
    """One row per player and login instant, with the name and rank given then; instants that are merged already stay as they are."""
    return logins.where("user_id IS NOT NULL AND time_str IS NOT NULL").groupBy(*PLAYER, "time_str").agg(
        F.max("user_name").alias("user_name"), F.max("rank_level").alias("rank_level"))


def player_profiles_of(logins: DataFrame) -> DataFrame:
    """One row per player from login rows, or from the login instants that the merged table holds."""
    rows = logins.where(F.col("user_id").isNotNull() & F.col("time_str").isNotNull())
    return rows.groupBy(*PLAYER).agg(
        latest_non_null("user_name", "time_str").v.alias("user_name"),
        latest_non_null("rank_level", "time_str").v.alias("rank_level"),
        F.min("time_str").alias("first_seen"), F.max("time_str").alias("last_seen"),
        F.count_distinct("time_str").alias("logins"))


def user_profile_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge both login feeds into the player profiles, landing day by landing day; returns the profiles.

    The newest day comes first, the days are folded half-way, and the first one is merged again: neither order, nor repeats,
    nor folding change the result.
    """
    table = table or scratch_table("player_profile")
    days = sorted({day for feed in ("scene_log", "session_log") for day in landing_days(read_landed(spark, feed_path(root, feed)))},
                  reverse=True)
    for number, day in enumerate([*days, *days[:1]]):
        merge_batch(login_instants(login_rows(spark, root, day)), table, day)
        if number == len(days) // 2:
            fold_batches(spark, table, login_instants)
    return player_profiles_of(spark.table(table))


USER_PROFILE_UPSERT_SQL = f"""
WITH l AS ({USER_LOGIN_TABLE_SQL}),
v AS (SELECT * FROM l WHERE user_id IS NOT NULL AND time_str IS NOT NULL)
SELECT game_id, user_id,
       max((time_str, user_name)) FILTER (WHERE user_name IS NOT NULL)[2] AS user_name,
       max((time_str, rank_level)) FILTER (WHERE rank_level IS NOT NULL)[2] AS rank_level,
       min(time_str) AS first_seen, max(time_str) AS last_seen, count(DISTINCT time_str) AS logins
FROM v GROUP BY game_id, user_id
"""


def rank_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Players at each current rank level, per game (current rank as in the player profile)."""
    profiles = player_profiles_of(login_rows(spark, root))
    return profiles.groupBy("game_id", "rank_level").agg(F.count(F.lit(1)).alias("players"))


RANK_DISTRIBUTION_SQL = f"""
WITH p AS ({USER_PROFILE_UPSERT_SQL})
SELECT game_id, rank_level, count(*) AS players FROM p GROUP BY ALL
"""


# --- level attempts keyed by record id ------------------------------------------------------------------------------

LEVEL_KEY_COLUMNS = ["eventID", "playerID", "levelNum", "triggerTime", "winLevel", "failLevel", "quitLevel",
                     "getCoins"]


def latest_attempts(levels: DataFrame, *within: str) -> DataFrame:
    """One level-attempt row per ``eventID``: the greatest by all columns in order (NULL lowest), which no merge order can change.

    With columns ``within``, one for each of their values.
    """
    row = F.struct(*[F.col(c) for c in LEVEL_PROGRESS.column_names])
    return levels.where("eventID IS NOT NULL").groupBy("eventID", *within).agg(F.max(row).alias("r")).select("r.*", *within)


def _merge_days(rows: DataFrame, column: str, state_of: Callable[[DataFrame], DataFrame], table: str) -> None:
    """Merge every date in ``column`` as a batch of its own, then the newest one again; rows without a date are a batch too.

    ``state_of`` gives the state of each value of the column ``batch``.  All days go in one write: reading the feed
    once per day would cost the feed times its days.
    """
    rows = rows.withColumn(BATCH, F.coalesce(column, F.lit("no date")))
    merge_batches(state_of(rows), table)
    newest = rows.agg(F.max(column)).first()[0]
    merge_batches(state_of(rows.where(F.col(column) == newest)), table)


def level_progress_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge level attempts into a table keyed by record id, a batch per trigger date, one of them twice; returns it."""
    table = table or scratch_table("level_attempts_by_id")
    rows = apply_spec(read_landed(spark, feed_path(root, "record_feed")), LEVEL_PROGRESS)
    _merge_days(rows, "triggerDate", lambda days: latest_attempts(days, BATCH), table)
    fold_batches(spark, table, latest_attempts)
    return latest_attempts(spark.table(table)).select(*LEVEL_KEY_COLUMNS)


LEVEL_PROGRESS_UPSERT_SQL = f"""
WITH l AS ({LEVEL_PROGRESS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY eventID ORDER BY bugSteps DESC NULLS LAST, triggerDate DESC NULLS LAST, triggerTime DESC NULLS LAST, buildingID DESC NULLS LAST, buyLives DESC NULLS LAST, channelCode DESC NULLS LAST, deviceID DESC NULLS LAST, deviceModel DESC NULLS LAST, eventID DESC NULLS LAST, failLevel DESC NULLS LAST, getCoins DESC NULLS LAST, levelNum DESC NULLS LAST, platform DESC NULLS LAST, playerID DESC NULLS LAST, plotID DESC NULLS LAST, quitLevel DESC NULLS LAST, surplusSteps DESC NULLS LAST, useBoosterBig DESC NULLS LAST, useBoosterBomb DESC NULLS LAST, useBoosterSmall DESC NULLS LAST, usePrePropColorBomb DESC NULLS LAST, usePrePropLuck DESC NULLS LAST, usePrePropPlane DESC NULLS LAST, winLevel DESC NULLS LAST) AS rn
      FROM l WHERE eventID IS NOT NULL)
SELECT eventID, playerID, levelNum, triggerTime, winLevel, failLevel, quitLevel, getCoins FROM r WHERE rn = 1
"""


# --- account profiles -----------------------------------------------------------------------------------------------

PLACE_FIELDS = ["servername", "province", "city", "machinecode", "ip"]


def account_session_batch(raw: DataFrame) -> DataFrame:
    """Account session rows (full stamps, cast ids) with the record's trimmed raw id kept for counting."""
    rows = raw.where(ACCOUNT_SESSIONS.keep()).select(*ACCOUNT_SESSIONS.projection(),
                                                      F.trim(F.col("id")).alias("raw_id"))
    return rows.where(F.col("gameuserid").isNotNull() & F.col("endtime").isNotNull())


def account_members(rows: DataFrame) -> DataFrame:
    """One row per account and counted session of each ``batch``: the trimmed record id, or for a row without one the row itself.

    Rows without an id are told apart by their content and a number among identical ones, so the same day gives the same members.
    """
    same = Window.partitionBy(BATCH, "content").orderBy("content")
    named = rows.withColumn("content", F.when(F.col("raw_id").isNull(), F.sha2(F.to_json(F.struct(*rows.columns)), 256)))
    unnamed = named.where("content IS NOT NULL").withColumn("member", F.concat_ws(":", F.lit("row"), "content", F.row_number().over(same)))
    members = named.where("content IS NULL").withColumn("member", F.concat(F.lit("id:"), "raw_id")).unionByName(unnamed)
    return members.groupBy(BATCH, "gameuserid", "member").agg(
        *[latest_non_null(f, "endtime").alias(f) for f in PLACE_FIELDS], F.min("starttime").alias("first_start"), F.max("endtime").alias("last_end"))


def account_profile_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge account session records into the account profiles, a batch per date, one of them twice; returns the profiles."""
    table = table or scratch_table("account_profile")
    rows = account_session_batch(account_records(spark, root))
    _merge_days(rows, "date", account_members, table)
    latest = spark.table(table).groupBy("gameuserid").agg(
        *[F.max(f).alias(f) for f in PLACE_FIELDS], F.min("first_start").alias("first_start"), F.max("last_end").alias("last_end"),
        F.count_distinct("member").alias("sessions"))
    return latest.select("gameuserid", *[F.col(f"{f}.v").alias(f) for f in PLACE_FIELDS], "first_start", "last_end", "sessions")


ACCOUNT_PROFILE_UPSERT_SQL = f"""
WITH r AS (SELECT * FROM account_log WHERE length(CAST("timestamp" AS VARCHAR)) > 13),
a AS (SELECT {lenient_long_sql("gameuserid")} AS g, trim(id) AS tid, servername, province, city, machinecode, ip,
             starttime, endtime FROM r)
SELECT g AS gameuserid,
       max((endtime, servername)) FILTER (WHERE servername IS NOT NULL)[2] AS servername,
       max((endtime, province)) FILTER (WHERE province IS NOT NULL)[2] AS province,
       max((endtime, city)) FILTER (WHERE city IS NOT NULL)[2] AS city,
       max((endtime, machinecode)) FILTER (WHERE machinecode IS NOT NULL)[2] AS machinecode,
       max((endtime, ip)) FILTER (WHERE ip IS NOT NULL)[2] AS ip,
       min(starttime) AS first_start, max(endtime) AS last_end,
       count(DISTINCT tid) + count(*) FILTER (WHERE tid IS NULL) AS sessions
FROM a WHERE g IS NOT NULL AND endtime IS NOT NULL GROUP BY g
"""
