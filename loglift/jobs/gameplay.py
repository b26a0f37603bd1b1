"""Gameplay loads: one gameplay feed into the game-play and death detail tables.

Both tables take the same event type, so ``gameplay_tables`` writes them from a
single scan of the feed (see ``loglift.plans.route``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglift.jobs.loads import feed_path, load, load_routed, read_back
from loglift.plans.specs import BATTLE_PLAYS, GAMEPLAY_SPECS, PLAYER_DEATHS
from loglift.plans.workspace import scratch_table
from loglift.sources.files import read_landed

# Equivalent SQL of the game-play detail rows (DuckDB dialect).
BATTLE_PLAYS_SQL = """
SELECT trackingId AS game_id, eventPayload.login.uid AS user_id,
       eventPayload."check".mapId AS map_id, eventPayload."check".checkId AS check_id,
       eventPayload.battle.battleTime AS battle_time, eventPayload.battle.onlineTime AS online_time,
       eventPayload.battle.isFirst AS battle_isFirst, eventPayload.battle.battleResult AS battle_result,
       strftime(make_timestamp((eventCreatedAt // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS time_str,
       strftime(make_timestamp((eventCreatedAt // 1000) * 1000000), '%Y-%m-%d') AS date_str
FROM gameplay_log
WHERE eventName = 'attribute'
"""

# Equivalent SQL of the death detail rows (DuckDB dialect).
PLAYER_DEATHS_SQL = """
SELECT trackingId AS game_id, eventPayload.login.uid AS user_id,
       eventPayload."attribute".core AS core_points, eventPayload."attribute".attack AS attack_points,
       eventPayload."attribute".defense AS defense_points, eventPayload."attribute".auciliary AS auciliary_points,
       eventPayload.deaths.deathsCount AS deaths_count,
       strftime(make_timestamp((eventCreatedAt // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS time_str,
       strftime(make_timestamp((eventCreatedAt // 1000) * 1000000), '%Y-%m-%d') AS date_str
FROM gameplay_log
WHERE eventName = 'attribute'
"""

# Equivalent SQL of the rows written per gameplay table.
GAMEPLAY_TABLES_SQL = """
SELECT t.target, (SELECT count(*) FROM gameplay_log WHERE eventName = 'attribute') AS rows
FROM (VALUES ('battle_plays'), ('player_deaths')) AS t(target)
"""


def battle_plays(spark: SparkSession, root: str, day: str | None = None, table: str | None = None) -> DataFrame:
    """Append gameplay events' map, checkpoint and battle result to the game-play table."""
    target = table or scratch_table("dwd_user_game_play")
    load(read_landed(spark, feed_path(root, "gameplay_log"), day), BATTLE_PLAYS, target)
    return read_back(spark, target, BATTLE_PLAYS)


def player_deaths(spark: SparkSession, root: str, day: str | None = None, table: str | None = None) -> DataFrame:
    """Append gameplay events' stat points and death counts to the death table."""
    target = table or scratch_table("dwd_dark_death")
    load(read_landed(spark, feed_path(root, "gameplay_log"), day), PLAYER_DEATHS, target)
    return read_back(spark, target, PLAYER_DEATHS)


def gameplay_tables(spark: SparkSession, root: str, day: str | None = None,
                    tables: dict[str, str] | None = None) -> DataFrame:
    """Both gameplay tables from one scan; returns rows written per target."""
    tables = tables or {"battle_plays": scratch_table("dwd_user_game_play"),
                        "player_deaths": scratch_table("dwd_dark_death")}
    raw = read_landed(spark, feed_path(root, "gameplay_log"), day)
    return load_routed(raw, GAMEPLAY_SPECS, tables, mode="append")
