"""Gameplay analytics over the game-play and death detail rows.

One bot player holds about a tenth of all gameplay rows, so per-player work
uses aggregations with map-side combining or the bucketed ordered operators
of ``loglift.operators.ordered``, never a window over all of a player's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglift.functions.timefmt import epoch_date
from loglift.jobs.gameplay import BATTLE_PLAYS_SQL, PLAYER_DEATHS_SQL
from loglift.jobs.loads import feed_path
from loglift.jobs.logins import SESSION_LOGINS_SQL
from loglift.operators.ordered import asof_join, sessionize
from loglift.plans.spec import apply_spec
from loglift.plans.specs import BATTLE_PLAYS, PLAYER_DEATHS, SESSION_LOGINS
from loglift.sources.files import read_landed


def gameplay_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, feed_path(root, "gameplay_log"))


def battle_rows(spark: SparkSession, root: str) -> DataFrame:
    return apply_spec(gameplay_feed(spark, root), BATTLE_PLAYS)


def death_rows(spark: SparkSession, root: str) -> DataFrame:
    return apply_spec(gameplay_feed(spark, root), PLAYER_DEATHS)


def is_win(result: Column) -> Column:
    """A battle result of 'win' after trimming, in any case."""
    return F.lower(F.trim(result)) == "win"


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def win_rate_by_map_of(battles: DataFrame) -> DataFrame:
    rows = battles.where(F.col("battle_result").isNotNull())
    return (rows.groupBy("map_id").agg(F.count(F.lit(1)).alias("battles"),
                                       _count_if(is_win(F.col("battle_result"))).alias("wins"))
                .withColumn("win_rate", F.col("wins") / F.col("battles")))


def battle_win_rate_by_map(spark: SparkSession, root: str) -> DataFrame:
    """Battles, wins and win rate per map."""
    return win_rate_by_map_of(battle_rows(spark, root))


_B = f"WITH b AS ({BATTLE_PLAYS_SQL})"

BATTLE_WIN_RATE_BY_MAP_SQL = _B + """
SELECT map_id, count(*) AS battles, count(*) FILTER (WHERE lower(trim(battle_result)) = 'win') AS wins,
       wins / battles AS win_rate
FROM b WHERE battle_result IS NOT NULL GROUP BY map_id
"""


def first_clear_stats(spark: SparkSession, root: str) -> DataFrame:
    """How often first attempts at each checkpoint are won."""
    rows = battle_rows(spark, root).where(F.col("battle_isFirst") & F.col("battle_result").isNotNull())
    return (rows.groupBy("map_id", "check_id").agg(
        F.count(F.lit(1)).alias("first_attempts"), _count_if(is_win(F.col("battle_result"))).alias("first_wins"))
        .withColumn("first_win_rate", F.col("first_wins") / F.col("first_attempts")))


FIRST_CLEAR_STATS_SQL = _B + """
SELECT map_id, check_id, count(*) AS first_attempts,
       count(*) FILTER (WHERE lower(trim(battle_result)) = 'win') AS first_wins, first_wins / first_attempts AS first_win_rate
FROM b WHERE battle_isFirst AND battle_result IS NOT NULL GROUP BY map_id, check_id
"""


def player_daily_battle_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per player and day: battles, wins, total battle time and longest online time."""
    rows = battle_rows(spark, root).where(F.col("user_id").isNotNull() & F.col("date_str").isNotNull())
    res = F.col("battle_result")
    return rows.groupBy("user_id", "date_str").agg(
        F.count(res).alias("battles"), _count_if(is_win(res)).alias("wins"),
        F.coalesce(F.sum("battle_time"), F.lit(0)).cast("long").alias("battle_seconds"),
        F.max("online_time").alias("max_online_time"))


PLAYER_DAILY_BATTLE_SUMMARY_SQL = _B + """
SELECT user_id, date_str, count(battle_result) AS battles,
       count(*) FILTER (WHERE lower(trim(battle_result)) = 'win') AS wins,
       CAST(coalesce(sum(battle_time), 0) AS BIGINT) AS battle_seconds, max(online_time) AS max_online_time
FROM b WHERE user_id IS NOT NULL AND date_str IS NOT NULL GROUP BY user_id, date_str
"""


def death_stats_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Total and average deaths per player."""
    rows = death_rows(spark, root).where(F.col("user_id").isNotNull())
    d = F.col("deaths_count")
    return (rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"), F.count(d).alias("reported"),
                                        F.coalesce(F.sum(d), F.lit(0)).cast("long").alias("total_deaths"))
                .withColumn("avg_deaths", F.when(F.col("reported") > 0,
                                                 F.col("total_deaths") / F.col("reported"))))


DEATH_STATS_BY_USER_SQL = f"""
WITH d AS ({PLAYER_DEATHS_SQL})
SELECT user_id, count(*) AS events, count(deaths_count) AS reported,
       CAST(coalesce(sum(deaths_count), 0) AS BIGINT) AS total_deaths,
       CASE WHEN count(deaths_count) > 0 THEN coalesce(sum(deaths_count), 0) / count(deaths_count) END AS avg_deaths
FROM d WHERE user_id IS NOT NULL GROUP BY user_id
"""

POINTS = ("core_points", "attack_points", "defense_points", "auciliary_points")


def attribute_build_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each player's latest stat build and the share of points in each stat."""
    raw = gameplay_feed(spark, root)
    rows = raw.where(PLAYER_DEATHS.keep()).select(*PLAYER_DEATHS.projection(),
                                                  F.col("eventCreatedAt").alias("event_ms"))
    rows = rows.where(F.col("user_id").isNotNull() & F.col("time_str").isNotNull())
    for p in POINTS:
        rows = rows.where(F.col(p).isNotNull())
    total = sum((F.col(p) for p in POINTS[1:]), F.col(POINTS[0]))
    latest = rows.groupBy("user_id").agg(F.max(F.struct(
        F.col("event_ms").alias("t"), total.alias("total"), *[F.col(p) for p in POINTS])).alias("b"))
    out = latest.select("user_id", *[F.col(f"b.{p}").alias(p) for p in POINTS], F.col("b.total").alias("total_points"))
    shares = [F.when(F.col("total_points") != 0, F.col(p) / F.col("total_points")).alias(p.replace("_points", "_share"))
              for p in POINTS]
    return out.select("*", *shares)


ATTRIBUTE_BUILD_SHARES_SQL = """
WITH d AS (SELECT eventPayload.login.uid AS user_id, eventCreatedAt AS t,
                  eventPayload."attribute".core AS c, eventPayload."attribute".attack AS a,
                  eventPayload."attribute".defense AS f, eventPayload."attribute".auciliary AS x
           FROM gameplay_log WHERE eventName = 'attribute' AND eventPayload.login.uid IS NOT NULL
             AND eventCreatedAt IS NOT NULL
             AND eventPayload."attribute".core IS NOT NULL AND eventPayload."attribute".attack IS NOT NULL
             AND eventPayload."attribute".defense IS NOT NULL AND eventPayload."attribute".auciliary IS NOT NULL),
l AS (SELECT user_id, arg_max((c, a, f, x), (t, c + a + f + x)) AS b FROM d GROUP BY user_id)
SELECT user_id, b[1] AS core_points, b[2] AS attack_points, b[3] AS defense_points, b[4] AS auciliary_points,
       b[1] + b[2] + b[3] + b[4] AS total_points,
       CASE WHEN total_points <> 0 THEN b[1] / total_points END AS core_share,
       CASE WHEN total_points <> 0 THEN b[2] / total_points END AS attack_share,
       CASE WHEN total_points <> 0 THEN b[3] / total_points END AS defense_share,
       CASE WHEN total_points <> 0 THEN b[4] / total_points END AS auciliary_share
FROM l
"""

SESSION_GAP_MS = 30 * 60 * 1000


def gameplay_sessionize(spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each gameplay player's events split into sessions at idle gaps over ``gap_ms``."""
    rows = (gameplay_feed(spark, root)
            .select(F.col("eventPayload.login.uid").alias("uid"), F.col("eventCreatedAt").alias("t"))
            .where(F.col("uid").isNotNull() & F.col("t").isNotNull()))
    s = sessionize(rows, ["uid"], "t", gap_ms)
    return s.select("uid", F.timestamp_millis("session_start_ms").alias("session_start"),
                    F.timestamp_millis("session_end_ms").alias("session_end"), F.col("events").cast("long"))


GAMEPLAY_SESSIONIZE_SQL = """
WITH e AS (SELECT eventPayload.login.uid AS uid, eventCreatedAt AS t FROM gameplay_log
           WHERE eventPayload.login.uid IS NOT NULL AND eventCreatedAt IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY uid ORDER BY t) <= 1800000 THEN 0 ELSE 1 END AS new FROM e),
s AS (SELECT *, sum(new) OVER (PARTITION BY uid ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT uid, make_timestamp(min(t) * 1000) AS session_start, make_timestamp(max(t) * 1000) AS session_end,
       count(*) AS events
FROM s GROUP BY uid, sid
"""


def login_gameplay_asof(spark: SparkSession, root: str) -> DataFrame:
    """Every game-play row with the player's latest session start at or before it."""
    raw = gameplay_feed(spark, root)
    left = (raw.where(BATTLE_PLAYS.keep())
               .select(F.col("eventPayload.login.uid").alias("user_id"), F.col("eventCreatedAt").alias("event_ms"),
                       F.col("eventPayload.check.mapId").alias("map_id"),
                       F.col("eventPayload.battle.battleResult").alias("battle_result"))
               .where(F.col("user_id").isNotNull()))
    sessions = read_landed(spark, feed_path(root, "session_log"))
    right = (sessions.where(SESSION_LOGINS.keep())
             .select(*SESSION_LOGINS.projection(),
                     F.try_multiply(F.col("eventPayload.simple.loginTime"), F.lit(1000).cast("long")).alias("login_ms"))
             .where(F.col("user_id").isNotNull() & F.col("time_str").isNotNull())
             .select("user_id", "login_ms", F.col("time_str").alias("login_time"),
                     F.col("rank_level").alias("login_level")))
    joined = asof_join(left, right, ["user_id"], "event_ms", "login_ms", ["login_time", "login_level"],
                       right_tiebreak=["login_level"])
    return joined.select("user_id", "event_ms", "map_id", "battle_result", "login_time", "login_level")


LOGIN_GAMEPLAY_ASOF_SQL = f"""
WITH l AS (SELECT eventPayload.login.uid AS user_id, eventCreatedAt AS event_ms, eventPayload."check".mapId AS map_id,
                  eventPayload.battle.battleResult AS battle_result
           FROM gameplay_log WHERE eventName = 'attribute' AND eventPayload.login.uid IS NOT NULL),
r AS (SELECT eventPayload.simple.uid AS user_id, eventPayload.simple.loginTime * 1000 AS login_ms,
             strftime(make_timestamp(eventPayload.simple.loginTime * 1000000), '%Y-%m-%d %H:%M:%S') AS login_time,
             eventPayload.simple.level AS login_level
      FROM session_log WHERE eventName = 'userinfo' AND eventPayload.simple.uid IS NOT NULL
        AND eventPayload.simple.loginTime BETWEEN -62135596800 AND 253402300799),
m AS (SELECT l.*, (SELECT arg_max((r.login_time, r.login_level), (r.login_ms, r.login_level)) FROM r
                   WHERE r.user_id = l.user_id AND r.login_ms <= l.event_ms) AS best FROM l)
SELECT user_id, event_ms, map_id, battle_result, best[1] AS login_time, best[2] AS login_level FROM m
"""


def session_gameplay_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per rv player and day: sessions reported and battles fought (0 where none)."""
    sessions = (apply_spec(read_landed(spark, feed_path(root, "session_log")), SESSION_LOGINS)
                .where(F.col("user_id").isNotNull() & F.col("date_str").isNotNull())
                .groupBy("user_id", "date_str").agg(F.count(F.lit(1)).alias("sessions")))
    battles = (battle_rows(spark, root)
               .where(F.col("user_id").isNotNull() & F.col("date_str").isNotNull()
                      & F.col("battle_result").isNotNull())
               .groupBy("user_id", "date_str").agg(F.count(F.lit(1)).alias("battles")))
    return (sessions.join(battles, ["user_id", "date_str"], "full")
                    .select("user_id", "date_str", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
                            F.coalesce("battles", F.lit(0)).cast("long").alias("battles")))


SESSION_GAMEPLAY_ACTIVITY_SQL = f"""
WITH s AS (SELECT user_id, date_str, count(*) AS n FROM ({SESSION_LOGINS_SQL}) x
           WHERE user_id IS NOT NULL AND date_str IS NOT NULL GROUP BY ALL),
b AS (SELECT user_id, date_str, count(*) AS n FROM ({BATTLE_PLAYS_SQL}) y
      WHERE user_id IS NOT NULL AND date_str IS NOT NULL AND battle_result IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.user_id, b.user_id) AS user_id, coalesce(s.date_str, b.date_str) AS date_str,
       coalesce(s.n, 0) AS sessions, coalesce(b.n, 0) AS battles
FROM s FULL OUTER JOIN b ON s.user_id = b.user_id AND s.date_str = b.date_str
"""


def stratified_event_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each gameplay row with an event type kept independently with probability ``fraction``.

    Independent Bernoulli draws give every event type its share in
    expectation, with no per-type totals computed first and no shuffle.
    """
    rows = gameplay_feed(spark, root).where(F.col("eventName").isNotNull())
    return (rows.where(F.rand(seed) < fraction)
                .select("landing_day", "eventName", "eventCreatedAt",
                        F.col("eventPayload.login.uid").alias("uid")))


def session_battle_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per map and day: battles, how many follow a reported session start, and the delay from it.

    Each game-play row is matched to the player's latest session start at or
    before it (the bucketed as-of join); delays are in whole seconds.
    """
    raw = gameplay_feed(spark, root)
    left = (raw.where(BATTLE_PLAYS.keep())
               .select(F.col("eventPayload.login.uid").alias("user_id"), F.col("eventCreatedAt").alias("event_ms"),
                       F.col("eventPayload.check.mapId").alias("map_id"),
                       epoch_date("eventCreatedAt", "ms").alias("date_str"))
               .where(F.col("user_id").isNotNull() & F.col("date_str").isNotNull()))
    sessions = read_landed(spark, feed_path(root, "session_log"))
    right = (sessions.where(SESSION_LOGINS.keep())
             .select(F.col("eventPayload.simple.uid").alias("user_id"),
                     F.try_multiply(F.col("eventPayload.simple.loginTime"), F.lit(1000).cast("long")).alias("login_ms"),
                     F.col("eventPayload.simple.level").alias("level"))
             .where(F.col("user_id").isNotNull() & F.col("login_ms").between(-62135596800000, 253402300799000)))
    joined = asof_join(left, right, ["user_id"], "event_ms", "login_ms", ["login_ms"], right_tiebreak=["level"])
    delay = F.floor((F.col("event_ms") - F.col("login_ms")) / 1000).cast("long")
    return joined.groupBy("map_id", "date_str").agg(
        F.count(F.lit(1)).alias("battles"), F.count("login_ms").alias("after_session"),
        F.avg(delay).alias("avg_delay_s"), F.max(delay).alias("max_delay_s"))


SESSION_BATTLE_DELAY_SQL = """
WITH l AS (SELECT eventPayload.login.uid AS user_id, eventCreatedAt AS event_ms, eventPayload."check".mapId AS map_id,
                  strftime(make_timestamp((eventCreatedAt // 1000) * 1000000), '%Y-%m-%d') AS date_str
           FROM gameplay_log WHERE eventName = 'attribute' AND eventPayload.login.uid IS NOT NULL
             AND eventCreatedAt IS NOT NULL),
r AS (SELECT eventPayload.simple.uid AS user_id, eventPayload.simple.loginTime * 1000 AS login_ms
      FROM session_log WHERE eventName = 'userinfo' AND eventPayload.simple.uid IS NOT NULL
        AND eventPayload.simple.loginTime BETWEEN -62135596800 AND 253402300799),
m AS (SELECT l.*, (SELECT max(r.login_ms) FROM r WHERE r.user_id = l.user_id AND r.login_ms <= l.event_ms) AS login_ms
      FROM l)
SELECT map_id, date_str, count(*) AS battles, count(login_ms) AS after_session,
       avg(floor((event_ms - login_ms) / 1000)) AS avg_delay_s, CAST(max(floor((event_ms - login_ms) / 1000)) AS BIGINT) AS max_delay_s
FROM m GROUP BY ALL
"""


def map_progression_of(battles: DataFrame) -> DataFrame:
    """Per player and map, the first day on it, beside the player's highest map and the highest checkpoint there."""
    maps = battles.where("user_id IS NOT NULL AND map_id IS NOT NULL").groupBy("user_id", "map_id").agg(
        F.min("date_str").alias("first_date"), F.max("check_id").alias("check_id"))
    top = F.max(F.struct("map_id", "check_id")).over(Window.partitionBy("user_id"))  # a row per map, however much was played
    return maps.withColumn("top", top).select("user_id", "map_id", "first_date", F.col("top.map_id").alias("highest_map"),
                                              F.col("top.check_id").alias("highest_check"))


def map_progression(spark: SparkSession, root: str) -> DataFrame:
    """How far each player has come, and when each map was reached."""
    return map_progression_of(battle_rows(spark, root))


MAP_PROGRESSION_SQL = f"""
WITH b AS (SELECT * FROM ({BATTLE_PLAYS_SQL}) WHERE user_id IS NOT NULL AND map_id IS NOT NULL),
h AS (SELECT user_id, max(map_id) AS highest_map FROM b GROUP BY user_id),
c AS (SELECT h.user_id, highest_map, max(check_id) AS highest_check FROM h JOIN b ON b.user_id = h.user_id AND b.map_id = highest_map GROUP BY ALL)
SELECT b.user_id, b.map_id, min(date_str) AS first_date, highest_map, highest_check FROM b JOIN c ON c.user_id = b.user_id GROUP BY ALL
"""
