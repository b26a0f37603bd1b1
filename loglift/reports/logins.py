"""Login analytics over the combined login table (both games' login feeds).

Every report is an aggregation with map-side combining, or one of the
bucketed ordered operators, so a very frequent test account does not pin one
task.  Each ``(spark, root)`` function derives the login rows from the landed
feeds under ``root``; the ``*_of`` functions take login rows directly, so the
same logic runs over an already loaded login table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglift.jobs.loads import feed_path
from loglift.jobs.logins import SCENE_LOGINS_SQL, SESSION_LOGINS_SQL, USER_LOGIN_TABLE_SQL, login_rows, \
    scene_login_rows, session_login_rows
from loglift.operators.joins import join_null_safe
from loglift.operators.ordered import longest_streak, next_in_order, value_runs
from loglift.operators.quantiles import exact_lower_quantile
from loglift.sources.files import read_landed

_LOGINS = f"WITH logins AS ({USER_LOGIN_TABLE_SQL})"


def _day_number(c) -> F.Column:
    return F.unix_date(F.to_date(c))


def daily_active_users_of(logins: DataFrame) -> DataFrame:
    return (logins.where(F.col("user_id").isNotNull() & F.col("date_str").isNotNull())
                  .groupBy("game_id", "date_str").agg(F.count_distinct("user_id").alias("active_users")))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct players logging in per game and day."""
    return daily_active_users_of(login_rows(spark, root))


DAILY_ACTIVE_USERS_SQL = _LOGINS + """
SELECT game_id, date_str, count(DISTINCT user_id) AS active_users FROM logins
WHERE user_id IS NOT NULL AND date_str IS NOT NULL GROUP BY game_id, date_str
"""


def approx_daily_users(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct daily players per game (HyperLogLog++, fixed memory per group)."""
    return (login_rows(spark, root).where(F.col("user_id").isNotNull() & F.col("date_str").isNotNull())
            .groupBy("game_id", "date_str").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users")))


def hourly_logins(spark: SparkSession, root: str) -> DataFrame:
    """Logins per game, day and UTC hour of day."""
    rows = login_rows(spark, root).where(F.col("time_str").isNotNull())
    return (rows.groupBy("game_id", "date_str", F.substring("time_str", 12, 2).cast("int").alias("hour"))
                .agg(F.count(F.lit(1)).alias("logins")))


HOURLY_LOGINS_SQL = _LOGINS + """
SELECT game_id, date_str, CAST(substr(time_str, 12, 2) AS INTEGER) AS hour, count(*) AS logins FROM logins
WHERE time_str IS NOT NULL GROUP BY ALL
"""


def first_days_of(logins: DataFrame) -> DataFrame:
    """Each player's first login day per game: (game_id, user_id, first_day)."""
    return (logins.where(F.col("user_id").isNotNull() & F.col("date_str").isNotNull())
                  .groupBy("game_id", "user_id").agg(F.min("date_str").alias("first_day")))


def new_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Players whose first login falls on each day, per game."""
    firsts = first_days_of(login_rows(spark, root))
    return (firsts.groupBy("game_id", F.col("first_day").alias("date_str"))
                  .agg(F.count(F.lit(1)).alias("new_users")))


NEW_USERS_DAILY_SQL = _LOGINS + """
, f AS (SELECT game_id, user_id, min(date_str) AS d FROM logins WHERE user_id IS NOT NULL AND date_str IS NOT NULL
        GROUP BY ALL)
SELECT game_id, d AS date_str, count(*) AS new_users FROM f GROUP BY ALL
"""


def retention_cohorts_of(logins: DataFrame, offsets=(1, 7)) -> DataFrame:
    """Cohort sizes and retained players per (game, first day, offset), from one pass over login days.

    Each player's first day comes from a window over that player's distinct
    login days (at most one row per calendar day), so no join back is needed.
    """
    valid = logins.where(F.col("user_id").isNotNull() & F.col("date_str").isNotNull())
    days = valid.select("game_id", "user_id", "date_str").distinct()
    player = Window.partitionBy("game_id", "user_id")
    dated = (days.withColumn("cohort_date", F.min("date_str").over(player))
                 .withColumn("offset", F.date_diff(F.to_date("date_str"), F.to_date("cohort_date")).cast("int")))
    counts = (dated.where(F.col("offset").isin(0, *offsets))
                   .groupBy("game_id", "cohort_date", "offset").agg(F.count(F.lit(1)).alias("n")))
    cohorts = (counts.where(F.col("offset") == 0)
                     .select("game_id", "cohort_date", F.col("n").alias("cohort_users"))
                     .withColumn("day_offset", F.explode(F.array(*[F.lit(o) for o in offsets]))))
    retained = counts.where(F.col("offset") != 0).select(
        "game_id", "cohort_date", F.col("offset").alias("day_offset"), F.col("n").alias("retained_users"))
    return (join_null_safe(cohorts, retained, ["game_id", "cohort_date", "day_offset"], "left")
                   .select("game_id", "cohort_date", "day_offset", "cohort_users",
                           F.coalesce("retained_users", F.lit(0)).cast("long").alias("retained_users"))
                   .withColumn("retention", F.col("retained_users") / F.col("cohort_users")))


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Day-1 and day-7 retention of each first-login cohort, per game."""
    return retention_cohorts_of(login_rows(spark, root))


RETENTION_COHORTS_SQL = _LOGINS + """
, d AS (SELECT DISTINCT game_id, user_id, date_str FROM logins WHERE user_id IS NOT NULL AND date_str IS NOT NULL),
f AS (SELECT game_id, user_id, min(date_str) AS cohort_date FROM d GROUP BY ALL),
c AS (SELECT game_id, cohort_date, count(*) AS cohort_users FROM f GROUP BY ALL),
o AS (SELECT * FROM (VALUES (1), (7)) t(day_offset)),
r AS (SELECT f.game_id, f.cohort_date, CAST(CAST(d.date_str AS DATE) - CAST(f.cohort_date AS DATE) AS INTEGER) AS day_offset,
             count(*) AS n
      FROM f JOIN d ON f.game_id IS NOT DISTINCT FROM d.game_id AND f.user_id = d.user_id GROUP BY ALL)
SELECT c.game_id, c.cohort_date, o.day_offset, c.cohort_users, coalesce(r.n, 0) AS retained_users,
       coalesce(r.n, 0) / c.cohort_users AS retention
FROM c CROSS JOIN o
LEFT JOIN r ON r.game_id IS NOT DISTINCT FROM c.game_id AND r.cohort_date = c.cohort_date
            AND r.day_offset = o.day_offset
"""


def session_durations(spark: SparkSession, root: str) -> DataFrame:
    rows = session_login_rows(read_landed(spark, feed_path(root, "session_log")))
    return rows.where(F.col("date_str").isNotNull() & F.col("login_duration").isNotNull())


def login_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per day: sessions, mean, min, max and lower median of session length (ms)."""
    d = F.col("login_duration")
    rows = session_durations(spark, root)
    stats = rows.groupBy("date_str").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg(d).alias("avg_ms"), F.min(d).alias("min_ms"), F.max(d).alias("max_ms"))
    median = exact_lower_quantile(rows, ["date_str"], "login_duration", 0.5, "median_ms")
    return stats.join(median, "date_str").select("date_str", "sessions", "avg_ms", "min_ms", "max_ms",
                                                 F.col("median_ms").cast("long"))


LOGIN_DURATION_STATS_SQL = f"""
WITH s AS ({SESSION_LOGINS_SQL})
SELECT date_str, count(*) AS sessions, avg(login_duration) AS avg_ms, min(login_duration) AS min_ms,
       max(login_duration) AS max_ms, quantile_disc(login_duration, 0.5) AS median_ms
FROM s WHERE date_str IS NOT NULL AND login_duration IS NOT NULL GROUP BY date_str
"""


def approx_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per day: approximate 50th, 90th and 99th percentile session lengths (rank error 1/accuracy)."""
    q = F.percentile_approx("login_duration", [0.5, 0.9, 0.99], accuracy)
    return (session_durations(spark, root).groupBy("date_str")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
            .select("date_str", "sessions", F.col("q")[0].cast("long").alias("p50_ms"),
                    F.col("q")[1].cast("long").alias("p90_ms"), F.col("q")[2].cast("long").alias("p99_ms")))


def login_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive login days per scene player, and its first day."""
    rows = scene_login_rows(read_landed(spark, feed_path(root, "scene_log")))
    rows = rows.where(F.col("user_id").isNotNull() & F.col("date_str").isNotNull())
    best = longest_streak(rows.withColumn("day", _day_number("date_str")), ["user_id"], "day")
    return best.select("user_id", "longest_streak",
                       F.date_from_unix_date("streak_start_day").cast("string").alias("streak_start"))


LOGIN_STREAKS_SQL = f"""
WITH s AS ({SCENE_LOGINS_SQL}),
d AS (SELECT DISTINCT user_id, CAST(date_str AS DATE) AS d FROM s WHERE user_id IS NOT NULL AND date_str IS NOT NULL),
g AS (SELECT user_id, d, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS grp FROM d),
r AS (SELECT user_id, count(*) AS len, min(d) AS start FROM g GROUP BY user_id, grp)
SELECT user_id, CAST(max(len) AS INTEGER) AS longest_streak,
       CAST(arg_min(start, (-len, start)) AS VARCHAR) AS streak_start
FROM r GROUP BY user_id
"""


def rank_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated history of each scene player's rank: one row per period at a rank."""
    raw = read_landed(spark, feed_path(root, "scene_log"))
    rows = (raw.where(F.col("event_name") == "MAIN_SCENE")
               .select(F.col("event_payload.userInfo.id").alias("user_id"),
                       F.col("event_payload.userInfo.rank_lev").alias("rank_level"),
                       F.col("event_created_at").alias("event_ms"))
               .where(F.col("user_id").isNotNull() & F.col("rank_level").isNotNull()
                      & F.col("event_ms").between(-62135596800000, 253402300799999)))
    runs = value_runs(rows, ["user_id"], "event_ms", "rank_level")
    return runs.select("user_id", "rank_level",
                       F.timestamp_millis("valid_from_ms").alias("valid_from"),
                       F.timestamp_millis("valid_to_ms").alias("valid_to"),
                       F.col("valid_to_ms").isNull().alias("is_current"))


RANK_CHANGE_HISTORY_SQL = """
WITH s AS (SELECT event_payload.userInfo.id AS user_id, event_payload.userInfo.rank_lev AS rank_level,
                  event_created_at AS ms
           FROM scene_log WHERE event_name = 'MAIN_SCENE' AND event_payload.userInfo.id IS NOT NULL
             AND event_payload.userInfo.rank_lev IS NOT NULL AND event_created_at IS NOT NULL),
o AS (SELECT *, lag(rank_level) OVER (PARTITION BY user_id ORDER BY ms, rank_level) AS prev FROM s),
p AS (SELECT user_id, rank_level, ms FROM o WHERE prev IS NULL OR prev <> rank_level),
n AS (SELECT *, lead(ms) OVER (PARTITION BY user_id ORDER BY ms, rank_level) AS next_ms FROM p)
SELECT user_id, rank_level, make_timestamp(ms * 1000) AS valid_from,
       make_timestamp(next_ms * 1000) AS valid_to, next_ms IS NULL AS is_current
FROM n
"""


def return_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per game: how many days players wait between consecutive login days, as a histogram.

    Login days are made distinct per player first, so the per-player ordering
    holds at most one row per calendar day however often a test account logs in.
    """
    days = (login_rows(spark, root).where(F.col("user_id").isNotNull() & F.col("date_str").isNotNull())
            .select("game_id", "user_id", _day_number("date_str").alias("day")).distinct())
    w = Window.partitionBy("game_id", "user_id").orderBy("day")
    gaps = days.select("game_id", (F.col("day") - F.lag("day").over(w)).alias("gap_days")).where(
        F.col("gap_days").isNotNull())
    return gaps.groupBy("game_id", F.col("gap_days").cast("int").alias("gap_days")).agg(
        F.count(F.lit(1)).alias("returns"))


RETURN_INTERVALS_SQL = _LOGINS + """
, d AS (SELECT DISTINCT game_id, user_id, CAST(date_str AS DATE) AS day FROM logins
        WHERE user_id IS NOT NULL AND date_str IS NOT NULL),
g AS (SELECT game_id, day - lag(day) OVER (PARTITION BY game_id, user_id ORDER BY day) AS gap FROM d)
SELECT game_id, CAST(gap AS INTEGER) AS gap_days, count(*) AS returns FROM g WHERE gap IS NOT NULL GROUP BY ALL
"""


def weekly_active_of(logins: DataFrame) -> DataFrame:
    """Players per game and ISO week.  Each player also counts towards the week after, so no weeks are joined."""
    week = F.date_trunc("week", F.to_date("date_str")).cast("date")
    played = logins.where("user_id IS NOT NULL AND date_str IS NOT NULL").select("game_id", "user_id", week.alias("week")).distinct()
    seen = F.explode(F.array(F.struct("week", F.lit(True).alias("now")), F.struct(F.date_add("week", 7).alias("week"), F.lit(False).alias("now"))))
    players = (played.select("game_id", "user_id", seen.alias("s")).groupBy("game_id", "user_id", F.col("s.week").alias("week"))
               .agg(F.bool_or("s.now").alias("now"), F.bool_or(~F.col("s.now")).alias("before")))
    weeks = players.groupBy("game_id", "week").agg(
        F.count_if("now").alias("active_users"), F.count_if("before").alias("previous_users"), F.count_if(F.col("now") & F.col("before")).alias("returned_users"))
    return weeks.where("active_users > 0").select(
        "game_id", F.col("week").cast("string").alias("week_start"), "active_users", "previous_users", "returned_users",
        F.when(F.col("previous_users") > 0, F.col("returned_users") / F.col("previous_users")).alias("return_share"))


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct players per game and ISO week, and how many of the week before came back."""
    return weekly_active_of(login_rows(spark, root))


WEEKLY_ACTIVE_USERS_SQL = _LOGINS + """
, w AS (SELECT DISTINCT game_id, user_id, CAST(date_trunc('week', CAST(date_str AS DATE)) AS DATE) AS week
        FROM logins WHERE user_id IS NOT NULL AND date_str IS NOT NULL),
a AS (SELECT game_id, week, count(*) AS n FROM w GROUP BY ALL),
r AS (SELECT w.game_id, w.week, count(*) AS n FROM w JOIN w p ON p.game_id IS NOT DISTINCT FROM w.game_id AND p.user_id = w.user_id
      AND p.week = w.week - 7 GROUP BY ALL)
SELECT a.game_id, CAST(a.week AS VARCHAR) AS week_start, a.n AS active_users, coalesce(p.n, 0) AS previous_users,
       coalesce(r.n, 0) AS returned_users, coalesce(r.n, 0) / p.n AS return_share
FROM a LEFT JOIN a p ON p.game_id IS NOT DISTINCT FROM a.game_id AND p.week = a.week - 7
       LEFT JOIN r ON r.game_id IS NOT DISTINCT FROM a.game_id AND r.week = a.week
"""


def next_events_of(events: DataFrame) -> DataFrame:
    """What follows each kind of event, from rows (game_id, user_id, event, ms) that may repeat."""
    player = F.struct("game_id", "user_id").alias("player")  # a struct, so that players of a game named NULL stay together
    ordered = next_in_order(events.select(player, "event", "ms").distinct(), ["player"], ["ms", "event"], ["event", "ms"])
    steps = ordered.groupBy(F.col("player.game_id").alias("game_id"), "event", "next_event").agg(
        F.count("*").alias("transitions"), (F.avg(F.col("next_ms") - F.col("ms")) / 1000).alias("avg_gap_seconds"))
    total = F.sum("transitions").over(Window.partitionBy("game_id", "event"))
    return steps.select("game_id", "event", "next_event", "transitions", (F.col("transitions") / total).alias("share"), "avg_gap_seconds")


def scene_next_events(spark: SparkSession, root: str) -> DataFrame:
    """What scene players do next after each kind of event, and how soon."""
    rows = read_landed(spark, feed_path(root, "scene_log")).select(
        F.col("tracking_id").alias("game_id"), F.col("event_payload.userInfo.id").alias("user_id"),
        F.lower(F.trim("event_name")).alias("event"), F.col("event_created_at").alias("ms"))
    return next_events_of(rows.where("user_id IS NOT NULL AND event IS NOT NULL AND ms IS NOT NULL"))


SCENE_NEXT_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT tracking_id AS game_id, event_payload.userInfo.id AS user_id, lower(trim(event_name)) AS event, event_created_at AS ms
           FROM scene_log WHERE event_payload.userInfo.id IS NOT NULL AND event_name IS NOT NULL AND event_created_at IS NOT NULL),
n AS (SELECT *, lead(event) OVER w AS next_event, lead(ms) OVER w AS next_ms FROM e WINDOW w AS (PARTITION BY game_id, user_id ORDER BY ms, event))
SELECT game_id, event, next_event, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY game_id, event) AS share,
       avg(next_ms - ms) / 1000 AS avg_gap_seconds
FROM n GROUP BY game_id, event, next_event
"""
