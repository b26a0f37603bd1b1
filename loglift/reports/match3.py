"""Match-3 analytics over the four record tables (levels, custom reports, logins, purchases).

Level, day and currency groups are few, and each can be large, so every report
is a grouped aggregation that Spark combines map-side before the shuffle;
distinct counts are planned as a two-step aggregation on (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglift.functions.timefmt import epoch_time
from loglift.jobs.loads import feed_path
from loglift.jobs.records import CUSTOM_EVENTS_SQL, DEVICE_LOGINS_SQL, ITEM_PURCHASES_SQL, LEVEL_PROGRESS_SQL
from loglift.operators.joins import join_null_safe
from loglift.operators.ordered import asof_join, next_in_order, running_sum
from loglift.operators.quantiles import exact_lower_quantile
from loglift.operators.topk import top_k
from loglift.plans.spec import apply_spec
from loglift.plans.specs import CUSTOM_EVENTS, DEVICE_LOGINS, ITEM_PURCHASES, LEVEL_PROGRESS
from loglift.sources.files import read_landed


def _rows(spark: SparkSession, root: str, spec) -> DataFrame:
    return apply_spec(read_landed(spark, feed_path(root, "record_feed")), spec)


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def level_funnel_of(levels: DataFrame) -> DataFrame:
    return (levels.groupBy("levelNum").agg(
        F.count(F.lit(1)).alias("attempts"), F.count("winLevel").alias("wins"), F.count("failLevel").alias("fails"),
        F.count("quitLevel").alias("quits"), F.count_distinct("playerID").alias("players"))
        .withColumn("win_rate", F.col("wins") / F.col("attempts")))


def level_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, wins, fails, quits and players per level."""
    return level_funnel_of(_rows(spark, root, LEVEL_PROGRESS))


_L = f"WITH l AS ({LEVEL_PROGRESS_SQL})"

LEVEL_FUNNEL_SQL = _L + """
SELECT levelNum, count(*) AS attempts, count(winLevel) AS wins, count(failLevel) AS fails, count(quitLevel) AS quits,
       count(DISTINCT playerID) AS players, wins / attempts AS win_rate
FROM l GROUP BY levelNum
"""


def hardest_levels(spark: SparkSession, root: str, n: int = 10, min_attempts: int = 100) -> DataFrame:
    """The ``n`` levels with the highest fail rate among levels with at least ``min_attempts``."""
    funnel = level_funnel(spark, root).where(F.col("levelNum").isNotNull() & (F.col("attempts") >= min_attempts))
    rated = funnel.select("levelNum", "attempts", "fails", (F.col("fails") / F.col("attempts")).alias("fail_rate"))
    order = [F.col("fail_rate").desc(), F.col("levelNum").asc()]
    top = rated.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "levelNum", "attempts", "fails", "fail_rate")


HARDEST_LEVELS_SQL = _L + """
, f AS (SELECT levelNum, count(*) AS attempts, count(failLevel) AS fails FROM l WHERE levelNum IS NOT NULL
        GROUP BY levelNum HAVING count(*) >= 100)
SELECT CAST(row_number() OVER (ORDER BY fails / attempts DESC, levelNum) AS INTEGER) AS rank, levelNum, attempts, fails,
       fails / attempts AS fail_rate
FROM f ORDER BY rank LIMIT 10
"""

BOOSTERS = (("useBoosterBig", "booster_big"), ("useBoosterBomb", "booster_bomb"), ("useBoosterSmall", "booster_small"),
            ("usePrePropColorBomb", "prop_color_bomb"), ("usePrePropLuck", "prop_luck"),
            ("usePrePropPlane", "prop_plane"))


def booster_usage_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Boosters and pre-level props used per level."""
    return _rows(spark, root, LEVEL_PROGRESS).groupBy("levelNum").agg(
        F.count(F.lit(1)).alias("attempts"), *[_sum0(src).alias(out) for src, out in BOOSTERS])


BOOSTER_USAGE_BY_LEVEL_SQL = _L + "\nSELECT levelNum, count(*) AS attempts, " + ", ".join(
    f"CAST(coalesce(sum({src}), 0) AS BIGINT) AS {out}" for src, out in BOOSTERS) + " FROM l GROUP BY levelNum"


def coin_economy_daily(spark: SparkSession, root: str) -> DataFrame:
    """Coins earned and lives bought per day and install channel."""
    rows = _rows(spark, root, LEVEL_PROGRESS).where(F.col("triggerDate").isNotNull())
    return rows.groupBy("triggerDate", "channelCode").agg(
        F.count(F.lit(1)).alias("attempts"), _sum0("getCoins").alias("coins"), _sum0("buyLives").alias("lives_bought"),
        F.count_distinct("playerID").alias("players"))


COIN_ECONOMY_DAILY_SQL = _L + """
SELECT triggerDate, channelCode, count(*) AS attempts, CAST(coalesce(sum(getCoins), 0) AS BIGINT) AS coins,
       CAST(coalesce(sum(buyLives), 0) AS BIGINT) AS lives_bought, count(DISTINCT playerID) AS players
FROM l WHERE triggerDate IS NOT NULL GROUP BY ALL
"""


def revenue_by_item_daily(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, items and amount spent per day, item type and currency."""
    rows = _rows(spark, root, ITEM_PURCHASES).where(F.col("statDate").isNotNull())
    return rows.groupBy("statDate", "itemType", "moneyType").agg(
        F.count(F.lit(1)).alias("purchases"), _sum0("itemCnt").alias("items"), _sum0("price").alias("amount"),
        F.count_distinct("userID").alias("buyers"))


_P = f"WITH p AS ({ITEM_PURCHASES_SQL})"

REVENUE_BY_ITEM_DAILY_SQL = _P + """
SELECT statDate, itemType, moneyType, count(*) AS purchases, CAST(coalesce(sum(itemCnt), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(price), 0) AS BIGINT) AS amount, count(DISTINCT userID) AS buyers
FROM p WHERE statDate IS NOT NULL GROUP BY ALL
"""


def top_spenders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` players spending most in each currency (ties: smaller player id first)."""
    rows = _rows(spark, root, ITEM_PURCHASES).where(
        F.col("userID").isNotNull() & F.col("moneyType").isNotNull() & F.col("price").isNotNull())
    totals = rows.groupBy("moneyType", "userID").agg(F.sum("price").cast("long").alias("total"))
    ranked = top_k(totals, ["moneyType"], [F.col("total").desc(), F.col("userID").asc()], n, entity=["userID"])
    return ranked.select("moneyType", "rank", "userID", "total")


TOP_SPENDERS_SQL = _P + """
, t AS (SELECT moneyType, userID, sum(price) AS total FROM p
        WHERE userID IS NOT NULL AND moneyType IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
r AS (SELECT moneyType, CAST(row_number() OVER (PARTITION BY moneyType ORDER BY total DESC, userID) AS INTEGER) AS rank,
             userID, CAST(total AS BIGINT) AS total FROM t)
SELECT * FROM r WHERE rank <= 10
"""


def device_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Logins and devices per day by platform (case and spaces folded) and network type."""
    rows = _rows(spark, root, DEVICE_LOGINS).where(F.col("createDate").isNotNull())
    return rows.groupBy("createDate", F.lower(F.trim("platform")).alias("platform"), "netMode").agg(
        F.count(F.lit(1)).alias("logins"), F.count_distinct("deviceID").alias("devices"))


DEVICE_MIX_DAILY_SQL = f"""
WITH d AS ({DEVICE_LOGINS_SQL})
SELECT createDate, lower(trim(platform)) AS platform, netMode, count(*) AS logins, count(DISTINCT deviceID) AS devices
FROM d WHERE createDate IS NOT NULL GROUP BY ALL
"""


def accounts_per_device(spark: SparkSession, root: str) -> DataFrame:
    """Devices used by two or more accounts, with their account and user counts."""
    raw = read_landed(spark, feed_path(root, "record_feed"))
    cols = ["deviceID", "accountID", "userID"]
    rows = (apply_spec(raw, DEVICE_LOGINS).select(*cols)
            .unionByName(apply_spec(raw, CUSTOM_EVENTS).select(*cols))
            .where(F.col("deviceID").isNotNull() & F.col("accountID").isNotNull()))
    return (rows.groupBy("deviceID").agg(F.count_distinct("accountID").alias("accounts"),
                                         F.count_distinct("userID").alias("users"))
                .where(F.col("accounts") >= 2))


ACCOUNTS_PER_DEVICE_SQL = f"""
WITH r AS (SELECT deviceID, accountID, userID FROM ({DEVICE_LOGINS_SQL}) a
           UNION ALL SELECT deviceID, accountID, userID FROM ({CUSTOM_EVENTS_SQL}) b)
SELECT deviceID, count(DISTINCT accountID) AS accounts, count(DISTINCT userID) AS users
FROM r WHERE deviceID IS NOT NULL AND accountID IS NOT NULL GROUP BY deviceID HAVING count(DISTINCT accountID) >= 2
"""


def custom_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Custom report volume per day and event value."""
    rows = _rows(spark, root, CUSTOM_EVENTS).where(F.col("createDate").isNotNull())
    return rows.groupBy("createDate", "eventValue").agg(
        F.count(F.lit(1)).alias("reports"), _sum0("eventCnt").alias("events"),
        F.count_distinct("userID").alias("players"))


CUSTOM_EVENT_COUNTS_SQL = f"""
WITH c AS ({CUSTOM_EVENTS_SQL})
SELECT createDate, eventValue, count(*) AS reports, CAST(coalesce(sum(eventCnt), 0) AS BIGINT) AS events,
       count(DISTINCT userID) AS players
FROM c WHERE createDate IS NOT NULL GROUP BY ALL
"""


def level_attempts_to_win(spark: SparkSession, root: str) -> DataFrame:
    """Per player and level: first winning attempt's time and attempts made before it.

    Resent records (equal ``eventID``) count once; the copy kept is the
    greatest by its column values, so the choice does not depend on order.
    """
    rows = (_rows(spark, root, LEVEL_PROGRESS)
            .where(F.col("playerID").isNotNull() & F.col("levelNum").isNotNull() & F.col("triggerTime").isNotNull())
            .select("eventID", "playerID", "levelNum", "triggerTime", "winLevel"))
    keyed = (rows.where(F.col("eventID").isNotNull()).groupBy("eventID")
                 .agg(F.max(F.struct("playerID", "levelNum", "triggerTime", "winLevel")).alias("r"))
                 .select("r.*"))
    attempts = keyed.unionByName(rows.where(F.col("eventID").isNull()).drop("eventID"))
    wins = (attempts.where(F.col("winLevel").isNotNull()).groupBy("playerID", "levelNum")
                    .agg(F.min("triggerTime").alias("first_win")))
    before = (attempts.join(wins, ["playerID", "levelNum"])
                      .groupBy("playerID", "levelNum", "first_win")
                      .agg(F.count(F.when(F.col("triggerTime") < F.col("first_win"), F.lit(1))).alias("attempts_before")))
    return before.select("playerID", "levelNum", "first_win", "attempts_before")


LEVEL_ATTEMPTS_TO_WIN_SQL = _L + """
, k AS (SELECT * FROM l WHERE playerID IS NOT NULL AND levelNum IS NOT NULL AND triggerTime IS NOT NULL),
a AS (SELECT playerID, levelNum, triggerTime, winLevel FROM k WHERE eventID IS NULL
      UNION ALL
      SELECT r[1], r[2], r[3], r[4] FROM (SELECT max((playerID, levelNum, triggerTime, winLevel)) AS r FROM k
                                          WHERE eventID IS NOT NULL GROUP BY eventID)),
w AS (SELECT playerID, levelNum, min(triggerTime) AS first_win FROM a WHERE winLevel IS NOT NULL GROUP BY ALL)
SELECT w.playerID, w.levelNum, w.first_win, count(*) FILTER (WHERE a.triggerTime < w.first_win) AS attempts_before
FROM w JOIN a ON a.playerID = w.playerID AND a.levelNum = w.levelNum GROUP BY ALL
"""


def level_drop_off(spark: SparkSession, root: str) -> DataFrame:
    """Per level: players whose most recent recorded attempt is at that level, and their share.

    A player's last attempt is the one with the latest trigger time (ties: the
    higher level), found with one grouped ``max`` per player; levels are few, so
    the share's total is a window over the per-level rows only.
    """
    rows = _rows(spark, root, LEVEL_PROGRESS).where(
        F.col("playerID").isNotNull() & F.col("levelNum").isNotNull() & F.col("triggerTime").isNotNull())
    last = rows.groupBy("playerID").agg(F.max(F.struct("triggerTime", "levelNum")).alias("last"))
    per_level = last.groupBy(F.col("last.levelNum").alias("levelNum")).agg(F.count(F.lit(1)).alias("players_stopped"))
    total = F.sum("players_stopped").over(Window.partitionBy())
    return per_level.select("levelNum", "players_stopped", (F.col("players_stopped") / total).alias("share"))


LEVEL_DROP_OFF_SQL = _L + """
, k AS (SELECT playerID, max((triggerTime, levelNum)) AS last FROM l
        WHERE playerID IS NOT NULL AND levelNum IS NOT NULL AND triggerTime IS NOT NULL GROUP BY playerID),
p AS (SELECT last[2] AS levelNum, count(*) AS players_stopped FROM k GROUP BY 1)
SELECT levelNum, players_stopped, players_stopped / sum(players_stopped) OVER () AS share FROM p
"""


def device_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per device: when and with which account it was first seen, and how many accounts used it.

    Login and custom-report records both carry the device; the first sighting
    is the smallest creation time (ties: smallest account id), one grouped
    ``min`` per device.
    """
    raw = read_landed(spark, feed_path(root, "record_feed"))
    cols = [F.col("value.deviceID").alias("deviceID"), F.col("value.accountID").alias("accountID"),
            F.col("value.createTime").alias("t")]
    rows = (raw.where(DEVICE_LOGINS.keep()).select(*cols)
            .unionByName(raw.where(CUSTOM_EVENTS.keep()).select(*cols))
            .where(F.col("deviceID").isNotNull() & F.col("accountID").isNotNull() & F.col("t").isNotNull()))
    first = rows.groupBy("deviceID").agg(F.min(F.struct("t", "accountID")).alias("f"),
                                         F.count_distinct("accountID").alias("accounts"))
    return first.select("deviceID", epoch_time(F.col("f.t"), "s").alias("first_seen"),
                        F.col("f.accountID").alias("first_account"), "accounts")


DEVICE_FIRST_SEEN_SQL = """
WITH r AS (SELECT value.deviceID AS d, value.accountID AS a, value.createTime AS t FROM record_feed
           WHERE name IN ('LoginRecord', 'CustomReport'))
SELECT d AS deviceID, strftime(make_timestamp(min((t, a))[1] * 1000000), '%Y-%m-%d %H:%M:%S') AS first_seen,
       min((t, a))[2] AS first_account, count(DISTINCT a) AS accounts
FROM r WHERE d IS NOT NULL AND a IS NOT NULL AND t IS NOT NULL GROUP BY d
"""


def level_retry_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per level: failed attempts, how many were retried, and the wait before the retry.

    The next attempt of the same player at the same level is found with the
    bucketed next-row operator (a very frequent player's attempts are ordered
    per hour, not in one task); the median wait is exact.
    """
    rows = (read_landed(spark, feed_path(root, "record_feed")).where(LEVEL_PROGRESS.keep())
            .select(F.col("value.playerID").alias("playerID"), F.col("value.levelNum").alias("levelNum"),
                    F.col("value.eventID").alias("eventID"), F.col("value.failLevel").alias("failLevel"),
                    (F.col("value.triggerTime") * 1000).alias("t"))
            .where(F.col("playerID").isNotNull() & F.col("levelNum").isNotNull()
                   & F.col("t").between(-62135596800000, 253402300799000)))
    with_next = next_in_order(rows, ["playerID", "levelNum"], ["t", "eventID"], ["t"], prefix="next_")
    fails = (with_next.where(F.col("failLevel").isNotNull())
                      .withColumn("gap_s", ((F.col("next_t") - F.col("t")) / 1000).cast("long")))
    stats = fails.groupBy("levelNum").agg(
        F.count(F.lit(1)).alias("failed_attempts"), F.count("gap_s").alias("retried"),
        F.avg("gap_s").alias("avg_gap_s"), F.max("gap_s").alias("max_gap_s"))
    median = exact_lower_quantile(fails, ["levelNum"], "gap_s", 0.5, "median_gap_s")
    return stats.join(median, "levelNum", "left").select(
        "levelNum", "failed_attempts", "retried", "avg_gap_s", "median_gap_s", "max_gap_s")


LEVEL_RETRY_GAPS_SQL = """
WITH a AS (SELECT value.playerID AS p, value.levelNum AS lvl, value.eventID AS e, value.failLevel AS f,
                  value.triggerTime * 1000 AS t
           FROM record_feed WHERE name = 'BurPointRecord' AND value.playerID IS NOT NULL
             AND value.levelNum IS NOT NULL AND value.triggerTime IS NOT NULL),
n AS (SELECT *, lead(t) OVER (PARTITION BY p, lvl ORDER BY t NULLS FIRST, e NULLS FIRST) AS next_t FROM a),
g AS (SELECT lvl, CAST((next_t - t) // 1000 AS BIGINT) AS gap_s FROM n WHERE f IS NOT NULL)
SELECT lvl AS levelNum, count(*) AS failed_attempts, count(gap_s) AS retried, avg(gap_s) AS avg_gap_s,
       quantile_disc(gap_s, 0.5) AS median_gap_s, max(gap_s) AS max_gap_s
FROM g GROUP BY lvl
"""


def purchase_after_fail(spark: SparkSession, root: str, within_s: int = 3600) -> DataFrame:
    """Per level: purchases made within ``within_s`` seconds after the buyer failed that level.

    Each purchase is matched to the same player's latest failed level attempt
    at or before it (bucketed as-of join; level and purchase records carry the
    same player ids), and counted for that level when the gap is short enough.
    """
    raw = read_landed(spark, feed_path(root, "record_feed"))
    fails = (raw.where(LEVEL_PROGRESS.keep() & F.col("value.failLevel").isNotNull())
                .select(F.col("value.playerID").alias("player"), (F.col("value.triggerTime") * 1000).alias("fail_ms"),
                        F.col("value.levelNum").alias("levelNum"))
                .where(F.col("player").isNotNull() & F.col("fail_ms").isNotNull()))
    buys = (raw.where(ITEM_PURCHASES.keep())
               .select(F.col("value.userID").alias("player"), (F.col("value.statTime") * 1000).alias("buy_ms"),
                       F.col("value.price").alias("price"))
               .where(F.col("player").isNotNull() & F.col("buy_ms").isNotNull()))
    matched = asof_join(buys, fails, ["player"], "buy_ms", "fail_ms", ["fail_ms", "levelNum"],
                        right_tiebreak=["levelNum"])
    soon = matched.where(F.col("fail_ms").isNotNull() & (F.col("buy_ms") - F.col("fail_ms") <= within_s * 1000))
    return soon.groupBy("levelNum").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("player").alias("buyers"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("long").alias("amount"))


PURCHASE_AFTER_FAIL_SQL = """
WITH f AS (SELECT value.playerID AS player, value.triggerTime * 1000 AS fail_ms, value.levelNum AS levelNum
           FROM record_feed WHERE name = 'BurPointRecord' AND value.failLevel IS NOT NULL
             AND value.playerID IS NOT NULL AND value.triggerTime IS NOT NULL),
b AS (SELECT value.userID AS player, value.statTime * 1000 AS buy_ms, value.price AS price
      FROM record_feed WHERE name = 'ComsumeReport' AND value.userID IS NOT NULL AND value.statTime IS NOT NULL),
m AS (SELECT b.*, (SELECT arg_max((f.fail_ms, f.levelNum), (f.fail_ms, f.levelNum)) FROM f
                   WHERE f.player = b.player AND f.fail_ms <= b.buy_ms) AS last_fail FROM b)
SELECT last_fail[2] AS levelNum, count(*) AS purchases, count(DISTINCT player) AS buyers,
       CAST(coalesce(sum(price), 0) AS BIGINT) AS amount
FROM m WHERE last_fail IS NOT NULL AND buy_ms - last_fail[1] <= 3600000 GROUP BY 1
"""


def booster_win_lift(spark: SparkSession, root: str) -> DataFrame:
    """Per level: attempts and win rate with and without any booster or pre-level prop used (one pass)."""
    rows = _rows(spark, root, LEVEL_PROGRESS)
    used = sum((F.coalesce(F.col(src), F.lit(0)) for src, _ in BOOSTERS), F.lit(0)) > 0
    won = F.col("winLevel").isNotNull()
    counts = rows.groupBy("levelNum").agg(
        F.count(F.when(used, F.lit(1))).alias("boosted_attempts"),
        F.count(F.when(~used, F.lit(1))).alias("plain_attempts"),
        F.count(F.when(used & won, F.lit(1))).alias("boosted_wins"),
        F.count(F.when(~used & won, F.lit(1))).alias("plain_wins"))
    return counts.select(
        "levelNum", "boosted_attempts", "plain_attempts",
        F.when(F.col("boosted_attempts") > 0, F.col("boosted_wins") / F.col("boosted_attempts")).alias("boosted_win_rate"),
        F.when(F.col("plain_attempts") > 0, F.col("plain_wins") / F.col("plain_attempts")).alias("plain_win_rate"))


BOOSTER_WIN_LIFT_SQL = _L + """
, u AS (SELECT levelNum, winLevel, (coalesce(useBoosterBig, 0) + coalesce(useBoosterBomb, 0) + coalesce(useBoosterSmall, 0)
               + coalesce(usePrePropColorBomb, 0) + coalesce(usePrePropLuck, 0) + coalesce(usePrePropPlane, 0)) > 0 AS b
        FROM l)
SELECT levelNum, count(*) FILTER (WHERE b) AS boosted_attempts, count(*) FILTER (WHERE NOT b) AS plain_attempts,
       CASE WHEN count(*) FILTER (WHERE b) > 0 THEN count(winLevel) FILTER (WHERE b) / count(*) FILTER (WHERE b) END
         AS boosted_win_rate,
       CASE WHEN count(*) FILTER (WHERE NOT b) > 0 THEN count(winLevel) FILTER (WHERE NOT b) / count(*) FILTER (WHERE NOT b) END
         AS plain_win_rate
FROM u GROUP BY levelNum
"""


def cohort_spending(spark: SparkSession, root: str) -> DataFrame:
    """What players have spent by age, per first day, install channel and currency.

    A player's first day and channel come from one aggregation over all four record tables.  Purchases are summed per
    player, day and currency before they meet their cohort, so a very frequent buyer is a few rows.
    """
    feeds = [(LEVEL_PROGRESS, "playerID", "triggerTime", "channelCode"), (CUSTOM_EVENTS, "userID", "createTime", "channelCode"),
             (DEVICE_LOGINS, "userID", "createTime", "channelCode"), (ITEM_PURCHASES, "userID", "statTime", None)]
    records = [_rows(spark, root, spec).select(F.col(player).alias("player"), F.col(time).alias("time"),
                                               (F.col(channel) if channel else F.lit(None).cast("string")).alias("channelCode"))
               for spec, player, time, channel in feeds]
    seen = records[0].unionByName(records[1]).unionByName(records[2]).unionByName(records[3])
    first_channel = F.min(F.when(F.col("channelCode").isNotNull(), F.struct("time", "channelCode")))
    players = seen.where("player IS NOT NULL AND time IS NOT NULL").groupBy("player").agg(
        F.substring(F.min("time"), 1, 10).alias("cohort_date"), first_channel["channelCode"].alias("channelCode"))
    sizes = players.groupBy("cohort_date", "channelCode").agg(F.count("*").alias("cohort_users"))
    spent = (_rows(spark, root, ITEM_PURCHASES).where("userID IS NOT NULL AND statTime IS NOT NULL AND price IS NOT NULL")
             .groupBy(F.col("userID").alias("player"), "moneyType", "statDate").agg(F.sum("price").alias("amount")))
    group = ["cohort_date", "channelCode", "moneyType"]
    ages = (spent.join(players, "player").groupBy(*group, F.datediff(F.to_date("statDate"), F.to_date("cohort_date")).alias("day_offset"))
            .agg(F.sum("amount").alias("amount")))
    so_far = F.sum("amount").over(Window.partitionBy(*group).orderBy("day_offset"))
    return (join_null_safe(ages.withColumn("cumulative_amount", so_far), sizes, ["cohort_date", "channelCode"])
            .select(*group, "day_offset", "cohort_users", "amount", "cumulative_amount",
                    (F.col("cumulative_amount") / F.col("cohort_users")).alias("per_user")))


COHORT_SPENDING_SQL = f"""
WITH buys AS (SELECT * FROM ({ITEM_PURCHASES_SQL}) WHERE "userID" IS NOT NULL AND "statTime" IS NOT NULL),
r AS (SELECT "playerID" AS player, "triggerTime" AS t, "channelCode" AS c FROM ({LEVEL_PROGRESS_SQL})
      UNION ALL SELECT "userID", "createTime", "channelCode" FROM ({CUSTOM_EVENTS_SQL})
      UNION ALL SELECT "userID", "createTime", "channelCode" FROM ({DEVICE_LOGINS_SQL})
      UNION ALL SELECT "userID", "statTime", NULL FROM buys),
p AS (SELECT player, substr(min(t), 1, 10) AS cohort_date, arg_min(c, (t, c)) FILTER (c IS NOT NULL) AS channelCode
      FROM r WHERE player IS NOT NULL AND t IS NOT NULL GROUP BY player),
n AS (SELECT cohort_date, channelCode, count(*) AS cohort_users FROM p GROUP BY ALL),
a AS (SELECT cohort_date, channelCode, "moneyType" AS moneyType, CAST("statDate"::DATE - cohort_date::DATE AS INTEGER) AS day_offset,
             CAST(sum(price) AS BIGINT) AS amount FROM buys JOIN p ON player = "userID" WHERE price IS NOT NULL GROUP BY ALL)
SELECT a.cohort_date, a.channelCode, moneyType, day_offset, cohort_users, amount,
       CAST(sum(amount) OVER w AS BIGINT) AS cumulative_amount, sum(amount) OVER w / cohort_users AS per_user
FROM a JOIN n ON n.cohort_date = a.cohort_date AND n.channelCode IS NOT DISTINCT FROM a.channelCode
WINDOW w AS (PARTITION BY a.cohort_date, a.channelCode, moneyType ORDER BY day_offset)
"""


def match3_player_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per player: level play, logins, devices and spending.

    The four record tables are stacked as rows of the same few facts and summed up per player once, so no table is joined.
    """
    none = F.lit(None)
    facts = {"date_text": "string", "attempt": "int", "login": "int", "purchase": "int", "winLevel": "bigint", "deviceID": "string",
             "moneyType": "string", "price": "bigint"}

    def stacked(spec, player: str, date: str, **own) -> DataFrame:
        given = {"date_text": F.col(date)} | own
        return _rows(spark, root, spec).select(F.col(player).alias("player_id"),
                                               *[given.get(name, none).cast(kind).alias(name) for name, kind in facts.items()])

    rows = (stacked(LEVEL_PROGRESS, "playerID", "triggerDate", attempt=F.lit(1), winLevel=F.col("winLevel"), deviceID=F.col("deviceID"))
            .unionByName(stacked(CUSTOM_EVENTS, "userID", "createDate", deviceID=F.col("deviceID")))
            .unionByName(stacked(DEVICE_LOGINS, "userID", "createDate", login=F.lit(1), deviceID=F.col("deviceID")))
            .unionByName(stacked(ITEM_PURCHASES, "userID", "statDate", purchase=F.lit(1), moneyType=F.col("moneyType"), price=F.col("price"))))
    # A very frequent player is summed up per device first, then over devices.
    sums = ["attempt", "login", "purchase"]
    spent = {f"{kind}_spent": F.sum(F.when(F.col("moneyType") == kind, F.col("price"))) for kind in ("coin", "gem", "cash")}
    devices = rows.where("player_id IS NOT NULL").groupBy("player_id", "deviceID").agg(
        F.min("date_text").alias("first_date"), F.max("date_text").alias("last_date"), F.max("winLevel").alias("highest_level"),
        *[F.count(c).alias(c) for c in sums], *[total.alias(name) for name, total in spent.items()])
    return devices.groupBy("player_id").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"), F.sum("attempt").alias("attempts"),
        F.max("highest_level").alias("highest_level"), F.sum("login").alias("logins"), F.count("deviceID").alias("devices"),
        F.sum("purchase").alias("purchases"), *[_sum0(name).alias(name) for name in spent])


MATCH3_PLAYER_PROFILE_SQL = f"""
WITH r AS (SELECT "playerID" AS p, "triggerDate" AS d, 'a' AS kind, "winLevel" AS w, "deviceID" AS dev, NULL AS money, NULL AS price FROM ({LEVEL_PROGRESS_SQL})
           UNION ALL SELECT "userID", "createDate", 'c', NULL, "deviceID", NULL, NULL FROM ({CUSTOM_EVENTS_SQL})
           UNION ALL SELECT "userID", "createDate", 'l', NULL, "deviceID", NULL, NULL FROM ({DEVICE_LOGINS_SQL})
           UNION ALL SELECT "userID", "statDate", 'p', NULL, NULL, "moneyType", "price" FROM ({ITEM_PURCHASES_SQL}))
SELECT p AS player_id, min(d) AS first_date, max(d) AS last_date, count(*) FILTER (kind = 'a') AS attempts, max(w) AS highest_level,
       count(*) FILTER (kind = 'l') AS logins, count(DISTINCT dev) AS devices, count(*) FILTER (kind = 'p') AS purchases,
       CAST(coalesce(sum(price) FILTER (money = 'coin'), 0) AS BIGINT) AS coin_spent,
       CAST(coalesce(sum(price) FILTER (money = 'gem'), 0) AS BIGINT) AS gem_spent,
       CAST(coalesce(sum(price) FILTER (money = 'cash'), 0) AS BIGINT) AS cash_spent
FROM r WHERE p IS NOT NULL GROUP BY p
"""


def coin_balance_audit(spark: SparkSession, root: str) -> DataFrame:
    """Players whose spending ran ahead of their recorded level rewards: by how much, and since when.

    Repeated records count once.  A balance is taken after all records of a second, in a sweep per player and hour.
    """
    raw = read_landed(spark, feed_path(root, "record_feed"))
    rewards = raw.where(LEVEL_PROGRESS.keep()).where("value.playerID IS NOT NULL AND value.getCoins IS NOT NULL AND value.triggerTime IS NOT NULL")
    spending = raw.where(ITEM_PURCHASES.keep()).where(
        "value.moneyType = 'coin' AND value.userID IS NOT NULL AND value.price IS NOT NULL AND value.statTime IS NOT NULL")
    none = F.lit(0).cast("long")
    moves = (rewards.select("value").distinct().select(F.col("value.playerID").alias("player_id"), F.col("value.triggerTime").alias("t"),
                                                       F.col("value.getCoins").alias("earned"), none.alias("spent"))
             .union(spending.select("value").distinct().select("value.userID", "value.statTime", none, "value.price")))
    seconds = (moves.groupBy("player_id", "t").agg(F.sum("earned").alias("earned"), F.sum("spent").alias("spent"))
               .withColumn("change", F.col("earned") - F.col("spent")))
    return (running_sum(seconds, ["player_id"], "t", "change", "balance", 3600).groupBy("player_id")
            .agg(F.sum("earned").alias("earned"), F.sum("spent").alias("spent"), (-F.min("balance")).alias("shortfall"),
                 F.min(F.when(F.col("balance") < 0, F.col("t"))).alias("short_since"))
            .where("shortfall > 0"))


COIN_BALANCE_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT name, value FROM record_feed),
m AS (SELECT value.playerID AS player_id, value.triggerTime AS t, value.getCoins AS earned, 0 AS spent FROM r WHERE name = 'BurPointRecord'
      UNION ALL SELECT value.userID, value.statTime, 0, value.price FROM r WHERE name = 'ComsumeReport' AND value.moneyType = 'coin'),
b AS (SELECT *, sum(earned - spent) OVER (PARTITION BY player_id ORDER BY t) AS balance
      FROM m WHERE player_id IS NOT NULL AND t IS NOT NULL AND earned IS NOT NULL AND spent IS NOT NULL)
SELECT player_id, CAST(sum(earned) AS BIGINT) AS earned, CAST(sum(spent) AS BIGINT) AS spent, CAST(-min(balance) AS BIGINT) AS shortfall,
       min(t) FILTER (WHERE balance < 0) AS short_since
FROM b GROUP BY player_id HAVING min(balance) < 0
"""
