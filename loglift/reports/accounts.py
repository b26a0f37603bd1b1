"""Account analytics over the account session records.

Game account ids arrive as text and go through the legacy lenient cast.  A
machine code shared by very many accounts and one very frequent account are
expected, so grouping keys are pre-aggregated map-side and per-server time
sweeps run per (server, hour) with only hourly summaries ordered per server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglift.functions.casts import lenient_long
from loglift.jobs.accounts import ACCOUNT_SESSIONS_SQL, lenient_long_sql, account_records, account_session_rows
from loglift.operators.graph import bipartite_components
from loglift.operators.ordered import next_in_order, running_sum

_A = f"WITH a AS ({ACCOUNT_SESSIONS_SQL})"


def account_online_time(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and online seconds per game account and record date."""
    rows = account_session_rows(account_records(spark, root)).where(
        F.col("gameuserid").isNotNull() & F.col("date").isNotNull())
    span = F.when(F.col("endtime") >= F.col("starttime"), F.col("endtime") - F.col("starttime"))
    return rows.groupBy("gameuserid", "date").agg(
        F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum(span), F.lit(0)).cast("long").alias("online_seconds"))


ACCOUNT_ONLINE_TIME_SQL = _A + """
SELECT gameuserid, date, count(*) AS sessions,
       CAST(coalesce(sum(CASE WHEN endtime >= starttime THEN endtime - starttime END), 0) AS BIGINT) AS online_seconds
FROM a WHERE gameuserid IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""


def province_activity(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and players per province (case and spaces folded) and day."""
    rows = account_session_rows(account_records(spark, root)).where(F.col("date").isNotNull())
    return rows.groupBy(F.lower(F.trim("province")).alias("province"), "date").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("gameuserid").alias("players"))


PROVINCE_ACTIVITY_SQL = _A + """
SELECT lower(trim(province)) AS province, date, count(*) AS sessions, count(DISTINCT gameuserid) AS players
FROM a WHERE date IS NOT NULL GROUP BY ALL
"""


def shared_ip_accounts(spark: SparkSession, root: str, min_accounts: int = 3) -> DataFrame:
    """Addresses from which at least ``min_accounts`` game accounts played."""
    rows = (account_records(spark, root).select("ip", lenient_long("gameuserid").alias("gid"))
            .where(F.col("ip").isNotNull() & F.col("gid").isNotNull()))
    return (rows.groupBy("ip").agg(F.count_distinct("gid").alias("accounts"), F.count(F.lit(1)).alias("sessions"))
                .where(F.col("accounts") >= min_accounts))


SHARED_IP_ACCOUNTS_SQL = f"""
WITH r AS (SELECT ip, {lenient_long_sql("gameuserid")} AS gid FROM account_log)
SELECT ip, count(DISTINCT gid) AS accounts, count(*) AS sessions FROM r
WHERE ip IS NOT NULL AND gid IS NOT NULL GROUP BY ip HAVING count(DISTINCT gid) >= 3
"""


def concurrent_online_peak(spark: SparkSession, root: str, bucket_seconds: int = 3600) -> DataFrame:
    """Peak number of sessions online at once per server, and the first second it was reached.

    A session is online at second t when ``starttime <= t < endtime``.  Each
    session becomes +1 at its start and -1 at its end; deltas are summed per
    (server, second), swept within (server, hour), and hourly summaries give
    each hour its starting level.  Resent records (equal trimmed id) count once.
    """
    raw = account_records(spark, root).where(
        F.col("starttime").isNotNull() & F.col("endtime").isNotNull() & (F.col("endtime") > F.col("starttime")))
    keyed = raw.withColumn("tid", F.trim("id"))
    dedup = (keyed.where(F.col("tid").isNotNull()).groupBy("tid")
                  .agg(F.max(F.struct("servername", "starttime", "endtime")).alias("s")).select("s.*"))
    sessions = dedup.unionByName(keyed.where(F.col("tid").isNull()).select("servername", "starttime", "endtime"))
    deltas = (sessions.select("servername", F.explode(F.array(
                  F.struct(F.col("starttime").alias("t"), F.lit(1).alias("d")),
                  F.struct(F.col("endtime").alias("t"), F.lit(-1).alias("d")))).alias("e"))
              .groupBy("servername", F.col("e.t").alias("t")).agg(F.sum("e.d").alias("d"))
              .withColumn("b", F.floor(F.col("t") / bucket_seconds)))
    w = Window.partitionBy("servername", "b").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = deltas.withColumn("run", F.sum("d").over(w))
    hourly = local.groupBy("servername", "b").agg(
        F.sum("d").alias("total"), F.max(F.struct(F.col("run"), (-F.col("t")).alias("neg_t"))).alias("best"))
    wk = Window.partitionBy("servername").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    cand = hourly.select("servername", (F.coalesce(F.sum("total").over(wk), F.lit(0)) + F.col("best.run")).alias("peak"),
                         F.col("best.neg_t").alias("neg_t"))
    top = cand.groupBy("servername").agg(F.max(F.struct("peak", "neg_t")).alias("p"))
    return top.select("servername", F.col("p.peak").cast("long").alias("peak_sessions"),
                      F.timestamp_seconds(-F.col("p.neg_t")).alias("peak_at"))


CONCURRENT_ONLINE_PEAK_SQL = """
WITH f AS (SELECT *, trim(id) AS tid FROM account_log
           WHERE starttime IS NOT NULL AND endtime IS NOT NULL AND endtime > starttime),
s AS (SELECT m[1] AS servername, m[2] AS starttime, m[3] AS endtime
      FROM (SELECT max((servername, starttime, endtime)) AS m FROM f WHERE tid IS NOT NULL GROUP BY tid)
      UNION ALL SELECT servername, starttime, endtime FROM f WHERE tid IS NULL),
e AS (SELECT servername, t, sum(d) AS d FROM (SELECT servername, starttime AS t, 1 AS d FROM s
                                              UNION ALL SELECT servername, endtime, -1 FROM s) GROUP BY ALL),
r AS (SELECT servername, t, sum(d) OVER (PARTITION BY servername ORDER BY t) AS run FROM e)
SELECT servername, CAST(max(run) AS BIGINT) AS peak_sessions, make_timestamp(arg_max(t, (run, -t)) * 1000000) AS peak_at
FROM r GROUP BY servername
"""


def shared_use_of(sessions: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Seconds at which an account is in use on several machines, from its sessions (gameuserid, machinecode, starttime, endtime).

    Most accounts only ever use one machine, so they are left out first.  Then the sessions on each machine are merged: where
    their running count leaves or reaches zero, the machine's use begins or ends.  The same sweep over these changes then
    counts the machines of an account.  Both run per hour and key.  Repeated sessions raise and lower the count together.
    """
    several = sessions.select("gameuserid", "machinecode").distinct().groupBy("gameuserid").count().where("count > 1")
    ends = F.explode(F.array(F.struct(F.col("starttime").alias("t"), F.lit(1).alias("d")),
                             F.struct(F.col("endtime").alias("t"), F.lit(-1).alias("d"))))
    machine = ["gameuserid", "machinecode"]
    # Dealt by time too: a busy account's rows, together after the join, spread over the tasks again.
    times = (sessions.join(several, "gameuserid", "left_semi").select(*machine, ends.alias("e")).select(*machine, "e.*")
             .repartition(*machine, "t"))
    steps = times.groupBy(*machine, "t").agg(F.sum("d").alias("d"))
    open_now = running_sum(steps, machine, "t", "d", "open", bucket_seconds)
    change = F.when(F.col("open") == F.col("d"), F.signum("open")).otherwise(F.when(F.col("open") == 0, -1).otherwise(0))
    uses = (open_now.withColumn("d", change.cast("long")).groupBy("gameuserid", "t").agg(F.sum("d").alias("d")))
    in_use = running_sum(uses, ["gameuserid"], "t", "d", "machines", bucket_seconds)
    shared = in_use.where("machines > 1 OR machines - d > 1")  # and the moments at which sharing ends
    machines = next_in_order(shared, ["gameuserid"], ["t"], ["t"], bucket_seconds)
    return (machines.where("machines > 1").groupBy("gameuserid")
            .agg(F.sum(F.col("next_t") - F.col("t")).alias("shared_seconds"), F.max("machines").alias("peak_machines"), F.min("t").alias("first_shared")))


def account_sharing(spark: SparkSession, root: str) -> DataFrame:
    """Game accounts in use on two or more machines at once, for how long, on how many, and since when."""
    sessions = account_records(spark, root).select(lenient_long("gameuserid").alias("gameuserid"), "machinecode", "starttime", "endtime")
    return shared_use_of(sessions.where("gameuserid IS NOT NULL AND machinecode IS NOT NULL AND endtime > starttime"))


ACCOUNT_SHARING_SQL = f"""
WITH s AS (SELECT DISTINCT {lenient_long_sql("gameuserid")} AS gameuserid, machinecode, starttime, endtime
           FROM account_log WHERE machinecode IS NOT NULL AND endtime > starttime),
t AS (SELECT gameuserid, starttime AS t FROM s UNION SELECT gameuserid, endtime FROM s),
slices AS (SELECT gameuserid, t, lead(t) OVER (PARTITION BY gameuserid ORDER BY t) AS until FROM t WHERE gameuserid IS NOT NULL),
used AS (SELECT x.gameuserid, x.t, x.until, count(DISTINCT machinecode) AS machines
         FROM slices x JOIN s ON s.gameuserid = x.gameuserid AND s.starttime <= x.t AND s.endtime > x.t GROUP BY ALL)
SELECT gameuserid, CAST(sum(until - t) AS BIGINT) AS shared_seconds, max(machines) AS peak_machines, min(t) AS first_shared
FROM used WHERE machines > 1 GROUP BY gameuserid
"""


def account_links(spark: SparkSession, root: str) -> DataFrame:
    """(account, resource) pairs: accounts sharing a machine code or an address are linked."""
    rows = account_records(spark, root).select(lenient_long("gameuserid").alias("gid"), "machinecode", "ip")
    rows = rows.where(F.col("gid").isNotNull())
    machines = rows.where(F.col("machinecode").isNotNull()).select(
        "gid", F.concat(F.lit("m:"), F.col("machinecode")).alias("res"))
    addresses = rows.where(F.col("ip").isNotNull()).select("gid", F.concat(F.lit("i:"), F.col("ip")).alias("res"))
    return machines.unionByName(addresses)


def linked_account_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Accounts in clusters of two or more linked accounts, with the cluster's smallest id and size."""
    comps = bipartite_components(account_links(spark, root), entity="gid", resource="res")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes.where(F.col("cluster_size") >= 2), "component")
                 .select(F.col("gid").alias("gameuserid"), F.col("component").alias("cluster_id"), "cluster_size"))
