"""Account sessions for analysts outside the company: no names, ids or addresses, and no place that few accounts share."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.jobs.accounts import ACCOUNT_SESSIONS_SQL, account_records, account_session_rows
from loglift.operators.joins import join_null_safe
from loglift.plans.workspace import cut_lineage, scratch_table
from loglift.sinks.tables import replace_table

#: Spark setting with the secret behind the account tokens.  Spark hides settings named so in its logs.
SECRET_SETTING = "spark.loglift.release.secret"
PLACE = ["province", "city"]


def account_token(account: Column, secret: str) -> Column:
    """Text that stands for an account: a keyed hash, so that ids cannot be tried out without the secret.

    The hash is taken in Python, as the arguments of built-in functions appear in query plans and event logs.
    """
    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret.encode(), str(i).encode(), hashlib.sha256).hexdigest())

    return token(account.cast("string"))


def coarse_places(people: DataFrame, least: int) -> DataFrame:
    """What to publish for each place (``province``, ``city``) of ``people``, so that ``least`` accounts share every published one.

    Rare cities are left out first, then rare provinces; places still rare after that have no row.  Returns
    ``province``, ``city``, ``shown_province`` and ``shown_city``.
    """
    shown = ["shown_province", "shown_city"]
    people = people.select("gameuserid", *PLACE, *[F.col(c).alias(s) for c, s in zip(PLACE, shown)]).distinct()
    for blanked in (["shown_city"], shown, []):
        people = cut_lineage(people)
        sharing = people.groupBy(*shown).agg(F.count_distinct("gameuserid").alias("accounts"))
        common = F.col("accounts") >= least
        people = join_null_safe(people, sharing, shown)
        people = people.withColumns({c: F.when(common, F.col(c)) for c in blanked}) if blanked else people.where(common)
        people = people.drop("accounts")
    return people.select(*PLACE, *shown).distinct()


def released(sessions: DataFrame, secret: str, least: int = 5) -> DataFrame:
    """The rows of ``sessions`` (the account table) that may be published, one each."""
    rows = sessions.where("gameuserid IS NOT NULL").select(
        "gameuserid", "date", (F.col("endtime") - F.col("starttime")).alias("session_seconds"), *[F.lower(F.trim(c)).alias(c) for c in PLACE])
    return join_null_safe(rows, coarse_places(rows, least), PLACE).select(
        account_token(F.col("gameuserid"), secret).alias("account_token"), "date", "session_seconds",
        F.col("shown_province").alias("province"), F.col("shown_city").alias("city"))


def anonymised_sessions(spark: SparkSession, root: str, secret: str | None = None, table: str | None = None) -> DataFrame:
    """Write the publishable sessions to a table of their own; returns it.

    ``secret`` defaults to the setting ``spark.loglift.release.secret``; releases with the same secret share their tokens.
    Without either, the secret is drawn anew and forgotten, and no later release can be matched with this one.
    """
    secret = secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    target = table or scratch_table("account_session_release")
    replace_table(released(account_session_rows(account_records(spark, root)), secret), target)
    return spark.table(target)


# Equivalent SQL of the release without its tokens (DuckDB dialect).
RELEASED_PLACES_SQL = f"""
WITH a AS (SELECT gameuserid AS id, date, endtime - starttime AS session_seconds, lower(trim(province)) AS p, lower(trim(city)) AS c
           FROM ({ACCOUNT_SESSIONS_SQL}) WHERE gameuserid IS NOT NULL),
n1 AS (SELECT p, c, count(DISTINCT id) AS n FROM a GROUP BY ALL),
b AS (SELECT a.id, date, session_seconds, a.p, CASE WHEN n >= 5 THEN a.c END AS c
      FROM a JOIN n1 ON a.p IS NOT DISTINCT FROM n1.p AND a.c IS NOT DISTINCT FROM n1.c),
n2 AS (SELECT p, c, count(DISTINCT id) AS n FROM b GROUP BY ALL),
d AS (SELECT b.id, date, session_seconds, CASE WHEN n >= 5 THEN b.p END AS p, CASE WHEN n >= 5 THEN b.c END AS c
      FROM b JOIN n2 ON b.p IS NOT DISTINCT FROM n2.p AND b.c IS NOT DISTINCT FROM n2.c),
n3 AS (SELECT p, c, count(DISTINCT id) AS n FROM d GROUP BY ALL)
SELECT date, session_seconds, d.p AS province, d.c AS city
FROM d JOIN n3 ON d.p IS NOT DISTINCT FROM n3.p AND d.c IS NOT DISTINCT FROM n3.c WHERE n >= 5
"""
