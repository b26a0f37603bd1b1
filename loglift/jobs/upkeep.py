"""Upkeep of stored detail tables: removing copies, merging small files, erasing players.

Both jobs read a table once to find the partitions that need work, and rewrite only these, in place
(see ``loglift.sinks.rewrite``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.jobs.loads import feed_path, read_back, write_spec_rows
from loglift.jobs.logins import SCENE_LOGINS_SQL, SESSION_LOGINS_SQL, landing_days, login_rows
from loglift.operators.joins import join_null_safe
from loglift.plans.specs import SCENE_LOGINS
from loglift.plans.workspace import scratch_table
from loglift.sinks.rewrite import finish_rewrites, in_partitions, partition_column, rewrite_partitions
from loglift.sinks.tables import replace_table
from loglift.sources.files import read_landed

#: Partitions whose files are smaller than this on average are merged.
SMALL_FILE_BYTES = 8 << 20


def clean_table(spark: SparkSession, table: str, small_file_bytes: int = SMALL_FILE_BYTES) -> list[str | None]:
    """Keep one of each set of equal rows of ``table`` and merge its small files; returns the partitions it rewrote.

    Rows are equal when all columns are, NULLs included.  Partitions without copies and small files are left alone,
    so a second run finds nothing to do.
    """
    finish_rewrites(spark, table)
    column, rows = partition_column(spark, table), spark.table(table)
    copies = (rows.groupBy(*[f"`{c}`" for c in rows.columns]).agg(F.count("*").alias("__copies"))
              .where("__copies > 1").select(column).distinct())
    files = rows.select(column, "_metadata.file_path", "_metadata.file_size").distinct()
    small = (files.groupBy(column).agg(F.count("*").alias("files"), F.avg("file_size").alias("size"))
             .where((F.col("files") > 1) & (F.col("size") < small_file_bytes)).select(column))
    worn = [r[0] for r in copies.union(small).distinct().collect()]
    rewrite_partitions(rows.where(in_partitions(column, worn)).distinct(), table, worn)
    return worn


def _per_partition(rows: DataFrame, column: str, count: str) -> DataFrame:
    """Rows per partition, counted now: a later rewrite does not change the result."""
    found = rows.groupBy(F.col(column).alias("date_str")).agg(F.count("*").alias(count)).collect()
    return rows.sparkSession.createDataFrame(found, f"date_str string, {count} bigint")


def erase_players(spark: SparkSession, tables: dict[str, str], requests: DataFrame, request_table: str,
                  player_column: str = "user_id") -> DataFrame:
    """Delete all rows of the players in ``requests`` from each of ``tables`` (a name for the report -> the stored table).

    The requests are kept in ``request_table``.  Partitions without a listed player are not touched; the others are
    rewritten, so that their old files are gone.  Returns, per name and partition, the rows before, erased and left.
    """
    replace_table(requests.select(player_column).where(F.col(player_column).isNotNull()).distinct(), request_table)
    listed = spark.table(request_table)
    reports = []
    for name, table in tables.items():
        finish_rewrites(spark, table)
        column, rows = partition_column(spark, table), spark.table(table)
        before = _per_partition(rows, column, "rows_before")
        erased = _per_partition(rows.join(listed, player_column, "left_semi"), column, "rows_erased")
        hit = [r["date_str"] for r in erased.collect()]
        kept = rows.where(in_partitions(column, hit)).join(listed, player_column, "left_anti")
        rewrite_partitions(kept.select(*rows.columns), table, hit)
        counts = before
        for found in (erased, _per_partition(spark.table(table), column, "rows_left")):
            counts = join_null_safe(counts, found, ["date_str"], "left").fillna(0)
        reports.append(counts.select(F.lit(name).alias("target"), "date_str", "rows_before", "rows_erased", "rows_left"))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def login_table_cleanup(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Fill the login table day by day, as daily loads do, then clean it in place; returns the table.

    Resent and late rows leave copies in several days' loads, and every load leaves small files on several dates.
    """
    table = table or scratch_table("dwd_user_login")
    days = {day for feed in ("scene_log", "session_log") for day in landing_days(read_landed(spark, feed_path(root, feed)))}
    for day in sorted(days):
        write_spec_rows(login_rows(spark, root, day), SCENE_LOGINS, table, repair=False)
    clean_table(spark, table)
    return read_back(spark, table, SCENE_LOGINS)


# Equivalent SQL of the cleaned login table (DuckDB dialect).
LOGIN_TABLE_CLEANUP_SQL = f"SELECT DISTINCT * FROM (({SCENE_LOGINS_SQL}) UNION ALL ({SESSION_LOGINS_SQL}))"
