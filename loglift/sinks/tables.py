"""Writes into catalog tables.

* ``ensure_table``: create a partitioned table (ORC by default) if it is missing, or
  register the one that an earlier process left in the warehouse.
* ``append_table``: append rows, matched to the table's columns **by name**;
  ``insertInto`` alone binds by position and silently swaps same-typed columns.
* ``repair_partitions``: register partition folders the catalog does not know.
* ``replace_table``: create or wholly replace a table.
* ``overwrite_table``: replace a table's rows, keeping its definition.
* ``replace_loads``: make a load rerunnable.  The table is partitioned by
  ``(load_id, <date>)``; the partitions of the loads being written are dropped
  first, so a rerun replaces exactly its own load, stale dates included, and
  never touches other loads writing the same dates.

A dynamic-partition write adds no exchange: each task writes the partitions it
holds.  For backfills over many dates, ``rebalance`` asks AQE for a
shuffle that groups rows of a date together, so each date gets a few large
files instead of one small file per task.
"""

from __future__ import annotations

from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_table(spark: SparkSession, table: str, ddl: str, partition_by: tuple[str, ...] | list[str] = (),
                 fmt: str = "orc") -> None:
    """``CREATE TABLE IF NOT EXISTS`` with the given columns, format and partition columns.

    A session without a metastore forgets its tables when it ends, but their files stay.  Such a table is
    registered again where it lies, with all its partitions, so a later process adds to it.
    """
    parts = f" PARTITIONED BY ({', '.join(_quote(p) for p in partition_by)})" if partition_by else ""
    create = f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({ddl}) USING {fmt}{parts}"
    try:
        spark.sql(create)
    except SparkRuntimeException as exc:
        if exc.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        spark.sql(f"{create} LOCATION '{_escape(default_location(spark, table))}'")
        repair_partitions(spark, table)


def default_location(spark: SparkSession, table: str) -> str:
    """The folder in which the catalog keeps a table that was created without a place of its own."""
    database, _, name = table.rpartition(".")
    folder = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{folder.rstrip('/')}/{name.lower()}"


def table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(_quote(table)).columns


def _by_name(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    return df.select([F.col(f"`{c}`") for c in table_columns(spark, table)])


def append_table(df: DataFrame, table: str, by_name: bool = True, rebalance: bool = False) -> None:
    """Append ``df`` to ``table``; columns are matched by name unless ``by_name`` is False."""
    spark = df.sparkSession
    out = _by_name(df, spark, table) if by_name else df
    if rebalance:
        parts = partition_columns(spark, table)
        if parts:
            out = out.hint("rebalance", *parts)
    out.write.insertInto(_quote(table))


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def repair_partitions(spark: SparkSession, table: str) -> bool:
    """Register unknown partition folders of a partitioned table; unpartitioned tables are left alone."""
    if not partition_columns(spark, table):
        return False
    spark.catalog.recoverPartitions(table)
    return True


def replace_table(df: DataFrame, table: str, partition_by: tuple[str, ...] | list[str] = (),
                  fmt: str = "orc") -> None:
    """Create or wholly replace ``table`` with ``df``; old partitions disappear."""
    spark = df.sparkSession
    ddl = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in df.schema)
    ensure_table(spark, table, ddl, partition_by, fmt)
    if dict(spark.table(_quote(table)).dtypes) != dict(df.dtypes) or partition_columns(spark, table) != list(partition_by):
        spark.sql(f"DROP TABLE {_quote(table)}")
        ensure_table(spark, table, ddl, partition_by, fmt)
    overwrite_table(df, table)


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str):
    """Run a block with ``spark.sql.sources.partitionOverwriteMode`` set to ``mode``, then restore it.

    Static mode replaces every partition an overwrite's static spec matches;
    dynamic mode only those the new rows land in.  Writes whose meaning depends
    on one of them pin it instead of trusting the session's setting.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace every row of an existing table, keeping its definition (static overwrite)."""
    spark = df.sparkSession
    with overwrite_mode(spark, "static"):
        _by_name(df, spark, table).write.insertInto(_quote(table), overwrite=True)


def replace_partitions(df: DataFrame, table: str) -> None:
    """Replace the partitions that ``df`` has rows of, in one write; the others stay (dynamic overwrite)."""
    spark = df.sparkSession
    with overwrite_mode(spark, "dynamic"):
        (_by_name(df, spark, table).hint("rebalance", *partition_columns(spark, table))
         .write.insertInto(_quote(table), overwrite=True))


def matching_partitions(spark: SparkSession, table: str, spec: dict[str, str]) -> list[dict[str, str]]:
    """Full partition specs of ``table`` that match a (possibly partial) spec."""
    cond = ", ".join(f"{_quote(k)} = '{_escape(v)}'" for k, v in spec.items())
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {_quote(table)} PARTITION ({cond})").collect():
        out.append(dict((k, unquote(v)) for k, v in (part.split("=", 1) for part in row[0].split("/"))))
    return out


def drop_partitions(spark: SparkSession, table: str, spec: dict[str, str], chunk: int = 500) -> int:
    """Drop every partition matching a (possibly partial) partition spec; returns how many.

    The catalog drops only fully specified partitions, so the matching ones are
    listed first (catalog metadata, one short row per partition) and dropped by
    their full specs, many per statement.  A NULL value's partition is named
    by its default-partition marker.
    """
    found = matching_partitions(spark, table, spec)
    for i in range(0, len(found), chunk):
        specs = ", ".join(
            "PARTITION (" + ", ".join(f"{_quote(k)} = '{_escape(v)}'" for k, v in p.items()) + ")"
            for p in found[i:i + chunk])
        spark.sql(f"ALTER TABLE {_quote(table)} DROP IF EXISTS {specs}")
    return len(found)


def _escape(v: str) -> str:
    return v.replace("\\", "\\\\").replace("'", "\\'")


def replace_loads(df: DataFrame, table: str, load_ids: list[str], load_column: str = "load_id",
                  chunk: int = 500) -> None:
    """Rerunnable write: drop the partitions of ``load_ids``, then append ``df``.

    ``df`` must hold only rows of those loads.  Each load's rows land under
    ``load_column=<id>`` partitions, so removing them removes exactly that load,
    dates that a rerun no longer produces included.  The table's partitions are
    listed once and the matching ones dropped together.
    """
    spark = df.sparkSession
    if len(load_ids) == 1:
        overwrite_load(df, table, load_column, load_ids[0])
        return
    wanted = set(load_ids)
    found = [p for p in list_partitions(spark, table) if p.get(load_column) in wanted]
    for i in range(0, len(found), chunk):
        specs = ", ".join(
            "PARTITION (" + ", ".join(f"{_quote(k)} = '{_escape(v)}'" for k, v in p.items()) + ")"
            for p in found[i:i + chunk])
        spark.sql(f"ALTER TABLE {_quote(table)} DROP IF EXISTS {specs}")
    append_table(df, table)


def list_partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """Every partition of ``table`` as a column -> value mapping (catalog metadata only)."""
    return [dict((k, unquote(v)) for k, v in (part.split("=", 1) for part in row[0].split("/")))
            for row in spark.sql(f"SHOW PARTITIONS {_quote(table)}").collect()]


def overwrite_load(df: DataFrame, table: str, load_column: str, load_id: str) -> None:
    """Replace one load in a single committed write: a static ``load_column`` partition value with the
    remaining partition columns dynamic, so all of that load's old partitions go, stale dates included."""
    spark = df.sparkSession
    cols = [c for c in table_columns(spark, table) if c != load_column]
    view = f"__load_rows_{abs(hash((table, load_id))) % 10**9}"
    df.select(*[F.col(f"`{c}`") for c in cols]).createOrReplaceTempView(view)
    try:
        with overwrite_mode(spark, "static"):
            others = "".join(f", {_quote(c)}" for c in partition_columns(spark, table) if c != load_column)
            spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION ({_quote(load_column)} = '{_escape(load_id)}'{others}) "
                      f"SELECT {', '.join(_quote(c) for c in cols)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
