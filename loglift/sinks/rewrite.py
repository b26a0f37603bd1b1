"""Rewriting partitions of a stored table in place, without a moment in which rows could be lost.

An overwrite removes a partition's old files and then moves the new ones in; a process that ends in between
leaves the partition empty.  So the new rows are first written to a table of their own and noted in a
journal on shared storage.  Whoever next loads or rewrites the table reads the journal first and puts
back what is missing.  Everything else is as it was: a rewrite that broke off is simply run again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.plans.workspace import checkpoint_root, scratch_table
from loglift.sinks.tables import append_table, default_location, overwrite_mode, partition_columns

_JOURNAL = "copy string, finished boolean"


def _journal(spark: SparkSession, table: str) -> str:
    return f"{checkpoint_root(spark)}/rewrites/{table.lower()}"


def _note(spark: SparkSession, table: str, copy: str, finished: bool) -> None:
    spark.createDataFrame([(copy, finished)], _JOURNAL).coalesce(1).write.mode("append").parquet(_journal(spark, table))


def partition_column(spark: SparkSession, table: str) -> str:
    """The one column that ``table`` is partitioned by."""
    columns = partition_columns(spark, table)
    if len(columns) != 1:
        raise ValueError(f"{table} is partitioned by {columns}; rewriting needs one partition column")
    return columns[0]


def in_partitions(column: str, values: list[str | None]) -> Column:
    """Whether a row lies in one of the partitions, of which None is one."""
    found = F.col(column).isin([v for v in values if v is not None])
    return F.coalesce(found, F.lit(False)) | (F.col(column).isNull() & F.lit(None in values))


def finish_rewrites(spark: SparkSession, table: str) -> int:
    """Put back the partitions that a broken-off rewrite of ``table`` left empty; returns how many."""
    try:
        notes = spark.read.schema(_JOURNAL).parquet(_journal(spark, table))
    except AnalysisException:  # never rewritten
        return 0
    column, restored = partition_column(spark, table), 0
    open_copies = notes.groupBy("copy").agg(F.max("finished").alias("finished")).where("NOT finished").collect()
    for note in open_copies:
        copy = spark.read.orc(note.copy)
        present = [r[0] for r in spark.table(table).select(column).distinct().collect()]
        missing = [r[0] for r in copy.where(~in_partitions(column, present)).select(column).distinct().collect()]
        if missing:
            append_table(copy.where(in_partitions(column, missing)), table, rebalance=True)
        _note(spark, table, note.copy, True)
        restored += len(missing)
    return restored


def rewrite_partitions(rows: DataFrame, table: str, values: list[str | None]) -> None:
    """Replace the partitions ``values`` of ``table`` by ``rows``, which may be computed from the table itself.

    ``rows`` must lie in these partitions.  Each gets few large files; one without rows left is emptied.
    """
    if not values:
        return
    spark, column = rows.sparkSession, partition_column(rows.sparkSession, table)
    copy = scratch_table(f"{table}_rewrite")
    rows.write.format("orc").saveAsTable(copy)
    _note(spark, table, default_location(spark, copy), False)
    new = spark.table(copy)
    with overwrite_mode(spark, "dynamic"):
        new.select(*[f"`{c}`" for c in spark.table(table).columns]).hint("rebalance", column).write.insertInto(
            table, overwrite=True)
    filled = {r[0] for r in new.select(column).distinct().collect()}
    others = ", ".join(f"`{c}`" for c in spark.table(table).columns if c != column)
    with overwrite_mode(spark, "static"):
        for value in set(values) - filled:
            name = "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = {name}) "
                      f"SELECT {others} FROM {copy} WHERE false")
    _note(spark, table, default_location(spark, copy), True)
    spark.sql(f"DROP TABLE {copy}")
