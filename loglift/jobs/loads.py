"""Running table specs into catalog tables.

``load`` writes one spec's rows; ``load_routed`` writes several specs' tables
from one scan of a mixed feed.  ``mode="append"`` appends and registers new
partitions, as a daily load does; ``mode="replace"`` creates or wholly replaces
the table, as a full rebuild does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglift.plans.route import Routed
from loglift.plans.spec import TableSpec, apply_spec
from loglift.sinks.rewrite import finish_rewrites
from loglift.sinks.tables import append_table, ensure_table, overwrite_load, repair_partitions, replace_table

#: Names the load that a row came with, in tables whose loads can be repeated.
LOAD_COLUMN = "load_id"


def feed_path(root: str, feed: str) -> str:
    """Location of a landed feed table inside a folder of landed feeds."""
    return f"{root.rstrip('/')}/{feed}.parquet"


def ensure_load_table(spark: SparkSession, spec: TableSpec, table: str) -> None:
    """Create ``table`` for rows of ``spec`` whose loads can be repeated."""
    ensure_table(spark, table, f"{spec.ddl()}, `{LOAD_COLUMN}` string", (LOAD_COLUMN, *spec.partition_by))


def write_spec_rows(rows: DataFrame, spec: TableSpec, table: str, mode: str = "append",
                    load_id: str | None = None, repair: bool = True) -> None:
    """Write rows already shaped by ``spec`` into ``table`` and register its partitions.

    The write registers the partitions it adds itself.  ``repair`` also looks for those that others left; a run of
    many loads does so once, at its end.

    With a ``load_id`` the table is partitioned by it as well as by date, and the write replaces what an
    earlier try of the same load left.  Writers that fail and start again, such as streams, add no row twice.
    """
    spark = rows.sparkSession
    if load_id is not None:
        ensure_load_table(spark, spec, table)
        overwrite_load(rows, table, LOAD_COLUMN, load_id)
        return
    if mode == "append":
        ensure_table(spark, table, spec.ddl(), spec.partition_by)
        finish_rewrites(spark, table)
        append_table(rows, table)
    elif mode == "replace":
        replace_table(rows, table, spec.partition_by)
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    if repair:
        repair_partitions(spark, table)


def load(raw: DataFrame, spec: TableSpec, table: str, mode: str = "append", load_id: str | None = None) -> None:
    """Filter and shape ``raw`` by ``spec`` and write it to ``table``."""
    write_spec_rows(apply_spec(raw, spec), spec, table, mode, load_id)


def load_routed(raw: DataFrame, specs, tables: dict[str, str], mode: str = "append") -> DataFrame:
    """Write one table per spec from a single scan; returns rows written per target."""
    routed = Routed(raw, specs)
    try:
        for spec in specs:
            write_spec_rows(routed.table(spec.name), spec, tables[spec.name], mode)
        counts = routed.counts().toPandas()
    finally:
        routed.release()
    return raw.sparkSession.createDataFrame(counts, "target string, rows bigint")


def read_back(spark: SparkSession, table: str, spec: TableSpec) -> DataFrame:
    """A written table with the spec's column order (a replaced table moves partition columns last)."""
    return spark.table(table).select(*[f"`{c}`" for c in spec.column_names])


def show_preview(df: DataFrame, n: int) -> None:
    """Print ``n`` rows of ``df`` for a quick look before they are written."""
    df.show(n, truncate=False)
