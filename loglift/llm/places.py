"""Positions of rows within ordered groups of any size, and tables that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglift.plans.workspace import scratch_path


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to the shared scratch folder and continue from there."""
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def with_places(rows: DataFrame, part: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0, in the given order within each ``part``) and ``total`` (rows of that part).

    Rows are sorted by ranges over all parts, so a part of any size is spread over tasks.  A row's place is
    its position in its sorted file plus the rows of its part in earlier files; only the counts per file
    are summed part by part.  ``part`` is a struct column, so parts named NULL keep their rows too.
    """
    ordered = stored(rows.repartitionByRange(part, *order).sortWithinPartitions(part, *order), "ordered")
    origin = ordered.metadataColumn("_metadata")
    ordered = ordered.select("*", F.xxhash64(origin["file_path"]).alias("file"), origin["row_index"].alias("row"))
    runs = ordered.groupBy(part, "file").agg(F.min("row").alias("start"), F.count("*").alias("n"),
                                             F.min(F.struct(*order)).alias("first"))
    whole = Window.partitionBy(part)
    earlier = F.sum("n").over(whole.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1))
    shifts = runs.select(part, "file", (F.coalesce(earlier, F.lit(0)) - F.col("start")).alias("shift"),
                         F.sum("n").over(whole).alias("total"))
    return (ordered.join(shifts, [part, "file"]).withColumn("place", F.col("row") + F.col("shift"))
            .drop("file", "row", "shift"))
