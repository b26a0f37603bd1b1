"""Shared text expressions and stable row keys for the training-data operators."""

from __future__ import annotations

import string

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.plans.workspace import scratch_path

#: Runs of ASCII characters that are neither letters nor digits separate words.
NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Runs of ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

ROW_KEY = "row_key"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, breaks: str = NON_WORD) -> Column:
    """The words of a lower-cased text in order; NULL has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), breaks), "")


def with_row_key(table: DataFrame) -> DataFrame:
    """Add ``row_key``, the file and the position in it that a row was read from.

    The key tells repeated rows and repeated or NULL ids apart, and stays the same when a lost
    task or a second scan reads the row again.  ``table`` is a table as read, filtered at most;
    rows that come from no file are written to the shared scratch folder first.
    """
    table = stored_rows(table)
    origin = table.metadataColumn("_metadata")
    return table.withColumn(ROW_KEY, F.struct(F.xxhash64(origin["file_path"]).alias("file"),
                                              origin["row_index"].alias("row")))


def stored_rows(table: DataFrame) -> DataFrame:
    """``table`` itself if its rows come from files, else a copy in the shared scratch folder."""
    try:
        table.select(table.metadataColumn("_metadata")["row_index"])
        return table
    except AnalysisException:
        path = scratch_path(table.sparkSession, "rows")
        table.write.parquet(path)
        return table.sparkSession.read.schema(table.schema).parquet(path)


def keep_rows(table: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``table`` whose key is in ``kept``, with the columns of ``table``."""
    return with_row_key(table).join(kept.select(ROW_KEY), ROW_KEY, "left_semi").select(*table.columns)


def tidy_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` in which the shuffle files of a query go as soon as it ends.

    Rows of several megabytes go to Python a few at a time.
    """
    tidy = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if tidy.conf.isModifiable(key):
            tidy.conf.set(key, value)
    tidy.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    tidy.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(1 << 25))
    return tidy


def stored(table: DataFrame, name: str, reader: SparkSession, together: int | None = None) -> DataFrame:
    """Write ``table`` to the shared scratch folder and continue from there in the session ``reader``.

    Spark holds a row group in memory while it writes or reads it; large rows need groups of few rows, ``together``.
    """
    path = scratch_path(table.sparkSession, name)
    writer = table.write.option("compression", "zstd")
    (writer.option("parquet.block.row.count.limit", together) if together else writer).parquet(path)
    return reader.read.schema(table.schema).parquet(path)
