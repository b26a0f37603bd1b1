"""Scans of raw feeds landed as files.

* ``read_json``: JSON lines with a declared schema (inference is opt-in).
* ``read_day``: a feed landed in per-day folders, ``<root>/<day>/...``; without
  a day every day is read, files in nested sub-folders included.  The folder a
  line came from is kept as ``landing_day``.
* ``read_topic_dump``: one partition or year folder of a topic landed as files.
* ``read_escaped_json``: lines that hold a JSON object encoded once more as a
  JSON string; decoded with built-in expressions, never a Python UDF.
* ``read_landed``: a feed already landed as a columnar table (Parquet or ORC)
  whose rows are what the permissive JSON reader yields, plus the landing folder
  as a column; a day becomes a filter that reaches the scan.

Every scan fails before any Spark job when its root is missing, with the feed
named in the error, so a load never writes a partial result.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.functions.jsontext import decode_record_text, is_json_object


class FeedMissingError(FileNotFoundError):
    """The root folder of a feed, or the asked-for day in it, does not exist."""


def _guarded(read, what: str, path: str) -> DataFrame:
    try:
        return read()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FeedMissingError(f"{what} not found: {path}") from exc
        raise


def read_json(spark: SparkSession, path: str, schema: str | None = None, recursive: bool = True,
              what: str = "feed") -> DataFrame:
    """JSON lines under ``path``; permissive, with ``_corrupt_record`` kept for bad lines."""
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return _guarded(lambda: reader.json(path), what, path)


def read_day(spark: SparkSession, root: str, day: str | None = None, schema: str | None = None,
             day_column: str = "landing_day") -> DataFrame:
    """One day folder of a feed, or all of them when ``day`` is None.

    ``day`` may be a glob such as ``2024-03-0*``.  Sub-folders of a day are
    read too.  ``day_column`` receives the day folder's name.
    """
    path = root.rstrip("/") + ("/" + day if day else "")
    df = read_json(spark, path, schema, recursive=True, what=f"feed day {day!r}" if day else "feed")
    # The root without its store, as file paths name it; the folder after the whole of it is the day.
    place = re.sub(r"^[a-zA-Z][\w+.-]*:(//[^/]*)?", "", root.rstrip("/"))
    path_text = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = F.regexp_extract(path_text, re.escape(place) + r"/([^/]+)/", 1)
    return df.withColumn(day_column, folder)


def read_topic_dump(spark: SparkSession, root: str, folder: str | None = None,
                    schema: str | None = None) -> DataFrame:
    """A topic landed as JSON files, one folder (``partition=0``, ``2024``) or the whole root.

    Rows of the whole root get a column ``partition``, which is NULL outside ``partition=<n>`` folders.
    """
    path = root.rstrip("/") + ("/" + folder if folder else "")
    rows = read_json(spark, path, schema, recursive=True, what="topic folder")
    if folder:
        return rows
    number = F.regexp_extract(F.col("_metadata.file_path"), r"/partition=(\d+)/", 1)
    return rows.withColumn("partition", number.try_cast("int"))


def read_escaped_json(spark: SparkSession, path: str, schema: str, keep_rejected: bool = True) -> DataFrame:
    """Text lines holding escaped JSON objects, parsed with ``schema``.

    Adds ``_raw_line`` (the line as landed) and ``_rejected`` (true when the
    decoded text is not one JSON object: empty, cut-short or note lines).
    """
    lines = _guarded(lambda: spark.read.option("recursiveFileLookup", "true").text(path), "feed", path)
    return parse_escaped_lines(lines.withColumnRenamed("value", "line"), "line", schema, keep_rejected)


def parse_escaped_lines(df: DataFrame, column: str, schema: str, keep_rejected: bool = True) -> DataFrame:
    """Decode escaped JSON text in ``column`` and parse it with ``schema``."""
    text = decode_record_text(column)
    parsed = (df.select(F.col(column).alias("_raw_line"), text.alias("_json"))
                .withColumn("_rejected", ~is_json_object("_json"))
                .withColumn("_record", F.when(~F.col("_rejected"), F.from_json("_json", schema))))
    out = parsed.select("_raw_line", "_rejected", "_record.*")
    return out if keep_rejected else out.where(~F.col("_rejected")).drop("_rejected")


def read_landed(spark: SparkSession, path: str, day: str | None = None, day_column: str = "landing_day",
                fmt: str = "parquet") -> DataFrame:
    """A feed landed as a columnar table; ``day`` filters ``day_column`` at the scan."""
    df = _guarded(lambda: spark.read.format(fmt).load(path), "feed root", path)
    if day is not None:
        df = df.where(F.col(day_column) == day)
    return df
