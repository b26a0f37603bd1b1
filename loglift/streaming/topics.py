"""Message-topic sources and message decoding.

``read_topic`` subscribes to a message broker through Spark's Kafka source;
``read_landed_topic`` streams files that hold the same columns (a topic dump
or a replay copy), which is also how the jobs are exercised without a broker.
Decoding is built-in expressions only: bodies are cast to text, checked for
valid UTF-8 and parsed with a declared schema, so no per-batch inference pass
and no Python runs per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.functions.jsontext import is_json_object
from loglift.plans.workspace import scratch_path
from loglift.sources.schemas import TOPIC_MESSAGE_DDL


def read_topic(spark: SparkSession, servers: str, topics: list[str] | str, starting_offsets: str = "latest",
               group_id: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Stream a list of topics from a Kafka-compatible broker.

    ``starting_offsets="earliest"`` replays a topic from its start; the
    progress then lives in the query's checkpoint, not in broker-side commits.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics if isinstance(topics, str) else ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_landed_topic(spark: SparkSession, folder: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None, fmt: str = "parquet",
                      topics: list[str] | None = None) -> DataFrame:
    """Stream files holding broker messages (key, value, topic, partition, offset, timestamp, ...).

    ``topics`` keeps only messages of those topics, as subscribing to a topic list would.
    """
    reader = spark.readStream.schema(TOPIC_MESSAGE_DDL).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(folder)
    return stream if topics is None else stream.where(F.col("topic").isin(list(topics)))


def split_by_arrival(spark: SparkSession, path: str, files: int = 8) -> str:
    """Copy landed messages into several files by arrival time; returns their folder.

    A file stream takes whole files, so a topic landed as one file would be a single micro-batch.
    """
    folder = scratch_path(spark, "topic")
    spark.read.schema(TOPIC_MESSAGE_DDL).parquet(path).repartitionByRange(files, "timestamp").write.parquet(folder)
    return folder


def message_text(c="value") -> Column:
    """Message bytes as text (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def decode_message(df: DataFrame) -> DataFrame:
    """Key and body as text; broker metadata dropped."""
    return df.select(message_text("key").alias("key"), message_text("value").alias("value"))


def message_values(df: DataFrame) -> DataFrame:
    """Only the message body, as text."""
    return df.select(message_text("value").alias("value"))


def json_body(c="value") -> Column:
    """The body's text when it is valid UTF-8 and one JSON object, else NULL."""
    text = message_text(c)
    return F.when(F.is_valid_utf8(text) & is_json_object(text), text)


def parse_messages(df: DataFrame, ddl: str, topic: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Bodies of ``topic`` parsed with a declared schema; unusable bodies dropped, unknown fields ignored."""
    rows = df if topic is None else df.where(F.col("topic") == topic)
    body = json_body("value")
    return (rows.select(*(keep or []), body.alias("__body"))
                .where(F.col("__body").isNotNull())
                .select(*(keep or []), F.from_json("__body", ddl).alias("__r"))
                .select(*(keep or []), "__r.*"))
