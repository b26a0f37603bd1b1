"""Generic streaming sinks and triggers, for streams shaped by table specs.

* ``to_console``: print each micro-batch (a quick look at a live topic).
* ``stream_to_files``: append each micro-batch to files, exactly once through
  the sink's own commit log.
* ``stream_to_table``: append each micro-batch to a catalog table (the format
  must be the table's own).
* ``each_batch``: run several batch actions per micro-batch (preview, write).
* ``batch_load_id``: a name for a micro-batch that stays the same when it is replayed.
* ``stop_after``: stop a running query after some micro-batches.
* ``start``: start a writer on a fixed processing-time trigger, or run it to the
  end of the available input with ``every=None``.

Durable sinks always take a checkpoint location, where offsets and state live.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, every: str | None = "1 second") -> StreamingQuery:
    """Start with micro-batches every ``every`` (e.g. ``"1 second"``), or ``availableNow`` when None."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start()


def to_console(stream: DataFrame, rows: int = 20, every: str | None = "1 second") -> StreamingQuery:
    """Print each micro-batch; returns the running query."""
    return start(stream.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false"),
                 every)


def stream_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None, every: str | None = "1 second") -> StreamingQuery:
    """Append each micro-batch to files under ``path`` (exactly once, through the sink's commit log)."""
    writer = stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start(writer, every)


def stream_to_table(stream: DataFrame, table: str, checkpoint: str, fmt: str = "orc",
                    every: str | None = "1 second") -> StreamingQuery:
    """Append each micro-batch to an existing catalog table stored as ``fmt``."""
    writer = stream.writeStream.format(fmt).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).toTable(table)


def each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
               every: str | None = "1 second", persist: bool = True) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on every micro-batch; the batch is cached while ``fn`` runs.

    ``foreachBatch`` is at-least-once: ``fn`` must tolerate a replayed batch id
    (overwrite by batch id, or skip ids already committed).
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if persist:
            batch = batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            if persist:
                batch.unpersist()

    return start(stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), every)


def batch_load_id(batch: DataFrame, batch_id: int) -> str:
    """Name a micro-batch, inside ``foreachBatch``, for good.

    The query's own id is kept in its checkpoint, so a batch that is replayed after a crash has the name of its first
    try, and no other query ever has it.
    """
    return f"stream/{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"


def stop_after(query: StreamingQuery, batches: int) -> None:
    """Stop ``query`` once it has finished ``batches`` micro-batches, or has come to its end before."""
    while query.isActive and len(query.recentProgress) < batches:
        time.sleep(0.05)
    query.stop()
