"""Keyed state that is merged batch by batch, at the cost of the batch.

Without a transactional table format there is no ``MERGE INTO``.  Here every batch is a partition of its own that holds
the state of just its keys, and readers combine the partitions.  The combination must not depend on order or repeats
(least, greatest, latest value, distinct members), which makes everything else simple:

* merging a batch writes about as much as the batch holds, however large the table is;
* merging it again replaces its partition, so nothing changes;
* ``merge_batches`` merges many batches in one write, at the cost of their rows, however many batches these make;
* from time to time ``fold_batches`` writes the combined state as one partition and drops those it came from.
  If it breaks off in between, some state is stored twice, which readers do not notice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.plans.workspace import unique_suffix
from loglift.sinks.tables import append_table, drop_partitions, ensure_table, list_partitions, overwrite_load, replace_partitions

BATCH = "batch"


def _ensure_state_table(state: DataFrame, table: str) -> None:
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in state.schema if f.name != BATCH)
    ensure_table(state.sparkSession, table, f"{ddl}, `{BATCH}` string", (BATCH,))


def merge_batch(state: DataFrame, table: str, batch: str) -> None:
    """Put the ``state`` of one batch into ``table``, in place of what an earlier merge of it left."""
    _ensure_state_table(state, table)
    overwrite_load(state, table, BATCH, batch)


def merge_batches(state: DataFrame, table: str) -> None:
    """Put many batches, named by the column ``batch`` of ``state``, into ``table``, each in place of what its earlier merge left.

    Batches without rows in ``state`` stay as they are.
    """
    _ensure_state_table(state, table)
    replace_partitions(state, table)


def fold_batches(spark: SparkSession, table: str, combine: Callable[[DataFrame], DataFrame]) -> int:
    """Combine all batches of ``table`` into one partition; returns how many there were.

    Each task writes one file of the partition, so the combined rows stay where ``combine`` has put them.
    """
    merged = [part[BATCH] for part in list_partitions(spark, table)]
    append_table(combine(spark.table(table)).withColumn(BATCH, F.lit(f"fold {unique_suffix()}")), table)
    for batch in merged:
        drop_partitions(spark, table, {BATCH: batch})
    return len(merged)


def latest_non_null(value: str, order: str) -> Column:
    """State of "the value on the row with the largest ``order`` where it is not NULL (ties: largest value)"."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("at"), F.col(value).alias("v"))))
