"""Where jobs keep durable intermediate state: checkpoints and scratch tables.

Streaming checkpoints and lineage cuts must live on storage every executor and
a restarted driver can reach.  The cluster names that place in
``spark.checkpoint.dir``; when it is not set, the catalog's warehouse folder is
used, which is shared storage on any cluster with a catalog.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: ``spark.checkpoint.dir``, else the warehouse."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/{name}-{unique_suffix()}"


def scratch_table(base: str) -> str:
    """A table name unique to this run, so repeated runs never mix their rows."""
    return f"{base}_{unique_suffix()}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` on shared storage and continue from it (survives executor loss)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)
