"""Exact top-k per group that does not pin a large group to one task.

A window ``PARTITION BY group ORDER BY ...`` sorts a whole group in one task;
with few groups (a currency, a game) each group is a hot key.  Here the group
is first split into ``salts`` sub-groups by a hash of ``entity``; each keeps
its own top k, and only those ``k * salts`` candidates per group are ranked
again.  The result is exact: every member of the global top k is in the top
k of its own sub-group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, groups: list[str], order: list[Column], k: int, entity: list[str],
          rank_col: str = "rank", salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must be a total order), ranked 1..k."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in entity]), F.lit(salts))
    local = Window.partitionBy(*groups, "__salt").orderBy(*order)
    candidates = (df.withColumn("__salt", salt)
                    .withColumn("__r", F.row_number().over(local))
                    .where(F.col("__r") <= k).drop("__r", "__salt"))
    final = Window.partitionBy(*groups).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
                      .where(F.col(rank_col) <= k))
