"""Exact quantiles per group without holding a whole group in one task.

``percentile_disc`` keeps every distinct value of a group in one aggregation
buffer, so one busy day can exhaust a task.  ``exact_lower_quantile`` finds
the same value in bounded steps:

1. A quantile sketch per group (``percentile_approx``: fixed memory per group,
   combined map-side) gives values ``lo`` and ``hi`` whose ranks bracket the
   target rank ``ceil(q * n)`` with a margin of several rank errors.
2. A grouped count gives the number of values below ``lo``.
3. Only the values in ``[lo, hi]`` (a few thousandths of the group) are ranked
   exactly; the answer is the first value whose running count reaches the
   target rank.

A group whose bracket misses the target (the sketch's bound failed) is ranked
again over its full range, so the answer is exact in every case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def exact_lower_quantile(df: DataFrame, groups: list[str], value: str, q: float, out: str,
                         accuracy: int = DEFAULT_ACCURACY, margin: float = 4.0) -> DataFrame:
    """Per group: the smallest value ``v`` such that at least ``q`` of the group's values are at most ``v``.

    Group keys must not be NULL; rows with a NULL value are ignored.
    """
    vals = df.select(*groups, F.col(value).alias("__v")).where(F.col("__v").isNotNull())
    eps = margin / accuracy
    bounds = (vals.groupBy(*groups)
                  .agg(F.count(F.lit(1)).alias("__n"),
                       F.percentile_approx("__v", [max(q - eps, 0.0), min(q + eps, 1.0)], accuracy).alias("__b"))
                  .select(*groups, F.ceil(F.col("__n") * F.lit(q)).cast("long").alias("__rank"),
                          F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi"))
                  .persist())  # one small row per group, read by several steps below
    # One small row per group; kept so that checking for misses does not recompute it.
    first = _select_in_bracket(vals, bounds, groups).persist()
    found = first.where(F.col("__q").isNotNull())
    missed = bounds.join(found.select(*groups), groups, "left_anti")
    if missed.limit(1).count():
        full = missed.withColumn("__lo", F.lit(None)).withColumn("__hi", F.lit(None))
        found = found.unionByName(_select_in_bracket(vals, full, groups))
    return found.select(*groups, F.col("__q").alias(out))


def _select_in_bracket(vals: DataFrame, bounds: DataFrame, groups: list[str]) -> DataFrame:
    """``(groups, __q)``: the target value if it lies in the group's ``[lo, hi]`` (NULL bounds: no limit).

    One grouped pass counts, per group, the values below the bracket (one row)
    and each distinct value inside it; values above the bracket collapse into
    one row too, so only the bracket's distinct values reach the ranking window.
    """
    lo_ok = F.col("__lo").isNull() | (F.col("__v") >= F.col("__lo"))
    hi_ok = F.col("__hi").isNull() | (F.col("__v") <= F.col("__hi"))
    place = F.when(~lo_ok, F.lit(-1)).when(hi_ok, F.lit(0)).otherwise(F.lit(1))
    counted = (vals.join(bounds.select(*groups, "__lo", "__hi"), groups)
                   .groupBy(*groups, place.alias("__place"), F.when(lo_ok & hi_ok, F.col("__v")).alias("__in"))
                   .agg(F.count(F.lit(1)).alias("__c")))
    below = counted.where(F.col("__place") == -1).select(*groups, F.col("__c").alias("__below"))
    inside = counted.where(F.col("__place") == 0)
    w = Window.partitionBy(*groups).orderBy("__in").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hits = (inside.withColumn("__cum", F.sum("__c").over(w))
                  .join(bounds.select(*groups, "__rank"), groups)
                  .join(below, groups, "left")
                  .withColumn("__below", F.coalesce("__below", F.lit(0)))
                  .where((F.col("__below") < F.col("__rank")) & (F.col("__below") + F.col("__cum") >= F.col("__rank")))
                  .groupBy(*groups).agg(F.min("__in").alias("__q")))
    return bounds.select(*groups).join(hits, groups, "left")
