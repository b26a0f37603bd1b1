"""Per-key ordered operators that stay balanced when one key holds much of the data.

A window ``PARTITION BY key ORDER BY time`` sends all rows of a key to one task.
When a single player or bot holds a third of all rows, that task holds a third
of the data.  The operators here partition by ``(key, time bucket)`` instead:
each bucket is processed in its own task, and only a small per-bucket summary
(bounded by the number of buckets in the time span, not by the data volume) is
ordered per key to carry state from one bucket into the next.

* ``previous_in_order``: the previous row's values in per-key time order.
* ``next_in_order``: the next row's values in per-key time order.
* ``running_count``: a per-key running count of flagged rows.
* ``running_sum``: a per-key running sum.
* ``sessionize``: split per-key event streams at idle gaps.
* ``value_runs``: maximal runs of an unchanged value, with their validity span.
* ``asof_join``: attach the latest right-side row at or before each left row.
* ``longest_streak``: longest run of consecutive day numbers per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000  # one hour


def _bucket(ts: Column, bucket_ms: int) -> Column:
    return F.floor(ts / F.lit(bucket_ms)).cast("long")


def _carry_in(keys: list[str], b: str, values: list[str], windowed: DataFrame, shift) -> DataFrame:
    """Per (key, bucket): the neighbouring non-empty bucket's boundary row.

    The boundary row is the bucket's highest ``__pos`` (its last row in the
    window's order).  Reading ``__pos`` keeps the aggregate on the windowed
    frame, which is already hash-partitioned by (keys, bucket): no second scan
    and no exchange; only the small summary is shuffled by key to be ordered by
    bucket.
    """
    edge = windowed.groupBy(*keys, b).agg(F.max_by(F.struct(*[F.col(v) for v in values]), "__pos").alias("__edge"))
    wk = Window.partitionBy(*keys).orderBy(b)
    return edge.select(*keys, b, shift("__edge").over(wk).alias("__carry"))


def _neighbour(df: DataFrame, keys: list[str], order: list[str], values: list[str], bucket_ms: int, prefix: str,
               forward: bool) -> DataFrame:
    b = "__bucket"
    data = df.withColumn(b, _bucket(F.col(order[0]), bucket_ms))
    sort = [F.col(c) for c in order] if forward else [F.col(c).desc() for c in order]
    w = Window.partitionBy(*keys, b).orderBy(*sort)
    out = data.withColumn("__pos", F.row_number().over(w))
    for v in values:
        out = out.withColumn(prefix + v, F.lag(v).over(w))
    carry = _carry_in(keys, b, values, out, F.lag if forward else F.lead)
    out = out.join(carry, [*keys, b], "left")
    for v in values:
        out = out.withColumn(prefix + v, F.when(F.col("__pos") == 1, F.col(f"__carry.{v}"))
                             .otherwise(F.col(prefix + v)))
    return out.drop("__pos", "__carry", b)


def previous_in_order(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                      bucket_ms: int = DEFAULT_BUCKET_MS, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` = value ``v`` of the previous row in per-key order.

    ``order[0]`` must be the epoch-millisecond time; further columns break ties.
    Rows are ordered within ``(keys, bucket)``; the first row of a bucket takes
    the last row of the nearest earlier non-empty bucket of its key.
    """
    return _neighbour(df, keys, order, values, bucket_ms, prefix, forward=True)


def next_in_order(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  bucket_ms: int = DEFAULT_BUCKET_MS, prefix: str = "next_") -> DataFrame:
    """Add ``prefix + v`` = value ``v`` of the next row in per-key order (mirror of ``previous_in_order``)."""
    return _neighbour(df, keys, order, values, bucket_ms, prefix, forward=False)


def running_count(df: DataFrame, keys: list[str], order: list[str], flag: str, out: str,
                  bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``out`` = number of rows with ``flag`` true at or before each row, per key."""
    b = "__bucket"
    data = df.withColumn(b, _bucket(F.col(order[0]), bucket_ms))
    w = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = data.withColumn("__local", F.sum(F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0))).over(w))
    per_bucket = local.groupBy(*keys, b).agg(F.count(F.when(F.col(flag), F.lit(1))).alias("__n"))
    wk = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, b, F.coalesce(F.sum("__n").over(wk), F.lit(0)).alias("__offset"))
    return (local.join(offsets, [*keys, b], "left")
                 .withColumn(out, (F.col("__offset") + F.col("__local")).cast("long"))
                 .drop("__local", "__offset", b))


def running_sum(df: DataFrame, keys: list[str], time: str, value: str, out: str,
                bucket: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``out`` = sum of ``value`` up to and including each row, per key; a key's times must differ."""
    b = "__bucket"
    data = df.withColumn(b, _bucket(F.col(time), bucket))
    w = Window.partitionBy(*keys, b).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = data.withColumn("__local", F.sum(value).over(w))
    wk = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    earlier = (local.groupBy(*keys, b).agg(F.sum(value).alias("__sum"))
               .select(*keys, b, F.coalesce(F.sum("__sum").over(wk), F.lit(0)).alias("__earlier")))
    return (local.join(earlier, [*keys, b]).withColumn(out, F.col("__earlier") + F.col("__local"))
            .drop("__local", "__earlier", b))


def sessionize(df: DataFrame, keys: list[str], ts_ms: str, gap_ms: int,
               bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Sessions per key: maximal runs where each event is at most ``gap_ms`` after the previous.

    Returns ``keys``, ``session_start_ms``, ``session_end_ms``, ``events``.
    Sessions are cut within each (key, bucket) first; a bucket's first
    fragment joins the previous fragment when the gap allows.  Fragments per
    key are bounded by the time span (at most ``bucket_ms / gap_ms + 1`` per
    bucket), so the per-key ordering at the end stays small even for a bot.
    """
    b = "__bucket"
    data = df.select(*keys, F.col(ts_ms).alias("__t")).withColumn(b, _bucket(F.col("__t"), bucket_ms))
    w = Window.partitionBy(*keys, b).orderBy("__t")
    local = (data.withColumn("__gap", F.col("__t") - F.lag("__t").over(w))
                 .withColumn("__new", F.coalesce(F.col("__gap") > gap_ms, F.lit(True)))
                 .withColumn("__frag", F.sum(F.col("__new").cast("long")).over(
                     w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    frags = local.groupBy(*keys, b, "__frag").agg(
        F.min("__t").alias("__start"), F.max("__t").alias("__end"), F.count(F.lit(1)).alias("__events"))
    wf = Window.partitionBy(*keys).orderBy(b, "__frag")
    stitched = (frags.withColumn("__prev_end", F.lag("__end").over(wf))
                     .withColumn("__opens", F.coalesce(F.col("__start") - F.col("__prev_end") > gap_ms, F.lit(True)))
                     .withColumn("__sid", F.sum(F.col("__opens").cast("long")).over(
                         wf.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return stitched.groupBy(*keys, "__sid").agg(
        F.min("__start").alias("session_start_ms"), F.max("__end").alias("session_end_ms"),
        F.sum("__events").alias("events")).drop("__sid")


def value_runs(df: DataFrame, keys: list[str], ts_ms: str, value: str,
               bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Maximal runs of consecutive rows (per key, by time then value) with the same ``value``.

    Returns ``keys``, ``value``, ``valid_from_ms`` (first row's time) and
    ``valid_to_ms`` (the next run's first time; NULL for the last run).
    """
    base = df.select(*keys, F.col(ts_ms).alias("__t"), F.col(value).alias("__v"))
    with_prev = previous_in_order(base, keys, ["__t", "__v"], ["__v"], bucket_ms, prefix="__p")
    starts = with_prev.where(F.col("__p__v").isNull() | (F.col("__p__v") != F.col("__v"))).drop("__p__v")
    with_next = next_in_order(starts, keys, ["__t", "__v"], ["__t"], bucket_ms, prefix="__n")
    return with_next.select(*keys, F.col("__v").alias(value), F.col("__t").alias("valid_from_ms"),
                            F.col("__n__t").alias("valid_to_ms"))


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str, right_ts: str,
              right_values: list[str], right_tiebreak: list[str] | None = None,
              bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Each left row with the values of the right row of the same key having the largest
    ``right_ts <= left_ts`` (ties: largest ``right_tiebreak``); NULLs without a match.

    Left and right rows are tagged and unioned, then ordered within
    ``(keys, bucket of time)``; right rows sort before left rows at equal time,
    so "at or before" holds.  The carry into a bucket is the last right row of
    the nearest earlier bucket, from a per-bucket summary ordered per key.
    Every left row yields exactly one output row; a left row without a time
    lands in a bucket of its own and matches nothing.
    """
    tiebreak = right_tiebreak or []
    lcols = left.columns
    payload = F.struct(*[F.col(v) for v in right_values])
    r = right.select(*keys, F.col(right_ts).cast("long").alias("__t"), F.lit(0).alias("__side"),
                     *[F.col(c).alias(f"__tb{i}") for i, c in enumerate(tiebreak)],
                     payload.alias("__payload"), F.lit(None).cast(left.select(F.struct(*lcols)).schema[0].dataType)
                     .alias("__left"))
    tb_null = [F.lit(None).cast(right.schema[c].dataType).alias(f"__tb{i}") for i, c in enumerate(tiebreak)]
    lft = left.select(*keys, F.col(left_ts).cast("long").alias("__t"), F.lit(1).alias("__side"), *tb_null,
                      F.lit(None).cast(right.select(payload).schema[0].dataType).alias("__payload"),
                      F.struct(*lcols).alias("__left"))
    both = r.unionByName(lft).withColumn("__b", _bucket(F.col("__t"), bucket_ms))
    order = ["__t", "__side", *[f"__tb{i}" for i in range(len(tiebreak))]]
    w = Window.partitionBy(*keys, "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = both.withColumn("__match", F.last("__payload", ignorenulls=True).over(w))
    # One summary row per (key, bucket): the bucket's last right row.  It is aggregated map-side
    # from a narrow re-read of the inputs (keys and times only), so its shuffle is tiny; then each
    # bucket's carry = the last right row of the key's earlier buckets.
    summary = both.groupBy(*keys, "__b").agg(
        F.max_by(F.when(F.col("__side") == 0, F.col("__payload")),
                 F.when(F.col("__side") == 0, F.struct(*[F.col(c) for c in order]))).alias("__lastp"))
    wk = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "__b", F.last("__lastp", ignorenulls=True).over(wk).alias("__carry"))
    lefts = running.where(F.col("__side") == 1)
    out = lefts.join(carry, [*keys, "__b"], "left")
    matched = F.coalesce(F.col("__match"), F.col("__carry"))
    return out.select(*[F.col(f"__left.{c}").alias(c) for c in lcols],
                      *[matched.getField(v).alias(v) for v in right_values])


def longest_streak(df: DataFrame, keys: list[str], day_number: str) -> DataFrame:
    """Longest run of consecutive day numbers per key, and the first day of the earliest such run.

    Input rows may repeat days; days are made distinct first, so the per-key
    ordering holds at most one row per calendar day.
    """
    days = df.select(*keys, F.col(day_number).alias("__d")).distinct()
    w = Window.partitionBy(*keys).orderBy("__d")
    grouped = days.withColumn("__grp", F.col("__d") - F.row_number().over(w))
    runs = grouped.groupBy(*keys, "__grp").agg(F.count(F.lit(1)).alias("__len"), F.min("__d").alias("__start"))
    best = runs.groupBy(*keys).agg(
        F.max(F.struct(F.col("__len").alias("len"), (-F.col("__start")).alias("neg_start"))).alias("__best"))
    return best.select(*keys, F.col("__best.len").cast("int").alias("longest_streak"),
                       (-F.col("__best.neg_start")).alias("streak_start_day"))
