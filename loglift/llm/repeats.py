"""Repeated passages: every byte inside a long string that occurred earlier in the corpus.

Suffixes are only told apart up to ``threshold`` bytes, most significant digit first, so the groups
left at the end are exactly the repeated windows.  Sorting every suffix would move a hundred times
the corpus, so neighbouring windows travel together: each window belongs to the place of its smallest
32-byte digit, which depends on the window's content alone, and equal windows therefore meet.

Texts are sorted by id and packed into chunks of a few megabytes.  A chunk asks about its strings by 64-bit hashes,
packed by bucket; a bucket takes the chunks in order, so it knows which string came first without any positions.

1. Windows that share a place form a run.  All but the first of equal runs are repeats.
2. Where different runs share a digit, their first occurrences are compared window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.llm.text import ROW_KEY, stored, tidy_session, with_row_key

DIGIT = 32
#: Bytes of text in a chunk (a longer text is one chunk) and, on average, behind the questions to a bucket.
CHUNK, BUCKET = 1 << 21, 1 << 24
#: What is known of a run: nothing like it came before, its digit occurs in other runs too, or all of it came before.
NEW, SHARED, REPEATED = range(3)

CHUNK_TYPE = "chunk long, data binary, sizes array<long>, files array<long>, rows array<long>, doc_ids array<string>"


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= np.uint64(0x165667B19E3779F9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _widened(values: np.ndarray, reach: int, width: int, join) -> np.ndarray:
    """Values of all stretches of ``width``, joined from those of the shorter stretches of ``reach``."""
    while reach < width:
        step = min(reach, width - reach)
        values = join(values[:-step], values[step:])
        reach += step
    return values


class Runs:
    """The runs of windows in a chunk: from ``low`` to ``high`` (starts), with their ``digit`` and ``content`` as hashes."""

    def __init__(self, data: bytes, sizes: np.ndarray, threshold: int) -> None:
        none = np.zeros(0, np.int64)
        self.windows = self.digit = self.content = none.view(np.uint64)
        self.low = self.high = none
        if len(data) < threshold:
            return
        eights = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
        digits = _widened(eights, 8, DIGIT, _mixed)
        self.windows = _widened(digits, DIGIT, threshold, _mixed)
        # Half a digit, then its place: the least value is the leftmost smallest digit.
        placed = digits >> np.uint64(32) << np.uint64(32) | np.arange(len(digits), dtype=np.uint64)
        places = _widened(placed, 1, threshold - DIGIT + 1, np.minimum) & np.uint64(0xFFFFFFFF)
        ends = np.repeat(np.cumsum(sizes), sizes)[:len(places)]
        starts = np.flatnonzero(ends - np.arange(len(places)) >= threshold)
        if len(starts):
            places = places[starts]
            edges = np.flatnonzero(places[1:] != places[:-1])
            first = np.r_[0, edges + 1]
            self.low, self.high = starts[first], starts[np.r_[edges, len(starts) - 1]]
            self.digit = digits[places[first]]
            # The first and the last window of a run overlap, so they hold all of it.
            self.content = _mixed(_mixed(self.windows[self.low], self.windows[self.high]), (self.high - self.low).astype(np.uint64))


def _is_first(keys: np.ndarray) -> np.ndarray:
    """Whether each key stands here for the first time."""
    return np.diff(np.maximum.accumulate(pd.factorize(keys)[0]), prepend=-1) > 0


def _starts(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Every start from each ``low`` to its ``high``."""
    counts = high - low + 1
    return np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _by_bucket(chunk: int, keys: np.ndarray, buckets: int, **columns: np.ndarray) -> pd.DataFrame:
    """One row per bucket with the values of ``columns`` whose ``keys`` belong there."""
    bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    kinds, starts = np.unique(bucket[order], return_index=True)
    return pd.DataFrame({"chunk": chunk, "bucket": kinds.astype(np.int64)}
                        | {name: np.split(values[order], starts[1:]) if len(kinds) else [] for name, values in columns.items()})


def _joined(parts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of arrays, and where to split them again."""
    return np.concatenate(parts.to_list()), np.cumsum(parts.map(len).to_numpy())[:-1]


def _spans(starts: np.ndarray) -> np.ndarray:
    """Ascending ``starts`` as first and last of each unbroken row of them: low, high, low, high and so on."""
    gaps = np.flatnonzero(np.diff(starts) > 1)
    return np.column_stack([starts[np.r_[0, gaps + 1]], starts[np.r_[gaps, len(starts) - 1]]]).ravel() if len(starts) else starts


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts in order, one after the other, as chunks that are named by the number of their first text."""
    def packed(texts: list) -> pd.DataFrame:
        column = lambda name: [getattr(text, name) for text in texts]
        return pd.DataFrame([(texts[0].number, b"".join(column("data")), [len(data) for data in column("data")],
                              column("file"), column("row"), column("doc_id"))],
                            columns=["chunk", "data", "sizes", "files", "rows", "doc_ids"])

    texts, size = [], 0
    for batch in batches:
        for text in batch.itertuples(index=False):
            texts.append(text)
            size += len(text.data)
            if size >= CHUNK:
                yield packed(texts)
                texts, size = [], 0
    if texts:
        yield packed(texts)


def _known_runs(asked: pd.DataFrame) -> pd.DataFrame:
    """What is known of each run that the chunks ask for."""
    asked = asked.sort_values("chunk")
    contents, ends = _joined(asked["contents"])
    firsts = np.flatnonzero(_is_first(contents))
    digits = pd.factorize(_joined(asked["digits"])[0])[0]
    known = np.full(len(contents), REPEATED, np.int8)
    known[firsts] = np.where(np.bincount(digits[firsts])[digits[firsts]] > 1, SHARED, NEW)
    return asked[["chunk", "bucket"]].assign(known=np.split(known, ends))


def _known_windows(asked: pd.DataFrame) -> pd.DataFrame:
    """The windows that an earlier chunk asked for too; rows without questions hold spans that are known already."""
    asked = asked.sort_values("chunk")
    keys, ends = _joined(asked["windows"])
    return asked[["chunk"]].assign(spans=[_spans(starts[~first]) if len(first) else starts
                                          for starts, first in zip(asked["starts"], np.split(_is_first(keys), ends))])


def repeated_bytes(docs: DataFrame, threshold: int = 100) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): what is left without strings of ``threshold`` bytes seen earlier.

    Earlier means a smaller ``doc_id`` (NULL ids last, repeated ids in stored order) or an earlier start in
    the same text.  Returns ``row_key``, ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (the remaining bytes) and
    ``kept_sha256``.  NULL counts as empty; texts shorter than ``threshold`` stay whole.  ``threshold`` is 32 at least.
    """
    if threshold < DIGIT:
        raise ValueError(f"threshold must be at least {DIGIT} bytes")
    spark = docs.sparkSession
    tidy = tidy_session(spark)
    id_type = docs.schema["doc_id"].dataType
    order = [F.col("doc_id").isNull(), "doc_id", "file", "row"]
    texts = (with_row_key(docs.select("doc_id", "text"))
             .select("doc_id", f"{ROW_KEY}.file", f"{ROW_KEY}.row", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data"))
             .repartitionByRange(*order).sortWithinPartitions(*order)
             .select(F.monotonically_increasing_id().alias("number"), "file", "row", F.col("doc_id").cast("string").alias("doc_id"), "data"))
    chunks = stored(texts.mapInPandas(_pack, CHUNK_TYPE), "chunks", tidy, together=8)
    buckets = (chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size))).first()[0] or 0) // BUCKET + 1

    def ask_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, data, sizes in batch.itertuples(index=False):
                runs = Runs(data, sizes, threshold)
                own = _is_first(runs.content)
                yield _by_bucket(chunk, runs.digit[own], buckets, digits=runs.digit[own].view(np.int64), contents=runs.content[own].view(np.int64))

    def ask_windows(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        chunk = next(chunk.itertuples(index=False))
        runs = Runs(chunk.data, chunk.sizes, threshold)
        own = np.flatnonzero(_is_first(runs.content))
        known = np.full(len(runs.low), REPEATED, np.int8)
        if len(own):
            asked = _by_bucket(chunk.chunk, runs.digit[own], buckets, own=own)["own"]
            known[np.concatenate(asked.to_list())] = np.concatenate(answers.sort_values("bucket")["known"].to_list())
        shared = _starts(runs.low[known == SHARED], runs.high[known == SHARED])
        first = _is_first(runs.windows[shared])
        seen = np.sort(np.r_[_starts(runs.low[known == REPEATED], runs.high[known == REPEATED]), shared[~first]])
        starts = shared[first]
        questions = _by_bucket(chunk.chunk, runs.windows[starts], buckets, windows=runs.windows[starts].view(np.int64), starts=starts)
        spans = pd.DataFrame({"chunk": [chunk.chunk], "bucket": [chunk.chunk % buckets], "windows": [[]], "starts": [_spans(seen)]})
        return pd.concat([questions, spans])

    def cut(answers: pd.DataFrame, chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = next(chunk.itertuples(index=False))
        lows, highs = np.concatenate(answers["spans"].to_list()).astype(np.int64).reshape(-1, 2).T
        size = len(chunk.data)
        edges = np.bincount(lows, minlength=size + 1) - np.bincount(highs + threshold, minlength=size + 1)
        removed, data, rows, begin = np.cumsum(edges)[:-1] > 0, np.frombuffer(chunk.data, np.uint8), [], 0
        for file, row, doc_id, size in zip(chunk.files, chunk.rows, chunk.doc_ids, chunk.sizes):
            gone = removed[begin:begin + size]
            kept = data[begin:begin + size][~gone].tobytes()
            rows.append((file, row, doc_id, size, gone.sum(), np.count_nonzero(np.diff(gone, prepend=False) & gone), kept, hashlib.sha256(kept).hexdigest()))
            begin += size
        return pd.DataFrame(rows, columns=["file", "row", "doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    runs = stored(chunks.select("chunk", "data", "sizes").mapInPandas(ask_runs, "chunk long, bucket long, digits array<long>, contents array<long>")
                  .groupBy("bucket").applyInPandas(_known_runs, "chunk long, bucket long, known array<tinyint>"), "runs", tidy)
    windows = stored(chunks.select("chunk", "data", "sizes").groupBy("chunk").cogroup(runs.groupBy("chunk"))
                     .applyInPandas(ask_windows, "chunk long, bucket long, windows array<long>, starts array<int>")
                     .groupBy("bucket").applyInPandas(_known_windows, "chunk long, spans array<int>"), "windows", spark)
    done = windows.groupBy("chunk").cogroup(chunks.groupBy("chunk")).applyInPandas(
        cut, "file long, row long, doc_id string, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    return done.select(F.struct("file", "row").alias(ROW_KEY), F.col("doc_id").cast(id_type).alias("doc_id"),
                       "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text."""
    return repeated_bytes(spark.read.parquet(f"{root}/documents.parquet")).drop(ROW_KEY, "kept")
