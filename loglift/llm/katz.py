"""Language-model scores from Katz backoff.

N-gram counts are discounted by Good-Turing; what that frees is given to words not seen after the
same context, in proportion to the next lower order, so that each context's probabilities sum to one.

Moving every token to its count and back would cost many times the corpus.  So texts are first packed
into chunks of about a million tokens, each with a vocabulary of its own.  A chunk asks once for each of its
distinct n-grams: the questions travel as packed 64-bit hashes to the bucket of their n-gram, where
counts are added up, and the answers travel back.  The tables of each order, counts by n-gram and backoff
weights by context, are stored in the shared scratch folder, and every order is built on the one below.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.llm.text import ROW_KEY, WHITE_SPACE, stored, tidy_session, with_row_key, words

#: Keys of the markers before and after each text, which no word shares.
START, END = np.int64(1), np.int64(2)
#: Counts above this are reliable and stay as they are.
RELIABLE = 5
#: Tokens in a chunk (a longer text is one chunk) and, on average, n-grams in a bucket.
CHUNK = BUCKET = 1 << 20

CHUNK_TYPE = ("file long, row long, files array<long>, rows array<long>, training array<boolean>, sizes array<long>, "
              "tokens binary, vocabulary array<long>")
ASKED = "file long, row long, bucket long, keys array<long>, amounts array<double>"
ANSWERED = "file long, row long, bucket long, amounts array<double>, first array<boolean>"


def discounts(counts_of_counts: dict[int, int], reliable: int = RELIABLE) -> dict[int, float]:
    """Good-Turing discount ratios for counts 1 to ``reliable``; half a count where the corpus is too small for them."""
    n = lambda r: counts_of_counts.get(r, 0)
    ratios = {r: (r - 0.5) / r for r in range(1, reliable + 1)}
    cut = (reliable + 1) * n(reliable + 1) / n(1) if n(1) else 1.0
    for r in ratios:
        if n(r) and cut < 1:
            ratio = ((r + 1) * n(r + 1) / (r * n(r)) - cut) / (1 - cut)
            if 0 < ratio < 1:
                ratios[r] = ratio
    return ratios


def _pack(tokens: np.ndarray) -> bytes:
    """Compress places in a vocabulary, all lowest bytes first: the higher ones are mostly zero."""
    return pa.compress(tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(packed, 4 * size, codec="zstd"), np.uint8).reshape(4, size)
    return np.ascontiguousarray(places.T).view("<i4").ravel()


def _chunks(order: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Pack texts, as arrays of word keys, one after the other: ``order - 1`` start markers, words, end marker."""
    def packed(texts: list) -> pd.DataFrame:
        counts = np.array([len(text.keys) for text in texts])
        sizes = counts + order
        begins = np.cumsum(sizes) - sizes
        stream = np.full(sizes.sum(), START)
        stream[begins + sizes - 1] = END
        stream[np.repeat(begins + order - 1 - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())] = (
            np.concatenate([text.keys for text in texts]))
        tokens, vocabulary = pd.factorize(stream)
        column = lambda name: np.array([getattr(text, name) for text in texts])
        return pd.DataFrame([(texts[0].file, texts[0].row, column("file"), column("row"), column("training"), sizes,
                              _pack(tokens), vocabulary)],
                            columns=["file", "row", "files", "rows", "training", "sizes", "tokens", "vocabulary"])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, size = [], 0
        for batch in batches:
            for text in batch.itertuples(index=False):
                texts.append(text)
                size += len(text.keys) + order
                if size >= CHUNK:
                    yield packed(texts)
                    texts, size = [], 0
        if texts:
            yield packed(texts)
    return pack


class Grams:
    """The distinct n-grams of a chunk: ``ids`` by position, and by id their ``keys``, ``context`` and ``suffix``.

    Contexts and suffixes are ids among the n-grams one shorter.  ``used`` are the ids of those that end in a token.
    """

    def __init__(self, chunk, n: int) -> None:
        tokens = _unpack(chunk.tokens, chunk.sizes.sum()).astype(np.int64)
        self.real = chunk.vocabulary[tokens] != START
        self.ids, self.keys = tokens, chunk.vocabulary.view(np.uint64)
        for _ in range(n - 1):
            shorter, single = self.ids, chunk.vocabulary.view(np.uint64)
            before = np.r_[shorter[:1], shorter[:-1]]
            self.ids, pairs = pd.factorize(before * len(single) + tokens)
            self.context, last = np.divmod(pairs, len(single))
            self.suffix = np.empty(len(pairs), np.int64)
            self.suffix[self.ids] = shorter
            mixed = (self.keys[self.context] ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F)
            mixed = ((mixed ^ mixed >> np.uint64(29)) + single[last]) * np.uint64(0x165667B19E3779F9)
            self.keys = mixed ^ mixed >> np.uint64(32)
        self.used = np.flatnonzero(np.bincount(self.ids[self.real], minlength=len(self.keys)))


def _bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(buckets)


def _ask(chunk, keys: np.ndarray, amounts: np.ndarray, buckets: int) -> pd.DataFrame:
    """One row per bucket with the ``keys`` that belong there and their ``amounts`` (one row per key).

    Amounts travel column by column, as like numbers side by side compress best.
    """
    bucket = _bucket_of(keys, buckets)
    order = np.argsort(bucket, kind="stable")
    kinds, starts = np.unique(bucket[order], return_index=True)
    cut = lambda values: np.split(values, starts[1:])
    return pd.DataFrame({"file": chunk.file, "row": chunk.row, "bucket": kinds.astype(np.int64),
                         "keys": cut(keys[order].view(np.int64)), "amounts": [part.T.ravel() for part in cut(amounts[order])]})


def _amounts(columns: pd.Series, keys: pd.Series) -> np.ndarray:
    """The amounts of all ``keys``, one row per key."""
    return np.concatenate([part.reshape(-1, len(own)).T for part, own in zip(columns, keys)])


def _answer(asked: pd.DataFrame, settle: Callable[[np.ndarray], np.ndarray]) -> pd.DataFrame:
    """What ``settle`` makes of each key's amounts added up over all chunks; ``first`` marks one place of each key."""
    lengths = asked["keys"].map(len).to_numpy()
    codes, kinds = pd.factorize(np.concatenate(asked["keys"].to_list()))
    amounts = _amounts(asked["amounts"], asked["keys"])
    settled = settle(np.column_stack([np.bincount(codes, column, len(kinds)) for column in amounts.T]))[codes]
    first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    ends = np.cumsum(lengths)[:-1]
    return asked[["file", "row", "bucket"]].assign(amounts=[part.T.ravel() for part in np.split(settled, ends)], first=np.split(first, ends))


def _backoff(sums: np.ndarray) -> np.ndarray:
    """From each context's count, mass and lower order: the count to divide by, and the weight of the lower order."""
    total, kept, covered = sums.T
    # A context whose counts are all reliable frees nothing; one more count makes room for new words.
    raised = np.where(kept < total - 1e-9, total, total + 1)
    rest = np.where(total > 0, (1 - kept / raised) / np.maximum(1 - covered, 1e-12), 1.0)
    return np.column_stack([raised, rest])


def _read(answers: pd.DataFrame, keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The answers and ``first`` marks of ``keys``, in the order of ``keys``."""
    answers = answers.sort_values("bucket")
    order = np.argsort(_bucket_of(keys, buckets), kind="stable")
    amounts = _amounts(answers["amounts"], answers["first"])
    placed, first = np.empty_like(amounts), np.empty(len(keys), bool)
    placed[order], first[order] = amounts, np.concatenate(answers["first"].to_list())
    return placed, first


@dataclass
class Model:
    """Katz backoff for the n-grams of a chunk, from the answers to its questions."""

    buckets: int
    #: Training tokens and distinct ones, and one for all unknown words.
    room: float
    #: Discount ratios by order and count.
    ratios: dict[int, dict[int, float]]

    def counts(self, grams: Grams, answers: pd.DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
        """How often each n-gram occurs in training, and whether this chunk answers for it; zero for unused ones."""
        c, first = np.zeros(len(grams.keys)), np.zeros(len(grams.keys), bool)
        sums, first[grams.used] = _read(answers[answers["about"] == f"counts-{n}"], grams.keys[grams.used], self.buckets)
        c[grams.used] = sums[:, 0]
        return c, first

    def mass(self, c: np.ndarray, n: int) -> np.ndarray:
        ratios = np.ones(RELIABLE + 2)
        for times, ratio in self.ratios[n].items():
            ratios[times] = ratio
        return c * ratios[np.minimum(c, RELIABLE + 1).astype(int)]

    def context_sums(self, chunk, answers: pd.DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all contexts, and what the n-grams that this chunk answers for add to their count, mass and lower order."""
        grams = Grams(chunk, n)
        c, first = self.counts(grams, answers, n)
        c = c * first
        lower = self.probabilities(chunk, answers, n - 1)[grams.suffix] * (c > 0)
        sums = np.column_stack([np.bincount(grams.context, part) for part in (c, self.mass(c, n), lower)])
        contexts = np.unique(grams.context[grams.used])
        return Grams(chunk, n - 1).keys[contexts], sums[contexts]

    def probabilities(self, chunk, answers: pd.DataFrame, n: int) -> np.ndarray:
        """The probability of each n-gram's last token after the others, backing off to one order below."""
        grams = Grams(chunk, n)
        c = self.counts(grams, answers, n)[0]
        if n == 1:
            return (c + 1) / self.room
        contexts, context = np.unique(grams.context[grams.used], return_inverse=True)
        keys = Grams(chunk, n - 1).keys[contexts]
        raised, rest = _read(answers[answers["about"] == f"contexts-{n}"], keys, self.buckets)[0].T
        lower = self.probabilities(chunk, answers, n - 1)[grams.suffix[grams.used]]
        p, c = np.ones(len(grams.keys)), c[grams.used]
        p[grams.used] = np.where(c > 0, self.mass(c, n) / raised[context], rest[context] * lower)
        return p


def _count_summary(counts: DataFrame) -> tuple[dict[int, int], int, int]:
    """How many distinct n-grams occur once, twice and so on; all occurrences; all distinct n-grams that occur."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = np.concatenate([amounts[first] for amounts, first in zip(batch["amounts"], batch["first"])]).astype(np.int64)
            kinds, n = np.unique(np.minimum(own, RELIABLE + 2), return_counts=True)
            yield pd.DataFrame({"c": kinds, "n": n, "total": np.bincount(np.searchsorted(kinds, np.minimum(own, RELIABLE + 2)), own).astype(np.int64)})

    found = (counts.select("amounts", "first").mapInPandas(summarise, "c long, n long, total long")
             .groupBy("c").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("c > 0").collect())
    return {r.c: r.n for r in found if r.c <= RELIABLE + 1}, sum(r.total for r in found), sum(r.n for r in found)


def score_texts(docs: DataFrame, order: int = 2) -> DataFrame:
    """log10 probability of every whole text, from a model of the rows marked ``training``.

    ``docs`` has ``doc_id``, ``text`` and ``training``.  Tokens are lower-cased words and one end token per text,
    so NULL and empty texts are one token long.  Repeated rows are texts of their own, counted and scored each.  Returns
    ``row_key``, ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one unigrams) and ``score``.
    """
    spark = docs.sparkSession
    tidy = tidy_session(spark)
    keyed = with_row_key(docs.select("doc_id", "text", "training"))
    texts = keyed.select(f"{ROW_KEY}.file", f"{ROW_KEY}.row", "training",
                         F.transform(words(F.col("text"), WHITE_SPACE), lambda word: F.xxhash64(word)).alias("keys"))
    chunks = stored(texts.mapInPandas(_chunks(order), CHUNK_TYPE), "chunks", tidy, together=8)
    buckets = (chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size))).first()[0] or 0) // BUCKET + 1
    by_chunk = lambda table: table.groupBy("file", "row")

    def added_up(asked: DataFrame, name: str, settle: Callable[[np.ndarray], np.ndarray] = lambda sums: sums) -> DataFrame:
        answers = asked.groupBy("bucket").applyInPandas(lambda rows: _answer(rows, settle), ANSWERED)
        return stored(answers.withColumn("about", F.lit(name)), name, tidy)

    def count(n: int) -> DataFrame:
        def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for chunk in batch.itertuples(index=False):
                    grams = Grams(chunk, n)
                    taught = grams.real & np.repeat(chunk.training, chunk.sizes)
                    times = np.bincount(grams.ids[taught], minlength=len(grams.keys)).astype(float)
                    yield _ask(chunk, grams.keys[grams.used], times[grams.used, None], buckets)
        return added_up(chunks.mapInPandas(ask, ASKED), f"counts-{n}")

    answers = count(1)
    _, n_tokens, n_types = _count_summary(answers)
    model = Model(buckets, float(n_tokens + n_types + 1), {})
    for n in range(2, order + 1):
        counts = count(n)
        model.ratios[n] = discounts(_count_summary(counts)[0])
        answers = answers.union(counts)

        def ask_contexts(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            chunk = next(chunk.itertuples(index=False))
            return _ask(chunk, *model.context_sums(chunk, answers, n), buckets)

        asked = by_chunk(chunks).cogroup(by_chunk(answers)).applyInPandas(ask_contexts, ASKED)
        answers = answers.union(added_up(asked, f"contexts-{n}", _backoff))

    def score(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        chunk = next(chunk.itertuples(index=False))
        grams, single = Grams(chunk, order), Grams(chunk, 1)
        begins = np.cumsum(chunk.sizes) - chunk.sizes
        per_text = lambda values, ids: np.add.reduceat(np.where(grams.real, values[ids], 0), begins)
        known = model.counts(single, answers, 1)[0]
        return pd.DataFrame({"file": chunk.files, "row": chunk.rows, "n_tokens": chunk.sizes - order + 1,
                             "n_known": per_text(known > 0, single.ids), "base_score": per_text(np.log10((known + 1) / model.room), single.ids),
                             "score": per_text(np.log10(model.probabilities(chunk, answers, order)), grams.ids)})

    scores = stored(by_chunk(chunks).cogroup(by_chunk(answers)).applyInPandas(
        score, "file long, row long, n_tokens long, n_known long, base_score double, score double"), "scores", spark)
    return (keyed.select(ROW_KEY, "doc_id", "training")
            .join(scores.select(F.struct("file", "row").alias(ROW_KEY), "n_tokens", "n_known", "base_score", "score"), ROW_KEY)
            .withColumn("train_tokens", F.lit(n_tokens).cast("long")))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is; one document in seven is kept out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("training", ~held_out)
    return score_texts(docs.select("doc_id", "text", "training")).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
