"""Language identification with error-correcting output codes over letter n-grams.

Each language has a codeword.  One binary classifier per bit predicts it from hashed letter
n-grams; the language whose codeword has the smallest loss, weighted by how reliable each
classifier is, wins.  Several wrong bits can still decode to the right language.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 2048
UNDETERMINED = "und"
_CHUNK = 1 << 16


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_features(text: str | None) -> np.ndarray | None:
    """Hashed counts of one to three letters in the whole text, scaled to length one; None without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.zeros(FEATURES)
    for at in range(0, len(codes), _CHUNK):
        part = codes[at:at + _CHUNK + 2]
        part = np.where(_letters()[part], part, 0).astype(np.uint32)
        grams = part * np.uint32(0x9E3779B1)
        for size in range(3):
            if size:
                grams = (grams[:-1] ^ part[size:]) * np.uint32(0x9E3779B1)
            whole = part[:len(grams)] > 0
            counts += np.bincount(grams[:_CHUNK][whole[:_CHUNK]] >> np.uint32(21), minlength=FEATURES)
    total = counts.sum()
    return np.sqrt(counts / total).astype(np.float32) if total else None


@dataclass
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray    # languages x bits, +1 or -1
    weights: np.ndarray      # (features + 1) x bits
    reliability: np.ndarray  # per bit

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether another language is nearly as likely."""
        found = ngram_features(text)
        if found is None or not self.languages:
            return UNDETERMINED, 0.0, True
        margins = found @ self.weights[:-1] + self.weights[-1]
        losses = (np.logaddexp(0, -self.codewords * margins) * self.reliability).sum(axis=1)
        shares = np.exp(losses.min() - losses)
        shares /= shares.sum()
        best = int(np.argmin(losses))
        return self.languages[best], float(shares[best]), bool(shares[best] < 0.6)


def codewords(count: int) -> np.ndarray:
    """One codeword per class: all ways to split up to six classes in two, else random splits."""
    if count <= 6:
        bits = np.arange(1, max(2, 1 << (count - 1)))
        return np.where(bits[None, :] >> np.arange(count)[:, None] & 1, 1, -1)
    return np.random.default_rng(0).choice([-1, 1], (count, 8 * count.bit_length()))


def fit(rows: DataFrame, per_language: int = 1000, steps: int = 300) -> LanguageModel:
    """Fit on at most ``per_language`` labelled rows (``text``, ``lang``) of each language, chosen by text hash.

    Rows with a NULL language or without letters teach nothing; without any rows every text is undetermined.
    """
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [(lang, f.tobytes()) for lang, text in zip(batch["lang"], batch["text"])
                    if (f := ngram_features(text)) is not None]
            yield pd.DataFrame(made, columns=["lang", "features"])

    labelled = rows.where("lang IS NOT NULL").select("lang", "text")
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    sample = []
    for lang in languages:
        chosen = labelled.where(F.col("lang") == lang).orderBy(F.xxhash64("text")).limit(per_language)
        sample += chosen.mapInPandas(features, "lang string, features binary").collect()
    languages = sorted({r.lang for r in sample})
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((FEATURES + 1, 1)), np.ones(1))
    x = np.stack([np.frombuffer(r.features, np.float32) for r in sample])
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    code = codewords(len(languages))
    y = code[[languages.index(r.lang) for r in sample]]
    weights = np.zeros((FEATURES + 1, code.shape[1]), np.float32)
    for _ in range(steps):
        slope = -y / (1 + np.exp(np.clip(y * (x @ weights), -30, 30)))
        weights -= 8 * (x.T @ slope.astype(np.float32) / len(x) + 1e-5 * weights)
    reliability = np.maximum(0.05, 2 * ((x @ weights) * y > 0).mean(axis=0) - 1)
    return LanguageModel(languages, code, weights, reliability)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_ambiguous``; NULL texts and texts without letters are ``und``."""
    @F.pandas_udf("language string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["language", "score", "ambiguous"])

    return (docs.withColumn("_found", predict("text"))
            .withColumns({"lang_pred": F.col("_found.language"), "lang_score": F.col("_found.score"),
                          "lang_ambiguous": F.col("_found.ambiguous")}).drop("_found"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous"))
