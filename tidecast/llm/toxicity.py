"""Toxicity scores from a sparse logistic regression trained by FTRL-proximal.

Features are the words, word pairs and skip-pairs (one word left out) that occur
in a text, hashed into ``BUCKETS``.  FTRL-proximal gives every coordinate its own
learning rate, and its L1 term leaves most weights at exactly zero, so the model
that is sent to the executors is small: at most ``BUCKETS`` weights, usually a few
thousand.

The model is fitted on at most ``TRAINING_ROWS`` labelled documents, drawn by a
hash of their id; scoring reads every document whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.llm.common import written

BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
TRAINING_ROWS = 12_000
PASSES = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 0.0
REJECT_SCORE = 0.7
WORD = re.compile(r"\w+")
CACHED_WORDS = 100_000
PAIR, SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def features(text: str, hashes: WordHashes) -> np.ndarray:
    """Buckets of all words, pairs and skip-pairs of ``text``, repeats included."""
    words = WORD.findall(text.lower())
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    grams = [h, h[:-1] * PAIR + h[1:], h[:-2] * SKIP + h[2:]]
    mixed = np.concatenate(grams) * PAIR
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights per bucket, the bias last.  ``rows`` hold each document's distinct buckets."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at):
        zs = z[at]
        out = -(zs - np.sign(zs) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(np.abs(zs) <= L1, 0.0, out)

    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            g = sigmoid(w.sum()) - labels[i]
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA
            z[at] += g - sigma * w
            n[at] += g * g
    return weights(np.arange(BUCKETS + 1))


def train(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Non-zero weights ``bucket``, ``weight`` learned from ``labels`` (``doc_id``, ``toxic``).

    Labels that are null or whose document is missing are ignored; an id labelled
    more than once counts as toxic if any of its labels does.  Without any usable
    label the model is empty and all scores are one half.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    # The sample is drawn on ids alone, before any text is moved.
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for b in batches:
            yield pd.DataFrame({
                "doc_id": b["doc_id"], "toxic": b["toxic"],
                "buckets": [np.unique(features(t or "", hashes)).astype(np.int32).tobytes() for t in b["text"]],
            })

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "toxic": [], "buckets": []}), *batches])
        if rows.empty:
            return
        rows = rows.sort_values("doc_id", kind="stable")
        buckets = [np.append(np.frombuffer(b, np.int32), BUCKETS) for b in rows["buckets"]]
        w = fit_ftrl(buckets, rows["toxic"].to_numpy(float))
        at = np.flatnonzero(w)
        yield pd.DataFrame({"bucket": at, "weight": w[at]})

    examples = texts.mapInPandas(extract, "doc_id long, toxic int, buckets binary")
    return written(examples.repartition(1).mapInPandas(fit, "bucket long, weight double"), "toxicity-model")


def score(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``docs`` as column ``row`` (a struct) with ``score``, the probability of being toxic.

    A null text counts as empty, and an empty text gets the score of the bias.
    """
    fitted = model.toPandas()  # BUCKETS + 1 rows at most
    shared = docs.sparkSession.sparkContext.broadcast(
        (fitted["bucket"].to_numpy(np.int64), fitted["weight"].to_numpy(np.float32), {})
    )

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, values, kept = shared.value
        weights = np.zeros(BUCKETS + 1, np.float32)
        weights[at] = values
        hashes = kept.setdefault("hashes", WordHashes())  # stays with the worker
        bias = float(weights[BUCKETS])

        def one(text: str | None) -> float:
            found = features(text or "", hashes)
            found = np.unique(found[weights[found] != 0])
            return sigmoid(bias + float(weights[found].sum(dtype=np.float64)))

        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype=float)

    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       toxicity("text").alias("score"))


def drop_toxic(docs: DataFrame, model: DataFrame, reject_score: float = REJECT_SCORE) -> DataFrame:
    """``docs`` without the rows that score ``reject_score`` or more."""
    return score(docs, model).where(F.col("score") < reject_score).select("row.*")
