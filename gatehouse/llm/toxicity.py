"""Toxicity scores from a sparse logistic regression over hashed words and word pairs.

A document's features are its distinct words, pairs of neighbours and pairs with
one word between, hashed into a fixed number of slots. FTRL-proximal learning
gives each slot a rate of its own and sets weights without evidence to zero, so
the model is small enough to send to every task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.text import whole

SLOTS = 1 << 20
#: Labelled documents learned from at most, about; they are chosen by a hash of their id.
TRAINING_ROWS = 12_000
EPOCHS = 4
#: FTRL-proximal's rate and smoothing, and its L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 3.0, 1.0, 3.0, 0.0
#: Word hashes that a worker remembers before it starts anew.
CACHED_WORDS = 500_000

WORD = re.compile(r"[^\W_]+")


class WordHashes(dict):
    """32-bit hashes of words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = out = zlib.crc32(word.encode("utf-8", "replace"))
        return out


def features(text: str, hashes: WordHashes) -> np.ndarray:
    """Distinct feature slots of a text; none for a text without words."""
    words = WORD.findall(text.lower())
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    mix = np.uint64(0x9E3779B97F4A7C15)
    pairs = [(h[:-gap] * mix + h[gap:] + np.uint64(gap)) * mix for gap in (1, 2)] if len(h) > 2 else []
    return np.unique(np.concatenate([h * mix, *pairs]) >> np.uint64(44)).astype(np.uint32)


def ftrl(rows: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Weights of all slots, and the intercept in the last place."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - np.where(i == SLOTS, 0, L1), 0)
        return -shrunk / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            i = np.append(rows[k].astype(np.int64), SLOTS)
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    return weights(np.arange(SLOTS + 1))


def learn(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> dict[int, float]:
    """Non-zero weights by slot, learned from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    About ``rows`` labelled documents are used at most. Null labels and ids are
    passed over; without any labelled document there are no weights.
    """
    labels = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", whole(F.col("text")).alias("text")).join(chosen, "doc_id")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "toxic": b["toxic"],
                                "slots": [features(t, hashes).tobytes() for t in b["text"]]})

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "toxic": [], "slots": []}), *batches]).sort_values("doc_id")
        if len(rows):
            w = ftrl([np.frombuffer(s, np.uint32) for s in rows["slots"]], rows["toxic"].to_numpy())
            used = np.flatnonzero(w)
            yield pd.DataFrame({"slot": used, "weight": w[used]})

    # The sample's bound holds at any size of the corpus, so one task can learn from it.
    model = (texts.mapInPandas(extract, "doc_id long, toxic int, slots binary")
             .repartition(1).mapInPandas(train, "slot int, weight double"))
    return {r.slot: r.weight for r in model.collect()}


def score(docs: DataFrame, weights: dict[int, float], text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is toxic; null and empty texts get the intercept's."""
    table = np.zeros(SLOTS + 1, np.float32)
    table[list(weights)] = list(weights.values())
    sent = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes, w = WordHashes(), sent.value
        for texts in batches:
            total = np.array([w[features(t, hashes)].sum() for t in texts], float) + w[SLOTS]
            yield pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return docs.withColumn(name, probability(whole(F.col(text))))
