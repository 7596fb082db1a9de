"""Hashed text features and bounded training samples, shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 19
CACHED_WORDS = 300_000


def bucket(feature: str) -> int:
    return crc32(feature.encode("utf-8", "replace")) % BUCKETS


class WordWeights:
    """A word's weight is the sum over its hashed features, worked out once per word."""

    def __init__(self, weights: np.ndarray, features: Callable[[str], list[int]]):
        self.weights, self.features, self.known = weights, features, {}

    def __getitem__(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            found = self.known[word] = float(self.weights[self.features(word)].sum())
        return found


class Vocabulary:
    """The different words of a training sample and their features, as flat arrays."""

    def __init__(self, features: Callable[[str], list[int]]):
        self.features, self.numbers = features, {}

    def encode(self, words: Iterable[str]) -> list[int]:
        return [self.numbers.setdefault(w, len(self.numbers)) for w in words]

    def frequent(self, docs: list[Iterable[int]], least: int) -> tuple[np.ndarray, ...]:
        """``(word, feature, bucket)``: words with their features that at least ``least``
        documents hold; features are numbered from 0, and bucket names each one."""
        made = [self.features(w) for w in self.numbers]
        word = np.repeat(np.arange(len(made)), [len(m) for m in made])
        flat = np.array([f for m in made for f in m], dtype=np.int64)
        held = np.zeros(BUCKETS, dtype=np.int64)
        for doc in docs:
            held[list({f for w in set(doc) for f in made[w]})] += 1
        used = held[flat] >= least
        names, numbers = np.unique(flat[used], return_inverse=True)
        return word[used], numbers, names


def held_out(id_col: str):
    """True for the third of all ids that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, ratings: DataFrame, id_col: str, text_col: str,
                    rating: object, max_rows: int, max_chars: int) -> list[tuple[int, str]]:
    """``(rating, text)`` of about ``max_rows`` rated documents, chosen by a hash of their id.

    Held-out ids, rows without an id, text or rating, and texts over ``max_chars``
    are left out, so the driver never receives more than the two limits allow.
    """
    rated = (ratings.where(~held_out(id_col) & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), rating.cast("int").alias("rating"))
             .where("rating IS NOT NULL").dropDuplicates(["id"]))
    share = min(1.0, max_rows / max(1, rated.count()))
    rated = rated.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    table = texts.where(F.length("text") <= max_chars).join(rated, "id").select("rating", "text")
    return sorted(zip(*(c.to_pylist() for c in table.toArrow().columns)))


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int,
             rate: float) -> np.ndarray:
    """Adam with a falling step size."""
    x, mean, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for step in range(1, steps + 1):
        g = gradient(x)
        mean = 0.9 * mean + 0.1 * g
        square = 0.999 * square + 0.001 * g * g
        size = rate * (1 - step / (steps + 1))
        x -= size * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return x


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))
