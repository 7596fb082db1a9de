"""Graded text quality by ordinal regression.

All grades share one weight per hashed feature, which gives a text its position
on a single scale; ordered thresholds cut that scale into grades.  The model
yields the expected grade and the probability of reaching a grade, which is
what a selection needs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagemerge.llm.learning import (BUCKETS, Vocabulary, WordWeights, bucket, minimise, sigmoid,
                                     training_sample)

SHAPES = [(re.compile(r"[^\W\d_A-Z]+"), "a"), (re.compile(r"[A-Z]+"), "A"),
          (re.compile(r"\d+"), "0"), (re.compile(r"(\W)\1+"), r"\1+")]


def word_features(word: str) -> list[int]:
    """The word and its shape, such as ``Aa,`` or ``a*+``."""
    shape = word
    for pattern, sign in SHAPES:
        shape = pattern.sub(sign, shape)
    return sorted({bucket(f"word {word.lower()}"), bucket(f"shape {shape}")})


def words(text: str) -> list[str]:
    """White-space words; one that repeats its predecessor becomes a mark of repetition."""
    found = text.split()
    return [" again" if w == before else w for before, w in zip([""] + found, found)]


@dataclass
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def __post_init__(self):
        self.words = WordWeights(self.weights, word_features)

    def at_least(self, text: str | None) -> np.ndarray:
        """Probability of reaching grade 1, 2, ..."""
        found = words(text or "")
        place = sum(map(self.words.__getitem__, found)) / max(1, len(found))
        return sigmoid(place - self.thresholds)


def train(docs: DataFrame, ratings: DataFrame, grade: object, grades: int,
          id_col: str = "doc_id", text_col: str = "text", max_rows: int = 6000,
          max_chars: int = 50_000, min_docs: int = 4, steps: int = 200,
          decay: float = 1e-5) -> QualityModel:
    """Fit grades 0 to ``grades - 1``, given by the column ``grade`` of ``ratings``, on
    about ``max_rows`` rated documents of at most ``max_chars`` characters.

    With no rated document at all, every text has even chances for each grade.
    """
    vocabulary = Vocabulary(word_features)
    rows = [(min(max(y, 0), grades - 1), vocabulary.encode(words(text)))
            for y, text in training_sample(docs, ratings, id_col, text_col, grade, max_rows,
                                           max_chars)]
    rows = [r for r in rows if r[1]]
    if not rows:
        chances = np.arange(1, grades) / grades
        return QualityModel(np.zeros(BUCKETS, np.float32), np.log(chances / (1 - chances)))
    word, feature, names = vocabulary.frequent([w for _, w in rows], min_docs)
    rated = np.array([y for y, _ in rows])
    sizes = np.array([len(w) for _, w in rows])
    doc = np.repeat(np.arange(len(rows)), sizes)
    used = np.array([w for _, ws in rows for w in ws])
    n_words, n_cuts, n = len(vocabulary.numbers), grades - 1, len(rows)

    def gradient(x: np.ndarray) -> np.ndarray:
        """Thresholds are a first value and the logarithms of the gaps between them."""
        of_word = np.bincount(word, x[n_cuts:][feature], n_words)
        place = np.bincount(doc, of_word[used], n) / sizes
        below = np.column_stack([np.zeros(n), sigmoid(thresholds(x[:n_cuts]) - place[:, None]),
                                 np.ones(n)])
        low, high = below[np.arange(n), rated], below[np.arange(n), rated + 1]
        slope = (1 - low - high) / n
        chance = np.maximum(high - low, 1e-12) * n
        cuts = np.zeros(grades + 1)
        np.add.at(cuts, rated + 1, -high * (1 - high) / chance)
        np.add.at(cuts, rated, low * (1 - low) / chance)
        later = np.cumsum(cuts[1:-1][::-1])[::-1]
        back = np.bincount(used, (slope / sizes)[doc], n_words)
        return np.concatenate([later[:1], later[1:] * np.exp(x[1:n_cuts]),
                               np.bincount(feature, back[word], len(names)) + decay * x[n_cuts:]])

    fitted = minimise(gradient, np.zeros(n_cuts + len(names)), steps, rate=0.3)
    weights = np.zeros(BUCKETS, np.float32)
    weights[names] = fitted[n_cuts:]
    return QualityModel(weights, thresholds(fitted[:n_cuts]))


def thresholds(x: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([x[:1], np.exp(x[1:])]))


def grade_documents(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id``, ``expected_grade`` and ``at_least``, the probability of each grade from 1 up.

    Null and empty texts stand at 0 on the scale.  Repeated rows and null ids are
    graded like any other row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = [model.at_least(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([float(t.sum()) for t in tails], pa.float64()),
                 pa.array([t.tolist() for t in tails], pa.list_(pa.float64()))],
                ["id", "expected_grade", "at_least"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, expected_grade double, at_least array<double>"))
