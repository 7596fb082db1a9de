"""Toxic documents by multiple-instance learning.

A document is a bag of sentences.  Each sentence has its own probability of
being toxic, and the document's score is their noisy-or: the chance that at
least one of them is.  Only documents carry labels; training on the noisy-or
finds out which sentences explain them, so the model can also point at them.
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

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")


def word_features(word: str) -> list[int]:
    """The word and its beginnings, so that other endings don't hide it."""
    marked = f"<{word}>"
    return sorted({bucket(marked), *(bucket(marked[:n]) for n in range(4, 8) if n < len(marked))})


def sentences(text: str) -> list[set[str]]:
    """The different words of each sentence that has any."""
    found = (set(WORD.findall(s)) for s in SENTENCE.findall(text.lower()))
    return [s for s in found if s]


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    #: Log-odds added to the noisy-or of a document, or of a sentence on its own.
    shift: float = 0.0

    def __post_init__(self):
        self.words = WordWeights(self.weights, word_features)

    def score(self, text: str | None) -> float:
        sums = [sum(map(self.words.__getitem__, s)) for s in sentences(text or "")]
        whole = min(noisy_or(sigmoid(self.bias + np.array(sums or [0.0]))), 1 - 1e-12)
        return float(sigmoid(np.log(whole / (1 - whole)) + self.shift))

    def offending(self, text: str, least: float) -> list[dict]:
        """Spans of the sentences that score at least ``least``."""
        found = []
        for match in SENTENCE.finditer(text):
            if WORD.search(match.group()) and (score := self.score(match.group())) >= least:
                found.append({"start": match.start(), "end": match.end(), "score": score})
        return found


def noisy_or(scores: np.ndarray) -> float:
    return float(-np.expm1(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum()))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_rows: int = 6000, max_chars: int = 50_000,
          min_docs: int = 4, steps: int = 120, decay: float = 1e-4,
          decision: float = 0.7) -> ToxicityModel:
    """Fit on about ``max_rows`` labelled documents of at most ``max_chars`` characters.

    Words seen in fewer than ``min_docs`` of them get no weight.  A quarter of the
    documents is not fitted but places the scale: the score that parts them best
    becomes ``decision``.  With no labelled document at all, every text scores
    close to 0.
    """
    rows = training_sample(docs, labels, id_col, text_col, F.col(label_col), max_rows, max_chars)
    vocabulary = Vocabulary(word_features)
    bags = [(y > 0, [vocabulary.encode(sorted(s)) for s in sentences(text)])
            for i, (y, text) in enumerate(rows) if i % 4 < 3]
    bags = [b for b in bags if b[1]]
    if not bags:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -10.0)
    word, feature, names = vocabulary.frequent([[w for s in b for w in s] for _, b in bags],
                                               min_docs)
    toxic = np.array([y for y, _ in bags])
    per_doc = np.array([len(b) for _, b in bags])
    first = np.cumsum(per_doc) - per_doc
    every = [s for _, b in bags for s in b]
    sentence = np.repeat(np.arange(len(every)), [len(s) for s in every])
    used = np.array([w for s in every for w in s])
    n_words = len(vocabulary.numbers)

    def gradient(x: np.ndarray) -> np.ndarray:
        of_word = np.bincount(word, x[feature], n_words)
        p = sigmoid(x[-1] + np.bincount(sentence, of_word[used], len(every)))
        whole = -np.expm1(np.add.reduceat(np.log1p(-np.minimum(p, 1 - 1e-12)), first))
        pull = np.where(toxic, -(1 - whole) / np.maximum(whole, 1e-12), 1.0)
        slope = p * np.repeat(pull, per_doc) / len(bags)
        back = np.bincount(used, slope[sentence], n_words)
        return np.append(np.bincount(feature, back[word], len(names)) + decay * x[:-1],
                         slope.sum())

    fitted = minimise(gradient, np.append(np.zeros(len(names)), -5.0), steps, rate=0.1)
    weights = np.zeros(BUCKETS, np.float32)
    weights[names] = fitted[:-1]
    model = ToxicityModel(weights, float(fitted[-1]))
    model.shift = (np.log(decision / (1 - decision))
                   - best_cut([(model.score(text), y > 0) for y, text in rows[3::4]]))
    return model


def best_cut(scored: list[tuple[float, bool]]) -> float:
    """Log-odds that part toxic from clean documents with the best F measure, where a clean
    document called toxic weighs twice as much as a missed toxic one."""
    scored = sorted(scored, reverse=True)
    if not any(y for _, y in scored):
        return 0.0
    odds = np.array([np.log(max(s, 1e-12) / max(1 - s, 1e-12)) for s, _ in scored])
    hits = np.cumsum([y for _, y in scored])
    measure = 1.25 * hits / (np.arange(1, len(odds) + 1) + 0.25 * hits[-1])
    best = int(np.argmax(measure))
    return float(odds[best:best + 2].mean())


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                    text_col: str = "text", sentence_score: float = 0.5) -> DataFrame:
    """``id``, ``score`` and the ``offending`` sentences of each row of ``docs``.

    Null and empty texts score as a text with one empty sentence.  Repeated rows
    and null ids are scored like any other row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            scores = [model.score(t) for t in texts]
            spans = [model.offending(t, sentence_score) if s >= sentence_score else []
                     for t, s in zip(texts, scores)]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                       ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()),
                                              pa.array(spans, kind)], ["id", "score", "offending"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, score double, offending array<struct<start:int,end:int,score:double>>"))


def toxic_score(model: ToxicityModel, text_col: str = "text"):
    """The score as a column, for filters that keep all other columns."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(F.col(text_col))
