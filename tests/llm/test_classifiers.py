"""Toxicity and quality models on held-out rows that the test makes up."""

from __future__ import annotations

import random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from stagemerge.llm import quality, toxicity


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up texts: toxic ones hold one sentence with an invented insult, poor ones symbols."""
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(1500):
        toxic, good = i % 5 == 0, i % 4 > 0
        text = [[rng.choice(words) for _ in range(8)] for _ in range(rng.randint(2, 12))]
        if toxic:
            rng.choice(text)[3] = "zworg" + rng.choice(["", "en", "s", "isch", "ulo"])
        if not good:
            text = [[w + "%%" for w in s] for s in text]
        rows.append((i, ". ".join(" ".join(s) for s in text), int(toxic), int(good), 1.0))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int, score double")


def held_out(i):
    return crc32(str(i).encode()) % 3 == 1


def test_toxicity_on_held_out_documents(spark, rated):
    model = toxicity.train(rated, rated.select("doc_id", "toxic"))
    truth = {r["doc_id"]: r for r in rated.collect()}
    scored = [r for r in toxicity.score_documents(rated, model).collect() if held_out(r["id"])]
    right = sum((r["score"] >= 0.7) == bool(truth[r["id"]]["toxic"]) for r in scored)
    assert right >= 0.97 * len(scored)
    for row in scored:
        if row["score"] > 0.9:
            text = truth[row["id"]]["text"]
            assert any("zworg" in text[s["start"]:s["end"]] for s in row["offending"])
    kept = rated.where(toxicity.toxic_score(model) < 0.7)
    assert kept.columns == rated.columns and 0 < kept.count() < rated.count()


def test_quality_on_held_out_documents(spark, rated):
    grade = F.col("quality") * (2 - F.col("toxic"))
    model = quality.train(rated, rated.select("doc_id", "quality", "toxic"), grade, grades=3)
    assert model.thresholds[0] < model.thresholds[1]
    truth = {r["doc_id"]: r["quality"] for r in rated.collect()}
    graded = [r for r in quality.grade_documents(rated, model).collect() if held_out(r["id"])]
    assert sum((r["at_least"][0] >= 0.5) == bool(truth[r["id"]]) for r in graded) >= \
        0.97 * len(graded)
    assert all(abs(sum(r["at_least"]) - r["expected_grade"]) < 1e-9 for r in graded)


def test_odd_rows_and_missing_labels(spark, rated):
    odd = spark.createDataFrame([(None, "x"), (1, None), (1, ""), (2, "!?"), (3, "lo " * 50_000)],
                                "doc_id long, text string")
    none = rated.select("doc_id", "toxic", "quality").limit(0)
    for labels in (none, rated):
        scores = toxicity.score_documents(odd, toxicity.train(rated, labels)).collect()
        grades = quality.grade_documents(odd, quality.train(rated, labels, F.col("quality"), 2))
        assert len(scores) == grades.count() == 5
        assert all(0 <= r["score"] <= 1 for r in scores)
    assert toxicity.score_documents(odd.limit(0), toxicity.train(rated, none)).count() == 0
