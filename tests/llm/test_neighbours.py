"""Vector search against brute force."""

from __future__ import annotations

import numpy as np

from stagemerge.llm import neighbours
from stagemerge.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, list int"


def brute_force(rows, queries, k):
    found = {}
    for q in queries:
        scores = sorted((-float((np.array(v) * np.array(rows[q])).sum()), i)
                        for i, v in rows.items() if i != q)
        found[q] = [i for _, i in scores[:k]]
    return found


def search(vectors, queries, k):
    got = {}
    for row in nearest_vectors(vectors, queries, k=k, block_rows=300).orderBy("rank").collect():
        got.setdefault(row["query_id"], []).append(row["id"])
        assert len(got[row["query_id"]]) == row["rank"]
    return got


def test_recall_with_unequal_lengths_and_many_equal_vectors(spark):
    rng = np.random.default_rng(6)
    middles = rng.normal(size=(12, 16))
    rows = {i: (middles[i % 12] + 0.4 * rng.normal(size=16)) * rng.uniform(0.5, 2)
            for i in range(2000)}
    rows |= {i: np.full(16, 0.5) for i in range(2000, 3000)}
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in rows.items()], SCHEMA)
    got = search(vectors, vectors.where("vec_id % 50 = 0"), 10)
    want = brute_force(rows, range(0, 3000, 50), 10)
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 10 * len(want)
    assert got[2500] == want[2500]


def test_neighbours_in_distant_lists_are_found(spark):
    """Short vectors in tight groups and a few long ones that point elsewhere."""
    rng = np.random.default_rng(7)
    middles = rng.normal(size=(60, 12))
    rows = {i: middles[i % 60] + 0.01 * rng.normal(size=12) for i in range(2400)}
    rows |= {i: 4 * rng.normal(size=12) for i in range(2400, 2700)}
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in rows.items()], SCHEMA)
    got = search(vectors, vectors.where("vec_id % 20 = 0"), 20)
    assert got == brute_force(rows, range(0, 2700, 20), 20)


def test_no_task_gets_more_than_a_part_of_the_queries(spark, monkeypatch):
    plain = neighbours._best_in_block

    def bounded(*args):
        search = plain(*args)

        def checked(candidates, queries):
            assert len(queries) <= 150 and len(candidates) <= 300
            return search(candidates, queries)
        return checked

    monkeypatch.setattr(neighbours, "_best_in_block", bounded)
    rng = np.random.default_rng(8)
    rows = {i: rng.normal(size=8) for i in range(600)}
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in rows.items()], SCHEMA)
    got = {}
    for row in nearest_vectors(vectors, vectors, k=5, ratio=100.0, block_rows=200,
                               part_rows=100).orderBy("rank").collect():
        got.setdefault(row["query_id"], []).append(row["id"])
    assert got == brute_force(rows, range(600), 5)


def test_ties_of_different_vectors_go_to_the_smaller_id(spark):
    rng = np.random.default_rng(9)
    rows = {i: np.where(rng.random(12) < 0.5, -1.0, 1.0) for i in range(400)}
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in rows.items()], SCHEMA)
    got = {}
    for row in nearest_vectors(vectors, vectors, k=5, ratio=100.0).orderBy("rank").collect():
        got.setdefault(row["query_id"], []).append(row["id"])
    assert got == brute_force(rows, range(400), 5)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [0.5, 0.5], 0), (2, [0.5, 0.5], 0), (3, None, 0), (4, [], 0),
            (5, [0.0, 0.0], 0), (6, [1.0, None], 0), (7, [float("nan"), 1.0], 0),
            (8, [float("inf"), 1.0], 0), (None, [1.0, 1.0], 0), (9, [1.0, 2.0, 3.0], 0),
            (10, [1.0, 0.0], 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert search(vectors, vectors, 20) == {1: [10, 2], 2: [1, 10], 10: [1, 2]}
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0
