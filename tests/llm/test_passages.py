"""Repeated passages against a search that compares every string."""

import random

import numpy as np
import pytest

from stagemerge.llm.passages import COVERS, names, remove_repeats


def expected(texts: dict[int, bytes], length: int) -> dict[int, bytes]:
    seen, kept = set(), {}
    for name in sorted(texts):
        text = texts[name]
        own = [text[i:i + length] for i in range(len(text) - length + 1)]
        gone = {i + j for i, s in enumerate(own) if s in seen for j in range(length)}
        kept[name] = bytes(b for i, b in enumerate(text) if i not in gone)
        seen.update(own)
    return kept


@pytest.mark.parametrize("modulus", COVERS)
def test_cover_takes_every_pair_of_places_to_sampled_ones(modulus):
    cover = COVERS[modulus]
    assert {(a - b) % modulus for a in cover for b in cover} == set(range(modulus))


@pytest.mark.parametrize("length", [1, 2, 3, 30, 44, 50])
def test_names_are_equal_for_equal_strings_only(length):
    text = bytes(random.Random(length).choices(b"ab", k=3000))
    made = names(np.frombuffer(text, np.uint8), length)
    strings = [text[i:i + length] for i in range(len(text) - length + 1)]
    assert len(made) == len(strings)
    assert len(set(zip(strings, made.tolist()))) == len(set(strings)) == len(set(made.tolist()))


@pytest.mark.parametrize("length,block_bytes", [(50, 300), (50, 10 ** 6), (12, 500)])
def test_matches_brute_force(spark, length, block_bytes):
    pick = random.Random(length + block_bytes)
    passages = ["".join(pick.choices("abcdé ", k=pick.randint(20, 130))) for _ in range(12)]
    texts = {i: "".join(pick.choice(passages)[pick.randint(0, 9):] + pick.choice(["", "x", "yz"])
                        for _ in range(pick.randint(0, 6))) for i in range(90)}
    texts[200] = texts[3]
    texts[201] = "a" * 400
    texts[202] = "a" * 49 + "b"
    rows = [(i, t or None, "other") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(5)
    found = remove_repeats(docs, min_bytes=length, block_bytes=block_bytes).collect()
    want = expected({i: t.encode() for i, t in texts.items()}, length)
    assert {r["id"]: bytes(r["kept"]) for r in found} == want
    for row in found:
        spans = [(s["start"], s["end"]) for s in row["spans"]]
        assert row["n_bytes"] == len(texts[row["id"]].encode())
        assert sum(b - a for a, b in spans) == row["n_bytes"] - len(want[row["id"]])
        assert all(before[1] < after[0] for before, after in zip(spans, spans[1:]))


def test_odd_rows(spark):
    passage = "one passage that is a little longer than fifty bytes, as it should be"
    rows = [(None, passage), (5, passage), (5, passage), (7, passage + "!"), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = sorted((str(r["id"]), bytes(r["kept"]).decode()) for r in remove_repeats(docs).collect())
    assert found == [("5", passage), ("5", passage), ("7", "!"), ("8", ""), ("9", ""), ("None", "")]
    assert remove_repeats(docs.limit(0)).collect() == []
