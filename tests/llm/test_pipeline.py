"""Every stage of the document pipeline on what the one before it kept.

All texts, insults included, are made up for the test.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from stagemerge.llm.storage import materialize

MENU = "home about contact"
DOCS = ("doc_id long, text string, lang string, source string, n_chars long, component string, "
        "lines string")


def prose(rng, words=60):
    return ". ".join(" ".join(f"w{rng.randrange(2000)}x" for _ in range(10)) for _ in range(words // 10))


def write(spark, path, documents, labels, items):
    spark.createDataFrame(documents, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")


def stages(spark, path):
    docs, results = spark.read.parquet(f"{path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, path), "stage")
        results.append(docs)
    return results


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(21)
    kinds = {"clean": [prose(rng) for _ in range(260)]}
    kinds["toxic"] = [f"{prose(rng)}. you {rng.choice(['zoggish', 'zogg'])} vrelk {prose(rng, 10)}"
                      for _ in range(90)]
    kinds["copy"] = [text.upper() if i % 2 else text for i, text in enumerate(kinds["clean"][:20])]
    items = [prose(rng, 30) for _ in range(5)]
    kinds["leak"] = [f"{prose(rng)}. {item.replace('x', 'y', 1)}. {prose(rng)}" for item in items]
    kinds["long"] = [" ".join(f"v{rng.randrange(10**6)}" for _ in range(150_000))]
    texts = [(kind, f"{MENU}\n{text}") for kind, found in kinds.items() for text in found]
    texts += [("clean", None), ("copy", ""), ("copy", " \n")]
    rows = [(i, text, "en", "site", None if text is None else len(text), "c", None)
            for i, (_, text) in enumerate(texts)]
    nameless = (None, prose(rng), None, None, None, None, None)
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, 3, int(kind == "toxic")) for i, (kind, _) in enumerate(texts) if kind in ("clean", "toxic")]
    write(spark, path, [*rows, nameless], labels, [*enumerate(items), (None, None), (9, "")])
    ids = {kind: {i for i, (k, _) in enumerate(texts) if k == kind} for kind in (*kinds, None)}
    return stages(spark, path), ids, dict(enumerate(text for _, text in texts)), nameless[1]


def test_each_stage_takes_out_its_own(corpus):
    results, ids, _, _ = corpus
    left = set().union({None}, *ids.values())
    for result, gone in zip(results, ("toxic", None, "copy", "leak", None)):
        left -= ids[gone]
        assert {r.doc_id for r in result.select("doc_id").distinct().collect()} == left


def test_menus_go_and_lengths_follow(corpus):
    results, _, texts, nameless = corpus
    for r in results[1].collect():
        want = nameless if r.doc_id is None else texts[r.doc_id]
        assert r.text == (want and want.removeprefix(f"{MENU}\n"))
        assert r.n_chars == (None if want is None else len(r.text))
    assert all(r.columns == results[0].columns for r in results[:4])


def test_sequences_hold_every_kept_document_whole(corpus):
    pieces = corpus[0][-1].collect()
    held = Counter()
    for r in pieces:
        held[r.doc_id] += len(r.token_bytes) // 4
    assert held == {r.doc_id: r.example_tokens for r in pieces}


def test_empty_tables(spark, tmp_path):
    write(spark, str(tmp_path), [], [], [])
    assert [r.count() for r in stages(spark, str(tmp_path))] == [0] * 5
