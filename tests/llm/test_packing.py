"""Pieces put together again give every example's ids; sequences keep all limits."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from stagemerge.llm.packing import TextEncoder, pack, packing_task

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", "  ", "It's a   test, isn't it?", "Zwei\n\tWörter", "a b<|endoftext|>c d",
         "ÇA VA\x1f bien non été", "long words and short ones " * 900,
         "same row", "same row", *[f"row number {i} " * (i % 40) for i in range(120)]]


@pytest.mark.parametrize("limits", [dict(length=64, max_segments=5), dict(length=2048),
                                    dict(length=64, max_loss_tokens=20)])
def test_round_trip_and_limits(spark, limits):
    prompts = [None if i % 3 else "made-up prompt for the test " * (i % 5)
               for i in range(len(TEXTS))]
    rows = [(i, t, p, 7) for i, (t, p) in enumerate(zip(TEXTS, prompts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string, offset int")
    pieces = pack(docs, PATH, prompt_col="prompt", **limits).toPandas()
    tokenizer = Tokenizer.from_file(PATH)
    ids = lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids
    for i, text in enumerate(TEXTS):
        own = pieces[pieces.id == i].sort_values("start")
        made = np.frombuffer(b"".join(own.token_bytes), "<u4").tolist()
        assert made == ids(prompts[i]) + ids(text) + [1]
        assert own.start.tolist() == [0, *np.cumsum(own.token_bytes.str.len() // 4)[:-1]]
        assert set(own.example_tokens) == {len(made)}
        assert own.loss_tokens.sum() == len(ids(text)) + 1
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        sizes = rows.token_bytes.str.len() // 4
        assert rows.offset.tolist() == [0, *np.cumsum(sizes)[:-1]]
        assert sizes.sum() <= limits["length"]
        assert len(rows) <= limits.get("max_segments", 512)
        assert rows.loss_tokens.sum() <= limits.get("max_loss_tokens", limits["length"])


def test_little_padding_and_empty_table(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    sizes = pack(docs, PATH, length=256).selectExpr("sequence_id", "octet_length(token_bytes) / 4 n") \
        .groupBy("sequence_id").sum("n").toPandas()["sum(n)"].astype(int)
    assert all(n & (n - 1) == 0 for n in sizes)
    assert pack(docs.limit(0), PATH).count() == 0


def test_tasks_need_no_copy_of_the_package(tmp_path):
    """A task's function, sent to a Python process that can't import this package, packs there."""
    with open(PATH, encoding="utf-8") as file:
        task = packing_task(file.read(), np.array([64, 8, 64]), 1, pa.int64())
    (tmp_path / "task").write_bytes(cloudpickle.dumps(task))
    program = """
import importlib.util, pickle, sys
import pyarrow as pa
from pyspark import TaskContext
assert importlib.util.find_spec("stagemerge") is None
TaskContext._getOrCreate()._partitionId = 0
batch = pa.RecordBatch.from_pydict({"id": [1, 2], "text": ["some words", None], "prompt": ["", ""]})
print(sum(b.num_rows for b in pickle.load(open("task", "rb"))([batch])))
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    made = subprocess.run([sys.executable, "-c", program], cwd=tmp_path, env=env, text=True,
                          capture_output=True)
    assert made.returncode == 0, made.stderr
    assert int(made.stdout) >= 2


def test_encoder_gives_the_tokenizers_ids_and_encodes_each_run_once():
    """Pieces of made-up text, joined at random, with every kind of word boundary."""
    tokenizer = Tokenizer.from_file(PATH)
    pieces = ["'", "'s", "'RE", "ll", "don", "South", " ", "\n", "\t", ".", '"', "23", "é", "É", "ß", "×", "÷",
              "ÿ", "́", "ā", "İ", "漢", "<|endoftext|>", "<|ENDOFTEXT|>", "\x1f"]
    chosen = np.random.default_rng(5)
    texts = ["".join(chosen.choice(pieces, chosen.integers(12))) for _ in range(3000)]
    for text, ids in zip(texts, TextEncoder(tokenizer)(pa.array(texts))):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    encoder = TextEncoder(tokenizer)
    encoder(pa.array(["Été, été. (ÉTÉ)", "l'été's été!"]))
    assert {run for run in encoder.runs if "t" in run.lower()} == {"été"}
