"""Columns of the packaged document queries, against plain Python over a small folder of tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from stagemerge.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with null, empty, repeated, nearly equal and very long texts."""
    rng = random.Random(12)
    texts = [None, "", " \n\t", "one", "ONE", "é è \U0001f600 x", "same words again " * 30_000]
    for _ in range(30):
        text = " ".join(f"w{rng.randrange(400)}" for _ in range(rng.randrange(1, 120)))
        texts += [text, text + " end", text.upper()][:rng.randrange(1, 4)]
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, component string").write.parquet(
        f"{path}/documents.parquet")
    return path, dict(enumerate(texts))


def test_fingerprints_and_groups(spark, folder):
    path, texts = folder
    got = {r.doc_id: r for r in queries.near_duplicate_documents(spark, path).collect()}
    prints = {}
    for i, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        prints[i] = sum(1 << b for b in range(64)
                        if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == group


def test_what_is_left_without_repeats(spark, folder):
    path, texts = folder
    seen, want = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        strings = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, bool)
        for j, string in enumerate(strings):
            if string in seen:
                gone[j:j + 50] = True
        seen.update(strings)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        runs = int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))).sum()) if data else 0
        want[i] = (i, len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    got = queries.documents_without_repeats(spark, path).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert {r.doc_id: tuple(r) for r in got} == want


def test_pieces_hold_every_token_once(spark, folder):
    path, texts = folder
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        place = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (place, len(ids))
            place += r.length
            assert r.ids_crc32 == crc32(ids[r.start:place].tobytes())
        assert place == len(ids)
    for parts in sequences.values():
        place = 0
        for offset, length in sorted(parts):
            assert offset == place
            place += length
        assert place <= 2048
