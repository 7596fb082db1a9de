"""Fingerprints against a direct reading of the definition, components against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash

from stagemerge.llm import simhash
from stagemerge.llm.components import connected_components


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(prints))]


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two", "a b c", "É à b C d " * 9,
                                  "the cat sat on the mat " * 3000])
def test_fingerprint_follows_its_definition(text):
    assert simhash.simhash(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4])
def test_components_match_brute_force_on_texts(spark, max_bits):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(6)]
    texts = [None, "", "hi", "hi", *base]
    for _ in range(150):
        changed = rng.choice(base).split()
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            changed[rng.randrange(len(changed))] = rng.choice(words)
        texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string, component int")
    got = {r["id"]: r for r in simhash.near_duplicates(docs, max_bits=max_bits, block_rows=7)
           .collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [got[i]["component"] for i in range(len(texts))] == plain_components(prints, max_bits)


def test_every_link_is_found_among_scattered_fingerprints(spark):
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
               for p in prints for _ in range(12)]
    frame = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints],
                                  "fingerprint long").distinct()
    found = connected_components(simhash.near_fingerprints(frame, 3, 4096)).collect()
    root = {r["node"] % 2**64: r["root"] for r in found}
    want = plain_components(prints, 3)
    alone = iter(range(-len(prints), 0))
    got = [root.get(p, next(alone) / 2) for p in prints]
    assert len(set(got)) == len(set(want)) == len(set(zip(got, want)))


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    empty = simhash.near_duplicates(spark.createDataFrame([], schema))
    assert empty.count() == 0
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "only here once"), (9, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["id"] is None, r["id"] or 0, r["component"] or 0) for r in got) == [
        (False, 4, 4), (False, 4, 4), (False, 9, 9), (True, 0, 0), (True, 0, 4)]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (5, 5), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r["node"], r["root"]) for r in got} == {(i, 0) for i in range(61)} | {(100, 100),
                                                                                  (101, 100)}
