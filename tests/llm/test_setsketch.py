import random

import pytest

from stagemerge.llm.setsketch import near_duplicates


def groups_by_plain_comparison(rows, width=2, percent=80):
    """Compare every two shingle sets; the smallest known id names a group."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        size = min(width, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for (i, _), r in zip(rows, root):
        if i is not None:
            least[r] = min(i, least.get(r, i))
    return sorted(((i, len(s), least.get(r)) for (i, _), s, r in zip(rows, sets, root)), key=str)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.mark.parametrize("block_rows, block_shingles", [(4096, 4_000_000), (8, 900)])
def test_groups_equal_a_comparison_of_all_pairs(spark, block_rows, block_shingles):
    rng = random.Random(5)
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One"), (1004, "one"), (1005, "one two"),
            (None, "one two"), (None, "Ärger ärger"), (1006, "long " * 30000), (1007, "LONG long")]
    for base in range(6):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 60, 200]))]
        for copy in range(12):
            rows.append((base * 100 + copy, edited(rng, words, rng.randrange(len(words) // 8 + 1))))
    rows += rows[12:15]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    found = near_duplicates(docs, block_rows=block_rows, block_shingles=block_shingles)
    assert sorted(map(tuple, found.collect()), key=str) == groups_by_plain_comparison(rows)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
