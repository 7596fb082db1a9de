"""Edit distance and search against the usual distance table."""

from __future__ import annotations

import random

from stagemerge.llm.decontamination import _masks, closest, find_items, normalised


def table_distance(pattern, text, anchored=False):
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for j, char in enumerate(text, 1):
        new = [j if anchored else 0]
        for i, own in enumerate(pattern, 1):
            new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (own != char)))
        row = new
        best = min(best, row[-1])
    return best


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(300):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 60)))
        for anchored in (False, True):
            assert closest(_masks(pattern), len(pattern), text, anchored)[0] == \
                table_distance(pattern, text, anchored)


def test_finds_every_item_within_its_budget(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    items = [" ".join(word() for _ in range(30)) for _ in range(12)] + ["yes", "", None, "?!"]
    texts = [None, "", "yes, Yes!", "yesterday", "..."]
    for i in range(150):
        inner = list(rng.choice(items[:12]))
        for _ in range(rng.choice([0, 3, 9, 12, 14, 30])):
            place = rng.randrange(len(inner))
            inner[place:place + rng.randint(0, 1)] = rng.choice(["", "x", "q"])
        texts.append(f"{word()} {word()}.\n\n{''.join(inner).upper()}, {word()}")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    for block in (2_000_000, 500):
        got = {(r["doc_id"], r["item_id"]): r["places"]
               for r in find_items(docs, bench, block_chars=block).collect()}
        want = set()
        for d, text in enumerate(texts):
            for b, item in enumerate(items):
                plain = normalised(item or "")
                if len(plain) > 10 and table_distance(plain, normalised(text or "")) <= \
                        int(len(plain) * 0.08):
                    want.add((d, b))
        assert set(got) == want | {(2, 12)}
        place = got[(2, 12)][1]
        assert texts[2][place["start"]:place["end"]] == "Yes"
    assert find_items(docs.limit(0), bench).count() == 0
    assert find_items(docs, bench.limit(0)).count() == 0
