"""Line frequencies against a plain count per site."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from stagemerge.llm.lines import drop_boilerplate_lines


def plain(rows, ratio, least):
    pages = {(site, text) for site, text in rows if text is not None}
    totals, held = Counter(s for s, _ in pages), Counter()
    for site, text in pages:
        held.update((site, line) for line in {x.strip() for x in text.split("\n")} if line)
    bad = {k for k, n in held.items() if n >= least and n > ratio * totals[k[0]]}
    return [None if t is None else "\n".join(x for x in t.split("\n") if (s, x.strip()) not in bad)
            for s, t in rows]


def test_matches_a_plain_count(spark):
    rng = random.Random(3)
    rows = [("a", None), (None, ""), ("a", "\n\n"), ("b", "menu")]
    for i in range(400):
        site = rng.choice(["hot", "hot", "hot", "b", None])
        lines = [f"text {rng.randrange(10**6)}" for _ in range(rng.randrange(4))]
        lines += [rng.choice(["menu ", "  menu", "footer", "", f"rare {i % 40}"])]
        rng.shuffle(lines)
        rows.append((site, "\n".join(lines)))
    rows += [("copied", "one page\nmany times")] * 50
    frame = spark.createDataFrame([(i, s, t, "x") for i, (s, t) in enumerate(rows)],
                                  "doc_id long, source string, text string, boilerplate string")
    got = drop_boilerplate_lines(frame, max_ratio=0.1, min_pages=5).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == plain(rows, 0.1, 5)
    assert all(r["dropped_lines"] == 0 for r in got if r["source"] == "copied")
    assert got[0]["boilerplate"] == "x" and len(got) == len(rows)


def test_near_copies_count_as_one_page(spark):
    """A third of a site are edits of one page; its text stays, and the menu goes everywhere."""
    rng = random.Random(5)

    def page():
        return [" ".join(f"w{rng.randrange(3000)}" for _ in range(50)) for _ in range(8)]

    original = page()
    pages = [original]
    for edits in [1] * 60 + [4] * 39:
        copy = [line.split() for line in original]
        for _ in range(edits):
            rng.choice(copy)[rng.randrange(50)] = f"edit{rng.randrange(10**6)}"
        pages.append([" ".join(words) for words in copy])
    pages += [page() for _ in range(200)]
    rows = [(i, "site", "\n".join(["home about contact", *lines])) for i, lines in enumerate(pages)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r["doc_id"]: r["text"] for r in drop_boilerplate_lines(frame).collect()}
    assert got == {i: "\n".join(lines) for i, lines in enumerate(pages)}


def test_menus_go_from_pages_that_are_mostly_menu(spark):
    menu = "\n".join(f"section {i} of the menu" for i in range(20))
    rng = random.Random(6)
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(15)) for _ in range(200)]
    frame = spark.createDataFrame([(i, "site", f"{menu}\n{text}") for i, text in enumerate(own)],
                                  "doc_id long, source string, text string")
    got = drop_boilerplate_lines(frame).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == own


@pytest.mark.parametrize("menu_words,own_words", [(120, 3), (240, 8)])
def test_short_pages_with_a_long_menu_are_not_copies(spark, menu_words, own_words):
    rng = random.Random(8)
    menu = "\n".join(" ".join(f"m{i + j}" for j in range(6)) for i in range(0, menu_words, 6))
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(own_words)) for _ in range(400)]
    frame = spark.createDataFrame([(i, "site", f"{menu}\n{text}") for i, text in enumerate(own)],
                                  "doc_id long, source string, text string")
    got = drop_boilerplate_lines(frame).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == own


def test_copies_that_differ_in_a_counter_keep_their_text(spark):
    rng = random.Random(9)
    article = "\n".join(" ".join(f"w{rng.randrange(10**4)}" for _ in range(30)) for _ in range(6))
    texts = [f"{article}\nthis page was read {i} times since it was written" for i in range(80)]
    texts += [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(200)]
    texts.append("very long " * 200_000)
    frame = spark.createDataFrame([(i, "site", text) for i, text in enumerate(texts)],
                                  "doc_id long, source string, text string")
    got = drop_boilerplate_lines(frame).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == texts


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, source string, text string")
    assert drop_boilerplate_lines(frame).count() == 0
