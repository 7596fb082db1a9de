import re
from collections import Counter, defaultdict

from stagemerge.llm.collocations import top_collocations


def phrases_by_plain_count(rows, min_count, percent, top):
    counts, total, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        gone = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:])
                if 100 * a >= percent * f[part]}
        scored = []
        for p, a in often.items():
            if p not in gone:
                score, cut = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k)
                                 for k in range(1, len(p)))
                scored.append((-score, -a, b" ".join(p), f[p[:cut]], f[p[cut:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
                  for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(found)


ROWS = [("en", "New York City is big. New York, new york city!"), ("en", None), ("en", ""),
        (None, "a b\ta b a  b"), ("fr", "à À: É é é é"), ("en", "x.y;z\rnew york\x0bcity"),
        ("", "a b a b"), ("en", "the same " * 5000), ("en", "\x00 odd\x1cword \x00 odd\x1cword")] * 3


def test_phrases_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "lang string, text string, n int")
    for min_count, percent, top in ((3, 50, 2000), (1, 90, 4)):
        found = top_collocations(docs, min_count=min_count, redundant_percent=percent, top=top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == phrases_by_plain_count(
            ROWS, min_count, percent, top)


def test_no_words_give_no_phrases(spark):
    for rows in ([], [("en", None), ("en", " .,")]):
        assert top_collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0
