import random
import re
from collections import Counter

from pyspark.sql import functions as F

from stagemerge.llm.spelling import near_words, spelling_variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def random_words(count):
    rng = random.Random(3)
    return {"".join(rng.choice("abé") for _ in range(rng.randrange(4, 9))) for _ in range(count)}


def test_near_words_equal_a_comparison_of_all_pairs(spark):
    words = sorted(random_words(400) | {"z" * 3000, "z" * 3001, "z" * 1500 + "y" + "z" * 1500})
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    want = sorted((a, b, j) for a in words for j, b in enumerate(words) if one_edit(a, b))
    for block_rows in (4096, 10):
        assert sorted(map(tuple, near_words(table, block_rows).collect())) == want


def test_variants_follow_the_usual_form(spark):
    # Made-up misspellings, each rarer than the form it leads to.
    texts = ["Banana " * 16 + "bananna " * 8 + "banannna " * 4, "BANANA's-ananas ananas ananas",
             None, "", "été Étés étés étés ab ab ab ab", "tiger tigre " * 3, "straße" * 3]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    rows = {r.word: r for r in spelling_variants(docs).collect()}
    assert rows["banannna"][1:] == (4, 1, "bananna", 8, "banana")
    assert rows["bananna"][1:] == (8, 2, "banana", 17, "banana")
    assert rows["banana"][1:] == (17, 1, None, None, "banana")
    assert set(rows) == {"banana", "bananna", "banannna", "ananas", "tiger", "tigre"}


def test_every_form_is_the_most_frequent_near_word(spark):
    words = sorted(random_words(300))
    rng = random.Random(4)
    text = " ".join(w for w in words for _ in range(rng.choice([1, 3, 6, 12])))
    counts = Counter(re.findall("[a-zé]+", text))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    for row in spelling_variants(spark.createDataFrame([(text,)], "text string")).collect():
        near = sorted((-counts[w], w) for w in counts if one_edit(w, row.word))
        usual = near[0] if near and -near[0][0] >= 2 * row.n else (None, None)
        assert (row.n_near, row.form) == (len(near), usual[1])


def test_an_empty_table_has_no_vocabulary(spark):
    assert spelling_variants(spark.range(0).select(F.lit("a").alias("text"))).count() == 0
