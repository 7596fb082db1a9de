"""Word collocations of each language, counted in stripes.

A *stripe* belongs to a phrase and counts the words that follow it.  Tasks send a stripe for each
phrase they saw, and stripes of one phrase merge element by element.  A merged stripe holds all
that scoring needs: its counts are the frequencies of the longer phrases, their total with the
phrase ends is the phrase's own frequency, and its largest count says whether some longer phrase
makes this one redundant.

Stripes are built phrase length by phrase length: the empty phrase's stripe counts single words,
those of words count pairs, and those of pairs count triples.  A phrase can't be more frequent
than its parts, so a level only extends what reached ``min_count`` before it.  For that, tasks
carry a bitmap of fixed size with a bit for every frequent phrase.  A bit that two phrases share
lets a rare one through, and its exact count then drops it.

**Skew.**  A word or pair that makes up a thousandth of the corpus or more has a long stripe.
There are at most a thousand of each, and their stripes are cut into ``HOT_PARTS`` parts by the
next word, so no task holds a whole one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagemerge.llm.storage import materialize
from stagemerge.llm.words import WordCodes, code_bitmap, in_bitmap, joined_codes

HOT_SHARE, HOT_PARTS = 1000, 64
_END = b"\n"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r",
                         b"abcdefghijklmnopqrstuvwxyz " + _END * 9)
_CHUNK = 1 << 20


def top_collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                     min_count: int = 10, redundant_percent: int = 50,
                     top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words of each language, as ``(lang, rank, phrase, a,
    l, r, n, score)``.

    Phrases don't cross ``.,;:!?`` or line ends.  ``a`` counts a phrase, ``l`` and ``r`` its two
    parts at the cut where ``score``, ``1000000 * a * a / (l * r)`` rounded down, is lowest, and
    ``n`` all words of the language.  A pair goes if a triple around it occurs
    ``redundant_percent`` times in a hundred of its own occurrences.  Ties go to the more frequent
    phrase, then to the first in byte order.

    Null texts count as empty, and rows without a language form the language ``und``.  Repeated
    rows count as often as they occur.  A table without words gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counted = materialize(texts.mapInArrow(_word_counts, "lang string, word string, code long, "
                                                         "n long")
                          .groupBy("lang", "word", "code").agg(F.sum("n").alias("n")), "words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    corpus = counted.agg(F.sum("n")).first()[0] or 0
    words = counted.where(F.col("n") >= min_count)
    pairs = materialize(_extensions(texts, 1, words, corpus, min_count), "pairs")
    pairs = pairs.withColumnRenamed("phrase", "first").withColumnRenamed("next", "second")
    triples = materialize(_extensions(texts, 2, pairs, corpus, min_count), "triples")
    return _ranked(words, pairs, triples, totals, redundant_percent, top)


def _tokens(text: str) -> list[bytes]:
    """Words in order, with an end mark after each piece; some entries are empty."""
    return text.encode("utf-8", "replace").translate(_PLAIN).replace(_END, b" \n ").split(b" ")


def _scope(lang: str) -> bytes:
    return b" " + lang.encode("utf-8", "replace")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, unsent = defaultdict(Counter), 0

    def sent():
        for lang, found in counts.items():
            found.pop(b"", None)
            found.pop(_END, None)
            if found:
                codes = WordCodes(_scope(lang))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), len(found)),
                     pa.array(list(found), pa.binary()).cast(pa.string()),
                     pa.array([codes[w] for w in found], pa.uint64()).view(pa.int64()),
                     pa.array(list(found.values()), pa.int64())], ["lang", "word", "code", "n"])
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            words = _tokens(text.as_py())
            counts[lang.as_py()].update(words)
            unsent += len(words)
            if unsent > 8 * _CHUNK:
                yield from sent()
                unsent = 0
    yield from sent()


def _extensions(texts: DataFrame, length: int, frequent: DataFrame, corpus: int,
                min_count: int) -> DataFrame:
    """``(phrase, next, code, n)``: every word that follows a phrase of ``length`` words at least
    ``min_count`` times; ``code`` names the longer phrase."""
    hot = [row.code for row in frequent.where(F.col("n") * HOT_SHARE >= corpus)
           .select("code").collect()]
    hot = np.sort(np.array(hot, np.int64).view(np.uint64))
    known = code_bitmap(frequent, "code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scopes, held, size = {}, [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                lang = lang.as_py()
                if lang not in scopes:
                    if len(scopes) >= 16:
                        scopes.clear()
                    scopes[lang] = WordCodes(_scope(lang))
                    scopes[lang].update({b"": 0, _END: 1})
                codes = scopes[lang].of(_tokens(text.as_py()))
                held += [codes[codes > 0], np.ones(1, np.uint64)]
                size += len(codes)
                if size > _CHUNK:
                    yield stripes(np.concatenate(held))
                    held, size = [], 0
        if held:
            yield stripes(np.concatenate(held))

    def stripes(words: np.ndarray) -> pa.RecordBatch:
        """The chunk's stripes; next words and counts are arrays in binary columns."""
        phrase, following = words[:-1], words[1:]
        good = (phrase != 1) & (following != 1)
        if length == 1:
            good &= in_bitmap(phrase, known) & in_bitmap(following, known)
        else:
            pair = joined_codes(phrase, following)
            good &= in_bitmap(pair, known)
            phrase, following = pair[:-1], words[2:]
            good = good[:-1] & good[1:]
        phrase, following = phrase[good], following[good]
        part = np.zeros(len(phrase), np.uint64)
        if len(hot):
            place = np.minimum(np.searchsorted(hot, phrase), len(hot) - 1)
            part = np.where(hot[place] == phrase, following % np.uint64(HOT_PARTS), part)
        phrase, part, following, n = merged(phrase, part, following, np.ones(len(phrase), np.int64))
        starts = np.flatnonzero(np.concatenate((
            np.ones(min(1, len(phrase)), bool),
            (phrase[1:] != phrase[:-1]) | (part[1:] != part[:-1]))))
        offsets = np.append(starts, len(phrase))
        return pa.RecordBatch.from_arrays(
            [pa.array(phrase[starts].view(np.int64)), pa.array(part[starts].astype(np.int32)),
             packed(following, offsets), packed(n.astype(np.int32), offsets)],
            ["phrase", "part", "following", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the stripes of each phrase; they arrive one after another."""
        rest = [np.empty(0, t) for t in (np.uint64, np.uint64, np.uint64, np.int64)]
        for batch in batches:
            following = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint64)
            n = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.int32)
            sizes = pa.compute.binary_length(batch.column(3)).to_numpy() // 4
            new = [np.repeat(batch.column(0).to_numpy().view(np.uint64), sizes),
                   np.repeat(batch.column(1).to_numpy().astype(np.uint64), sizes), following, n]
            rest = merged(*(np.concatenate(x) for x in zip(rest, new)))
            if batch.num_rows:
                last = ((rest[0] == new[0][-1]) & (rest[1] == new[1][-1]))
                yield counted([x[~last] for x in rest])
                rest = [x[last] for x in rest]
        yield counted(rest)

    def counted(rows: list[np.ndarray]) -> pa.RecordBatch:
        phrase, _, following, n = (x[rows[3] >= min_count] for x in rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(phrase.view(np.int64)), pa.array(following.view(np.int64)),
             pa.array(joined_codes(phrase, following).view(np.int64)), pa.array(n)],
            ["phrase", "next", "code", "n"])

    sent = texts.mapInArrow(run, "phrase long, part int, following binary, counts binary")
    return (sent.repartition("phrase", "part").sortWithinPartitions("phrase", "part")
            .mapInArrow(merge, "phrase long, next long, code long, n long"))


def merged(phrase, part, following, n) -> list[np.ndarray]:
    """Entries in order, with the counts of equal ones added."""
    order = np.lexsort((following, part, phrase))
    phrase, part, following, n = (x[order] for x in (phrase, part, following, n))
    if not len(order):
        return [phrase, part, following, n]
    starts = np.flatnonzero(np.concatenate(([True], (following[1:] != following[:-1])
                                            | (part[1:] != part[:-1])
                                            | (phrase[1:] != phrase[:-1]))))
    return [phrase[starts], part[starts], following[starts], np.add.reduceat(n, starts)]


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of ``values`` as rows of a binary column."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(values))])


def _ranked(words: DataFrame, pairs: DataFrame, triples: DataFrame, totals: DataFrame,
            redundant_percent: int, top: int) -> DataFrame:
    def word(name: str) -> DataFrame:
        return words.select(F.col("code").alias(name), F.col("word").alias(f"{name}_word"),
                            F.col("n").alias(f"{name}_n"), F.col("lang").alias(f"{name}_lang"))

    front = pairs.select(F.col("code").alias("phrase"), "first", "second", F.col("n").alias("front_n"))
    back = pairs.select(F.col("first").alias("second"), F.col("second").alias("next"),
                        F.col("code").alias("back"), F.col("n").alias("back_n"))
    triples = materialize(triples.select("phrase", "next", F.col("n").alias("a"))
                          .join(front, "phrase").join(back, ["second", "next"]), "scored-triples")
    around = (triples.select(F.col("phrase").alias("code"), "a")
              .unionByName(triples.select(F.col("back").alias("code"), "a"))
              .groupBy("code").agg(F.max("a").alias("around")))
    alone = (pairs.join(around, "code", "left")
             .where(F.col("around").isNull()
                    | (100 * F.col("around") < redundant_percent * F.col("n"))))
    two = (alone.join(word("first"), "first").join(word("second"), "second")
           .select(F.col("first_lang").alias("lang"),
                   F.concat_ws(" ", "first_word", "second_word").alias("phrase"),
                   F.col("n").alias("a"), F.col("first_n").alias("l"), F.col("second_n").alias("r"))
           .withColumn("score", _score("l", "r")))
    early, late = _score("first_n", "back_n"), _score("front_n", "next_n")
    three = (triples.join(word("first"), "first")
             .join(word("second").select("second", "second_word"), "second")
             .join(word("next"), "next")
             .withColumn("early", early).withColumn("late", late)
             .select(F.col("first_lang").alias("lang"),
                     F.concat_ws(" ", "first_word", "second_word", "next_word").alias("phrase"), "a",
                     F.when(F.col("early") <= F.col("late"), F.col("first_n"))
                     .otherwise(F.col("front_n")).alias("l"),
                     F.when(F.col("early") <= F.col("late"), F.col("back_n"))
                     .otherwise(F.col("next_n")).alias("r"),
                     F.least("early", "late").alias("score")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (two.unionByName(three).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top))
    return best.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _score(left: str, right: str) -> Column:
    """Whole-number division of products that may pass 64 bits."""
    return F.expr(f"(cast(1000000 as decimal(7, 0)) * cast(a as decimal(15, 0)) * cast(a as "
                  f"decimal(15, 0))) div (cast({left} as decimal(18, 0)) * cast({right} as "
                  f"decimal(18, 0)))")
