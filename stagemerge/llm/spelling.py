"""Spelling variants: words that differ by one letter, each led to its usual form.

**Search.**  The vocabulary lies in a sorted list, where words with a common beginning are
neighbours.  The edit matrix between a list word and a searched word is filled row by row, a row
for each letter of the list word, and only its three middle cells can hold less than two edits.
Neighbours share the rows of their common beginning (its length is their LCP), so each row is
computed once for a whole range of the list, and a range is skipped once all three cells pass one
edit.  All searched words of a task go down the list together.

**Partitions.**  One edit leaves the first or the second half of a word as it is.  Tasks therefore
hold ranges of words that share their first half, from a list sorted forwards, and ranges that
share their second half, from one sorted backwards, instead of the whole vocabulary.  Ranges of
more than ``block_rows`` words are dealt into blocks, and every two blocks meet in a group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagemerge.llm.storage import materialize

_HELD_WORDS = 500_000
_LETTERS = bytes([*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(0xC0, 0x100)])
#: Latin-1 letters with A-Z in lower case; all else becomes a space.
_LOWERED = bytes(c + 32 * (65 <= c <= 90) if c in _LETTERS else 32 for c in range(256))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5,
                      min_count: int = 3, usual_factor: int = 2) -> DataFrame:
    """The vocabulary of ``docs`` as ``(word, n, n_near, form, form_n, root)``.

    Words are runs of Latin letters with A-Z lower-cased, of at least ``min_letters`` letters and
    ``min_count`` occurrences ``n``.  ``n_near`` counts the words one inserted, deleted or replaced
    letter away.  ``form`` is the most frequent of them (of equally frequent ones the first in
    code-point order) if it occurs at least ``usual_factor`` times as often, else null.  ``root``
    is reached by following forms to the end.

    Null and empty texts hold no words.  Repeated rows count as often as they occur.  Words of any
    length are compared whole.
    """
    if min_letters < 4 or usual_factor < 2:
        raise ValueError("words need four letters or more, and usual forms twice the occurrences")
    words = materialize(vocabulary(docs, text_col).where(
        (F.length("word") >= min_letters) & (F.col("n") >= min_count)), "vocabulary")
    near = near_words(words)
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("word")))
    formed = (near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
              .join(words, "word", "right"))
    usual = -F.col("best.minus_n") >= usual_factor * F.col("n")
    formed = materialize(formed.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n")), "forms")
    roots = _roots(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return (formed.join(roots, "word", "left")
            .withColumn("root", F.coalesce("root", "word")))


def vocabulary(docs: DataFrame, text_col: str) -> DataFrame:
    """Every word of the texts with its number of occurrences ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(letter_runs(text.as_py() or ""))
                if len(counts) > _HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                           pa.array(list(counts.values()), pa.int64())],
                                          ["word", "n"])

    return (docs.select(F.col(text_col).cast("string")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def letter_runs(text: str) -> list[bytes]:
    """Maximal runs of A-Z, a-z and U+00C0 to U+00FF in order, in Latin-1 and with A-Z lower-cased."""
    return text.encode("latin-1", "replace").translate(_LOWERED).split()


def near_words(words: DataFrame, block_rows: int = 4096) -> DataFrame:
    """``(word, near, near_n)`` for every two words of ``words(word, n)`` that are exactly one
    edit apart; words are distinct and have at least four letters."""
    size = F.length("word")
    keys = []
    for shorter in (size, size - 1):
        half = F.floor(shorter / 2).cast("int")
        keys += [_range_key("forwards", shorter, half, F.col("word")),
                 _range_key("backwards", shorter, shorter - half, F.reverse("word"))]
    ranges = words.select("word", "n", F.explode(F.array(*keys)).alias("r")).select("word", "n", "r.*")
    large = (ranges.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
             .select("key", F.ceil(F.col("size") / block_rows).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    dealt = (ranges.join(large, "key").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    group = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return (dealt.select(group.alias("group"), "spelled", "shared", "shorter", "word", "n")
            .repartition("group").sortWithinPartitions("group", "spelled")
            .mapInArrow(_search_ranges, "word string, near string, near_n long").distinct())


def _range_key(direction: str, shorter, shared, spelled):
    """The range for pairs whose shorter word has ``shorter`` letters."""
    return F.struct(F.xxhash64(F.lit(direction), shorter, F.substring(spelled, F.lit(1), shared))
                    .alias("key"), spelled.alias("spelled"), shared.alias("shared"),
                    shorter.alias("shorter"))


def _search_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search each group's words in its own sorted list; groups may span batches."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        group = table.column(0).to_numpy()
        before_last = np.flatnonzero(group != group[-1:])
        whole = int(before_last[-1]) + 1 if len(before_last) else 0
        yield from _found(table.slice(0, whole))
        rest = table.slice(whole)
    if rest is not None:
        yield from _found(rest)


def _found(table: pa.Table) -> Iterator[pa.RecordBatch]:
    if table.num_rows > 1:
        searched, near = one_edit_apart(table.column(0).to_numpy(), table.column(1).to_pylist(),
                                        table.column(2).to_numpy(), table.column(3).to_numpy())
        found = [table.column(4).take(pa.array(searched)), table.column(4).take(pa.array(near)),
                 table.column(5).take(pa.array(near))]
        yield from pa.table(found, ["word", "near", "near_n"]).to_batches()


def one_edit_apart(group: np.ndarray, spelled: list[str], shared: np.ndarray,
                   shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all ordered pairs within a group that are exactly one edit apart and whose
    shorter word has ``shorter`` letters.

    Rows are sorted by group and ``spelled``; all words of a group begin with the same
    ``shared`` letters, at least two."""
    size = np.fromiter(map(len, spelled), np.int64, len(spelled))
    letters = np.frombuffer("".join(spelled).encode("utf-32-le"), np.uint32)
    letters = np.append(letters, np.zeros(2, np.uint32))
    offset = np.cumsum(size) - size
    lcp = _common_beginnings(group, letters, offset, size)
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    end = np.append(first[1:], len(group))
    members = end - first
    start, end = np.repeat(first, members), np.repeat(end, members)
    # An entry is a searched word and a range of the list with a common beginning of `depth`
    # letters; cells hold the edits to the word's first depth - 1, depth and depth + 1 letters.
    begins = shared[start].astype(np.int64)
    depth, last, alive = int(begins.min()), int(begins.max()), np.arange(len(group))
    word = low = high = np.empty(0, np.int64)
    cells = np.empty((3, 0), np.int8)
    searched, near = [], []
    while len(word) or depth <= last:
        new = np.flatnonzero(begins == depth)
        if len(new):
            word, low, high = (np.concatenate(x) for x in ((word, new), (low, start[new]),
                                                           (high, end[new])))
            fresh = np.array([[1], [0], [1]], np.int8).repeat(len(new), axis=1)
            cells = np.concatenate((cells, fresh), axis=1)
        alive = alive[size[alive] >= depth]
        ranges = alive[lcp[alive] < depth]
        longer = alive[size[alive] > depth]
        starts = longer[lcp[longer] <= depth]
        entry, place = _next_ranges(cells, word, low, high, letters, offset, size, depth, starts,
                                    ranges)
        word, low = word[entry], starts[place]
        high = np.minimum(np.append(starts, len(group))[place + 1], high[entry])
        cells = _next_row(cells[:, entry], letters, letters[offset[low] + depth], offset[word],
                          size[word], depth)
        depth += 1
        ahead = size[word] - depth
        ends = np.flatnonzero((size[low] == depth) & (np.abs(ahead) <= 1))
        hit = ends[cells[ahead[ends] + 1, ends] == 1]
        hit = hit[np.minimum(size[word[hit]], depth) == shorter[word[hit]]]
        searched.append(word[hit])
        near.append(low[hit])
        good = np.minimum(np.minimum(cells[0], cells[1]), cells[2]) <= 1
        word, low, high, cells = word[good], low[good], high[good], cells[:, good]
    return np.concatenate(searched), np.concatenate(near)


def _next_ranges(cells, word, low, high, letters, offset, size, depth, starts, ranges):
    """Entries with the longer ranges to try, as places in ``starts``.

    Before its first edit a word tries every next letter; after it, only its own next letters."""
    free = (cells[0] == 0) | (cells[1] == 0) | (cells[2] == 0)
    entry = np.flatnonzero(free)
    left, right = np.searchsorted(starts, low[entry]), np.searchsorted(starts, high[entry])
    count = right - left
    places = [np.arange(count.sum()) + np.repeat(left - np.cumsum(count) + count, count)]
    entries = [np.repeat(entry, count)]
    if len(starts):
        bound = np.flatnonzero(~free)
        inside = ranges[np.searchsorted(ranges, starts, "right") - 1]
        known = (inside << 21) + letters[offset[starts] + depth]
        tried = []
        for k in range(3):
            at = depth + k - 1
            letter = letters[np.minimum(offset[word[bound]] + at, len(letters) - 1)].astype(np.int64)
            letter[(cells[k, bound] != 1) | (at >= size[word[bound]])] = -1
            new = letter >= 0
            for before in tried:
                new &= letter != before
            tried.append(letter)
            wanted = (low[bound[new]] << 21) + letter[new]
            place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            there = known[place] == wanted
            entries.append(bound[new][there])
            places.append(place[there])
    return np.concatenate(entries), np.concatenate(places)


def _next_row(cells, letters, letter, offset, size, depth):
    """The edit matrix's next row, for one more letter of the list words; values stop at two."""
    row = np.full_like(cells, 2)
    for k in range(3):
        at = depth + k - 1
        row[k] = cells[k] + (letters[np.minimum(offset + at, len(letters) - 1)] != letter)
        if k < 2:
            row[k] = np.minimum(row[k], cells[k + 1] + 1)
        if k > 0:
            row[k] = np.minimum(row[k], row[k - 1] + 1)
        row[k] = np.where(at < size, np.minimum(row[k], 2), 2)
    return row


def _common_beginnings(group, letters, offset, size) -> np.ndarray:
    """How many first letters each row shares with the row before; 0 at the start of a group."""
    lcp = np.zeros(len(group), np.int64)
    open_rows = np.flatnonzero(np.concatenate(([False], group[1:] == group[:-1])))
    depth = 0
    while len(open_rows):
        open_rows = open_rows[np.minimum(size[open_rows], size[open_rows - 1]) > depth]
        same = letters[offset[open_rows] + depth] == letters[offset[open_rows - 1] + depth]
        open_rows = open_rows[same]
        depth += 1
        lcp[open_rows] = depth
    return lcp


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``(word, root)`` to the end, twice as far in each pass.

    A form occurs at least twice as often as its word, so paths are short and never closed."""
    roots, moving = materialize(forms, "roots"), True
    while moving:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"),
                                    F.col("next").isNotNull().alias("moved")), "roots")
        moving = not moved.where("moved").isEmpty()
        roots = moved.drop("moved")
    return roots
