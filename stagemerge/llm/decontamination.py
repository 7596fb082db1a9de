"""Benchmark items inside documents, with spelling and word changes allowed.

An item of *m* characters may differ in a fixed share of them.  Cut into one
piece more than that error budget, it has at least one piece that every true
match holds unchanged.  One pass of an Aho-Corasick automaton over a text finds
all such pieces; Myers' bit-parallel edit distance then decides each place.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
PLACES = "places array<struct<start:int,end:int,distance:int>>"


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", error_share: float = 0.08,
               block_chars: int = 2_000_000) -> DataFrame:
    """``doc_id``, ``item_id`` and the ``places`` (span in the text, edit distance)
    for every document and benchmark item that it holds.

    Texts are compared by their lower-case words with single spaces between, so
    layout and punctuation never hide a match.  Null and wordless texts and items
    match nothing.  Repeated rows report as often as they occur.  Items are sent
    to the executors in blocks of about ``block_chars`` characters, one pass over
    the documents for each block, so any number of items can be searched.
    """
    items = items.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // block_chars) + 1
    id_type, item_type = (t.simpleString() for t in (docs.schema[id_col].dataType,
                                                     items.schema["item_id"].dataType))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        search = _search(rows.column("item_id").combine_chunks(),
                         [normalised(t) for t in rows.column("text").to_pylist()], error_share)
        part = texts.mapInArrow(search, f"doc_id {id_type}, item_id {item_type}, {PLACES}")
        found = part if found is None else found.unionByName(part)
    return found


def normalised(text: str) -> str:
    return " ".join(WORD.findall(text)).lower()


def _search(item_ids: pa.Array, items: list[str], error_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(items, error_share)
        for batch in batches:
            docs, names, places = [], [], []
            for row, text in enumerate(batch.column(1)):
                for item, spans in finder.find(text.as_py() or "").items():
                    docs.append(row)
                    names.append(item)
                    places.append([dict(zip(("start", "end", "distance"), s)) for s in spans])
            kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "end", "distance")]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(docs, pa.int64())),
                 item_ids.take(pa.array(names, pa.int64())), pa.array(places, kind)],
                ["doc_id", "item_id", "places"])

    return run


class ItemFinder:
    """All places of a set of normalised items in one text."""

    def __init__(self, items: list[str], error_share: float):
        self.items, self.budgets, self.masks = items, [], []
        pieces = defaultdict(list)
        for number, item in enumerate(items):
            budget = int(len(item) * error_share)
            self.budgets.append(budget)
            self.masks.append(_masks(item))
            cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    pieces[item[start:end]].append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, list[tuple[int, int, int]]]:
        """Item number to ``(start, end, distance)`` in ``text``."""
        if not len(self.automaton):
            return {}
        plain = normalised(text)
        starts = defaultdict(set)
        for last, (length, owners) in self.automaton.iter(plain):
            for item, offset in owners:
                starts[item].add(last + 1 - length - offset)
        found, words = {}, None
        for item, places in starts.items():
            for start, end, distance in self._verify(plain, item, sorted(places)):
                if words is None:
                    words = [m.span() for m in WORD.finditer(text)]
                first = plain.count(" ", 0, start + (plain[start] == " "))
                final = plain.count(" ", 0, end - (plain[end - 1] == " "))
                found.setdefault(item, []).append((words[first][0], words[final][1], distance))
        return found

    def _verify(self, plain: str, item: int, places: list[int]):
        """Check places that lie within the error budget of each other in one window."""
        budget, size = self.budgets[item], len(self.items[item])
        i = 0
        while i < len(places):
            j = i
            while j + 1 < len(places) and places[j + 1] - places[j] <= budget:
                j += 1
            low = max(0, places[i] - budget)
            window = plain[low:places[j] + size + budget]
            if budget or self._whole_words(plain, places[i], size):
                distance, end = closest(self.masks[item], size, window)
                if distance <= budget:
                    back = closest(_masks(self.items[item][::-1]), size, window[:end][::-1], True)
                    yield low + end - back[1], low + end, distance
            i = j + 1

    @staticmethod
    def _whole_words(plain: str, start: int, size: int) -> bool:
        return f" {plain} "[start] == " " and f" {plain} "[start + size + 1] == " "


def _masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        masks[char] |= 1 << i
    return dict(masks)


def closest(masks: dict[str, int], size: int, text: str, anchored: bool = False) -> tuple[int, int]:
    """Least edit distance between the pattern and a part of ``text``, and where that
    part ends; an anchored part starts with the text.  Bit *i* of each word stands
    for row *i* of the distance table, so a column costs a few integer operations."""
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = full, 0, size
    best = (size, 0)
    for end, char in enumerate(text, 1):
        same = masks.get(char, 0)
        across = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(across | up), up & across
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 | anchored, fall << 1
        same |= down
        up, down = (fall | ~(same | rise)) & full, rise & same & full
        best = min(best, (distance, end))
    return best
