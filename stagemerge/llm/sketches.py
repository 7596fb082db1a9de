"""Sketches that near copies of a text share.

A text's word triples are hashed, and the smallest value under each of many
orders is kept.  Two texts agree in one such value as often as they have triples
in common.  Runs of these values are hashed to bands: texts that differ in a few
words in a hundred share some band almost surely, and texts that share less than
three quarters of their words hardly ever do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagemerge.llm.components import connected_components

BANDS, BAND_VALUES = 8, 16
_ODD = np.random.RandomState(7).randint(0, 2 ** 31, (BANDS * BAND_VALUES, 1)).astype(np.uint32) * 2 + 1
_MIX = np.random.RandomState(8).randint(0, 2 ** 62, BAND_VALUES).astype(np.uint64) * 2 + 1
_SLICE = 1024
#: Bytes of a text that are hashed at a time.
_PIECE = 1 << 16


def _byte_values() -> np.ndarray:
    """A random number for each byte; A-Z have those of a-z, and white space has zero."""
    values = np.random.RandomState(9).randint(1, 2 ** 62, 256).astype(np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(b" \t\n\x0b\f\r")] = 0
    return values


_BYTES = _byte_values()
_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSES = (np.cumprod(np.r_[np.uint64(1), np.full(_PIECE - 1, base, np.uint64)], dtype=np.uint64)
                      for base in (_BASE, pow(_BASE, -1, 2 ** 64)))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of a text, in order, whatever the case of A-Z.

    A word's hash is the polynomial of its bytes, taken from running sums over the whole piece.  Pieces end
    between words; only a word longer than a piece is cut."""
    codes, found, at = np.frombuffer(text, np.uint8), [np.empty(0, np.uint64)], 0
    while at < len(codes):
        values = _BYTES[codes[at:at + _PIECE]]
        if at + _PIECE < len(codes):
            spaces = np.flatnonzero(values == 0)
            values = values[:spaces[-1] + 1] if len(spaces) else values
        at += len(values)
        inside = np.zeros(len(values) + 2, np.int8)
        inside[1:-1] = values != 0
        borders = np.flatnonzero(np.diff(inside))
        starts, ends = borders[::2], borders[1::2]
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _POWERS[:len(values)], out=sums[1:])
        found.append((sums[ends] - sums[starts]) * _INVERSES[starts])
    return np.concatenate(found)


def bands(text: str) -> np.ndarray:
    """The text's bands as signed longs; none for a text without words."""
    codes = word_hashes(text.encode("utf-8", "replace"))
    if not len(codes):
        return np.empty(0, np.int64)
    codes ^= codes >> np.uint64(32)
    width = min(3, len(codes))
    triples = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        triples = (triples ^ codes[i:i + len(triples)]) * np.uint64(_BASE)
        triples ^= triples >> np.uint64(29)
    hashes = (triples >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * BAND_VALUES, 2 ** 32 - 1, np.uint32)
    orders = np.empty((len(least), min(_SLICE, len(hashes))), np.uint32)
    for i in range(0, len(hashes), _SLICE):
        part = hashes[i:i + _SLICE]
        np.minimum(least, np.multiply(_ODD, part, out=orders[:, :len(part)]).min(axis=1), out=least)
    mixed = (least.reshape(BANDS, BAND_VALUES).astype(np.uint64) + np.uint64(1)) * _MIX
    mixed ^= mixed >> np.uint64(31)
    return (mixed * _MIX[::-1]).sum(axis=1, dtype=np.uint64).view(np.int64)


def with_bands(frame: DataFrame, text_col: str, name: str) -> DataFrame:
    """``frame`` with the bands of ``text_col`` in place of the text."""
    kept = [c for c in frame.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([bands(t.as_py() or "") for t in batch.column(len(kept))],
                             pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], found], [*kept, name])

    types = [f"{c} {frame.schema[c].dataType.simpleString()}" for c in kept]
    return (frame.select(*kept, text_col)
            .mapInArrow(run, ", ".join([*types, f"{name} array<bigint>"])))


def near_copies(sketched: DataFrame, group_col: str, id_col: str, bands_col: str) -> DataFrame:
    """``(node, root)`` for every row that shares a band with another of its group, directly or
    over others; ``root`` names the set of near copies."""
    shared = sketched.select(F.col(id_col).alias("a"), F.posexplode(bands_col).alias("place", "band"),
                             F.col(group_col).alias("group"))
    shared = shared.select("a", F.xxhash64("group", "place", "band").alias("band"))
    first = (shared.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("last"))
             .where("b < last").select("band", "b"))
    return connected_components(shared.join(first, "band").where("a > b").select("a", "b"))
