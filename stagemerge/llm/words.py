"""64-bit codes of words, and bitmaps that tell which codes can be skipped."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD_WORDS = 300_000
BITMAP_BITS = 26


class WordCodes(dict):
    """Codes of the words seen so far; ``scope`` tells equal words of different groups apart."""

    def __init__(self, scope: bytes = b""):
        super().__init__()
        self.scope = scope

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word + self.scope)
        self[word] = code
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > HELD_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def joined_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One code for each pair of codes; the order counts."""
    mixed = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def code_bitmap(frame: DataFrame, code_col: str) -> np.ndarray:
    """One bit for each value of a code's first ``BITMAP_BITS`` bits; 8 MB for any number of codes.

    A set bit may stand for several codes, so it only rules codes out."""
    rest = 64 - BITMAP_BITS
    bit = F.shiftrightunsigned(code_col, rest)
    one = F.call_function("shiftleft", F.lit(1).cast("long"),
                          bit.bitwiseAND(F.lit(63)).cast("int"))
    found = (frame.groupBy(F.shiftright(bit, 6).cast("int").alias("place"))
             .agg(F.bit_or(one).alias("bits")).toArrow())
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def in_bitmap(codes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bit = codes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
