"""Word hashes of whole texts against words that are split one by one."""

from __future__ import annotations

import random

from stagemerge.llm import sketches


def test_equal_words_have_equal_hashes_wherever_they_stand():
    rng = random.Random(4)
    words = [f"{rng.choice(['Word', 'wörd', 'WORD'])}{rng.randrange(5000)}" for _ in range(40_000)]
    text = "".join(word + rng.choice([" ", "\n", " \t "]) for word in words).encode()
    assert len(text) > 3 * sketches._PIECE
    hashes, split = sketches.word_hashes(text).tolist(), text.lower().split()
    assert len(hashes) == len(split)
    assert len(set(zip(split, hashes))) == len(set(split)) == len(set(hashes))


def test_texts_without_words_have_no_bands():
    assert len(sketches.bands("")) == len(sketches.bands(" \n\t")) == 0
    assert len(sketches.bands("one")) == sketches.BANDS
    assert len(sketches.bands("x" * 200_000)) == sketches.BANDS
