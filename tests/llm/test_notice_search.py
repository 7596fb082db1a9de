"""Licence notices: every template under its own name, and pruning that loses nothing."""

from __future__ import annotations

import random

from stagemerge.llm.licenses import NOTICES, SENTENCE, WORD, NoticeFinder, word_pairs


def test_every_notice_is_found_under_its_own_name():
    finder = NoticeFinder(NOTICES, 0.8)
    assert [[hit[0] for hit in finder.find(text)] for _, text in NOTICES] == [[n] for n, _ in NOTICES]


def unpruned(text, least):
    """Every run of sentences against every template, the best first."""
    spans = [(m.start(), m.end()) for m in SENTENCE.finditer(text)]
    templates = [(name, word_pairs(WORD.findall(notice.lower()))) for name, notice in NOTICES]
    found = []
    for i, (start, _) in enumerate(spans):
        for _, end in spans[i:]:
            pairs = word_pairs(WORD.findall(text[start:end].lower()))
            for name, wanted in templates:
                size, common = len(pairs) + len(wanted), len(pairs & wanted)
                if common and 2 * common >= least * size:
                    found.append((size - 3 * common, -2 * common / size, start, end, name))
    kept = []
    for _, likeness, start, end, name in sorted(found):
        if all(end <= s or e <= start for _, _, s, e in kept):
            kept.append((name, -likeness, start, end))
    return kept


def test_pruning_loses_nothing():
    rng = random.Random(4)
    finder, hits = NoticeFinder(NOTICES, 0.8), 0
    for _ in range(40):
        parts = []
        for _ in range(4):
            words = rng.choice(NOTICES)[1].split() if rng.random() < 0.6 else ["plain", "words", "here."]
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = rng.choice(["edited", "", "the"])
            parts.append(" ".join(words))
        text = rng.choice([" ", "\n"]).join(parts)
        assert finder.find(text) == unpruned(text, 0.8)
        hits += len(finder.find(text))
    assert hits > 40
    assert finder.find("") == []
