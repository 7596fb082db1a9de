"""Licence notices in documents, by likeness to known notices.

Text and templates are reduced to lower-case words, and a passage matches a
template when the Dice coefficient of their word pairs reaches a threshold.
A passage is a run of sentences or lines.  Two sets can only be that alike if
their sizes are close and most of the template's pairs occur in the text, so
passages are compared only with templates that pass both tests.

Licences of one family differ in a few words, so each has its own templates: where
passages overlap, the one with the most pairs that fit, less those that don't, counts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"\S(?:[^\n.!?;]|[.!?;](?=\S))*[.!?;]?")

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.")
BSD_ENDORSEMENT = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission.")
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CREATIVE_COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic",
                             "2.0": "Generic"}


def gnu_header(work: str, license_name: str, version: str) -> str:
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms "
            f"of the GNU {license_name} as published by the Free Software Foundation, either version "
            f"{version} of the License, or (at your option) any later version.")


#: Names of licences in notices, by SPDX identifier.
NAMES = [
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("Apache-2.0", "Apache License 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSL-1.0", "Boost Software License 1.0"), ("MPL-2.0", "Mozilla Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"), ("Zlib", "zlib License"), ("Unlicense", "Unlicense"),
    *((f"{short}-{version}.0", f"GNU {name} {form}")
      for short, name in (("GPL", "General Public License"), ("AGPL", "Affero General Public License"))
      for version in "23" if (short, version) != ("AGPL", "2")
      for form in (f"v{version}.0", f"v{version}", f"version {version}")),
    *((f"LGPL-{version}", f"GNU Lesser General Public License v{version}") for version in ("2.1", "3.0")),
]
WORDINGS = ["Licensed under the {}.", "Released under the {}.", "Distributed under the {}.",
            "This software is released under the {}.", "This project is licensed under the {}."]

#: Usual notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                   "this file except in compliance with the License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
            "to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_ENDORSEMENT),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the "
                "terms of the GNU General Public License version 2 as published by the Free Software "
                "Foundation."),
    ("GPL-2.0", gnu_header("program", "General Public License", "2")),
    ("GPL-3.0", gnu_header("program", "General Public License", "3")),
    *((name, gnu_header(work, "Lesser General Public License", version))
      for name, version in (("LGPL-2.1", "2.1"), ("LGPL-3.0", "3")) for work in ("library", "program")),
    ("AGPL-3.0", gnu_header("program", "Affero General Public License", "3")),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    *((f"CC-{short}-{version}", notice)
      for short, long in CREATIVE_COMMONS.items()
      for version, ports in CREATIVE_COMMONS_VERSIONS.items()
      for notice in (f"Licensed under CC {short} {version}.",
                     f"This work is licensed under a Creative Commons {long} {version} {ports} License.")),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Proprietary", "All rights reserved."),
    *((license_id, wording.format(name)) for license_id, name in NAMES for wording in WORDINGS),
    *((license_id, name) for license_id, name in NAMES if name.startswith("GNU")),
    *((license_id, f"SPDX-License-Identifier: {license_id}")
      for license_id in dict.fromkeys(license_id for license_id, _ in NAMES)),
    *((f"CC-{short}-4.0", f"SPDX-License-Identifier: CC-{short}-4.0") for short in CREATIVE_COMMONS),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
]


def word_pairs(words: list[str]) -> frozenset[tuple[str, str]]:
    return frozenset(zip(words, words[1:]))


class NoticeFinder:
    def __init__(self, notices: list[tuple[str, str]], least: float):
        self.least = least
        self.notices = [(name, word_pairs(WORD.findall(text.lower()))) for name, text in notices]
        self.by_pair = defaultdict(set)
        for number, (_, pairs) in enumerate(self.notices):
            for pair in pairs:
                self.by_pair[pair].add(number)

    def possible(self, text: str) -> list[int]:
        """Templates of which the text holds enough word pairs, wherever they stand."""
        held = Counter(number for pair in word_pairs(WORD.findall(text.lower())) & self.by_pair.keys()
                       for number in self.by_pair[pair])
        share = self.least / (2 - self.least)
        return [n for n, count in held.items() if count >= share * len(self.notices[n][1]) - 1e-9]

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(licence, likeness, start, end)`` of passages that don't overlap, the best first."""
        possible = [self.notices[n] for n in self.possible(text)]
        if not possible:
            return []
        known = frozenset().union(*(pairs for _, pairs in possible))
        most = max(len(pairs) for _, pairs in possible) * (2 - self.least) / self.least
        sentences = [(m.start(), m.end(), WORD.findall(m.group().lower()))
                     for m in SENTENCE.finditer(text)]
        found = []
        for i, (start, _, first) in enumerate(sentences):
            if known.isdisjoint(zip(first, first[1:])):
                continue
            pairs: set[tuple[str, str]] = set()
            last: list[str] = []
            for _, end, more in islice(sentences, i, None):
                words = last + more
                pairs.update(zip(words, words[1:]))
                last = words[-1:]
                if len(pairs) > most:
                    break
                for name, wanted in possible:
                    size = len(pairs) + len(wanted)
                    if 2 * min(len(pairs), len(wanted)) >= self.least * size:
                        common = len(pairs & wanted)
                        if 2 * common >= self.least * size:
                            found.append((size - 3 * common, -2 * common / size, start, end, name))
        kept: list[tuple[str, float, int, int]] = []
        for _, likeness, start, end, name in sorted(found):
            if all(end <= s or e <= start for _, _, s, e in kept):
                kept.append((name, -likeness, start, end))
        return kept


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                 id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """``id``, ``license``, ``likeness`` and the span ``start``, ``end`` of every notice found.

    Null and empty texts hold none.  Repeated rows report their notices each time.
    Equally good passages give the earlier one, then the first name.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices, least)
        for batch in batches:
            rows = [(i, *hit) for i, text in enumerate(batch.column(1))
                    for hit in finder.find(text.as_py() or "")]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())),
                 pa.array(columns[1], pa.string()), pa.array(columns[2], pa.float64()),
                 pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.int32())],
                ["id", "license", "likeness", "start", "end"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, license string, likeness double, start int, end int"))
