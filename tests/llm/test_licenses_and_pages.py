"""Licence notices and main texts on small cases."""

from __future__ import annotations

import pytest

from stagemerge.llm.licenses import NOTICES, NoticeFinder, find_notices
from stagemerge.llm.pages import extract_text, main_text

LONG = "This is the text of the article and it has more than enough of the usual small words in it."


def test_notices(spark):
    finder = NoticeFinder(NOTICES, 0.8)
    for name, notice in NOTICES:
        text = f"Some words before.\n{notice}\nAnd others after."
        best = finder.find(text)[0]
        assert best[:2] == (name, 1.0) and text[best[2]:best[3]].strip() == notice
    wrapped = NOTICES[1][1].upper().replace(";", ";\n").replace("the \"", "the\n\"")
    assert finder.find(f"a\n{wrapped}\nb")[0][0] == "Apache-2.0"
    assert finder.find("The licence of this poem is free. Reserved seats, all rights.") == []
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "All rights reserved.", "x"),
                                  (3, "All rights reserved.", "x"), (None, "word " * 90_000, "x")],
                                 "doc_id long, text string, license string")
    rows = find_notices(docs).collect()
    assert [(r["id"], r["license"], r["start"], r["end"]) for r in rows] == [
        (3, "Proprietary", 0, 20)] * 2
    assert find_notices(docs.limit(0)).count() == 0


GNU = ("This {} is free software; you can redistribute it and/or\n * modify it under the terms of the "
       "GNU {} General Public\n * License as published by the Free Software Foundation; either\n * version "
       "{} of the License, or (at your option) any later version.\n *\n * This {} is distributed in the "
       "hope that it will be useful,\n * but WITHOUT ANY WARRANTY; without even the implied warranty of\n")
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
DISCLAIMER = "\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"\n"
MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
       "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
       "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
       "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
       "furnished to do so, subject to the following conditions:")


@pytest.mark.parametrize("name, text", [
    ("GPL-2.0", GNU.format("program", "", "2", "program")),
    ("GPL-3.0", GNU.format("program", "", "3", "program")),
    ("LGPL-2.1", GNU.format("library", "Lesser", "2.1", "library")),
    ("LGPL-3.0", GNU.format("library", "Lesser", "3", "library")),
    ("AGPL-3.0", GNU.format("program", "Affero", "3", "program")),
    ("BSD-2-Clause", BSD + DISCLAIMER), ("BSD-3-Clause", BSD + ENDORSEMENT + DISCLAIMER), ("MIT", MIT),
    *((f"CC-{short}-4.0", text) for short, long in [
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
      for text in (f"Licensed under CC {short} 4.0.", "This work is licensed under a Creative Commons "
                   f"{long} 4.0 International License.")),
])
def test_each_licence_gets_its_own_name(name, text):
    found = NoticeFinder(NOTICES, 0.8).find(f"Copyright 2020 A. Author\n\n{text}\nint main() {{}}")
    assert [hit[0] for hit in found] == [name]


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("just words", "just words"),
    (f"<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{LONG}<p>Yes.</article>"
     f"<footer>{LONG}</footer>", f"Title {LONG} Yes."),
    (f"<body><div class='menu'>{LONG}</div><h2>Head</h2><p>{LONG}</p><p>Ok</p>"
     f"<div id=comments><p>{LONG}</p></div></body>", f"Head {LONG} Ok"),
    (f"<article><header><h1>A &amp; B</h1></header><p>x<b>y</b>\n z<br>w</p><aside>{LONG}</aside>"
     f"<section class='reader comments'><p>{LONG}</p></section><p>end&nbsp;&eacute;</article>",
     "A & B xy z w end é"),
    (f"<main><form>{LONG}<input></form><script>var a='<p>no</p>'</script><style>p{{}}</style>"
     f"<p>{LONG}</p></main><!-- no -->", LONG),
    ("<p>broken <b>tags</i> & an <a href='x", "broken tags & an"),
    ("<ul><li><a href=a>one link</a></li><li><a href=b>and another</a></li></ul>", ""),
    (f"<div class='content-sidebar-wrap'><main><h1>Title</h1><p>{LONG}</p></main>"
     f"<div class='sidebar'><p>{LONG}</p></div></div>", f"Title {LONG}"),
    (f"<div class='layout has-sidebar'><article><p>{LONG}</p><p>Yes.</p></article>"
     f"<aside>{LONG}</aside></div>", f"{LONG} Yes."),
    (f"<form id=aspnetForm><div class=menu><a href=x>Home</a></div><h1>Title</h1><p>{LONG}</p>"
     f"<p>{LONG}</p><div class=footer>{LONG}</div></form>", f"Title {LONG} {LONG}"),
    (f"<main><div class='row has-sidebar'><article><p>{LONG}</p></article></div></main>", LONG),
    (f"<div class=post><p>{LONG}</p></div><div id=comments><article>{LONG}</article>"
     f"<article>{LONG}</article></div>", LONG),
    (f"<div class=ad>{LONG}</div><article><p>Short.</p></article>", "Short."),
    (f"<article><p>{LONG}</p></article><div id=comments><article>{LONG} {LONG}</article></div>", LONG),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_odd_pages(spark):
    rows = [(1, "u", None, 1), (None, None, "<p>hi</p>", 2), (3, "u", "<p>" * 3000 + "deep", 3),
            (3, "u", "<p>" * 3000 + "deep", 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    assert sorted(r["text"] for r in extract_text(pages).collect()) == ["", "deep", "deep", "hi"]
    assert extract_text(pages.limit(0)).count() == 0


PROSE = "This is the text of the article, and it is long enough to be read as one by the rules. "


@pytest.mark.parametrize("html, want", [
    (f"<head><title>T</title><body><article><p>{PROSE}</p></article>", PROSE),
    (f"<head><title>T</title><p>{PROSE}</p>", PROSE),
    (f"<head><meta charset=utf-8>{PROSE}", PROSE),
    (f"<article><div class='elementor-widget'><p>{PROSE}</p></div></article>", PROSE),
    (f"<article><h2 id='related-work'>Related work</h2><p>{PROSE}</p></article>", "Related work " + PROSE),
    (f"<article><p>{PROSE}</p><section id='social-history'><p>{PROSE}</p></section></article>", PROSE * 2),
    (f"<p>{PROSE}</p><p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math>.</p>", PROSE + "So a=2."),
    (f"<div><p>{PROSE}</p></div><ol class='commentlist'><li>{PROSE}</li></ol>", PROSE),
    (f"<p>{PROSE} some<custom-x>thing</custom-x></p>", PROSE + "something"),
    (f"<div class='site-footer'>{PROSE}</div><p>{PROSE}</p><div class='cookie-banner'>{PROSE}</div>", PROSE),
])
def test_page_layouts(html, want):
    assert main_text(html) == " ".join(want.split())
