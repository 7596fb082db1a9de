"""The main text of web pages, by two passes over their blocks.

The first pass looks at each block alone.  Blocks in menus, footers, adverts
and the like, and blocks made mostly of links, are boilerplate; long blocks with
the share of stop words that running text has are content.  The second pass gives
each block left open, such as a heading or a one-word paragraph, the label of its
nearest decided neighbour in the same section.

Layout wrappers are often named after what else they hold, such as a sidebar, and some
pages stand in one form.  An element around the article or the running text of the page
is therefore no aside, whatever its name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tags that start and end a block; all others, known or not, stand within a line.
BLOCKS = set("address article aside blockquote body br button caption center dd details dialog dir div dl "
             "dt fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr "
             "html iframe legend li main menu nav noscript ol optgroup option p pre search section select "
             "summary table tbody td textarea tfoot th thead title tr ul video".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Tags that can stand in a page's head; any other one ends it.
HEAD_TAGS = set("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style noscript template svg annotation iframe object select textarea "
             "title canvas".split())
ASIDE = set("nav footer aside form button dialog menu".split())
MAIN = {"article", "main"}
#: Words that class names, ids and roles of blocks outside an article are made of.
ASIDE_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment commentform "
                  "commentlist comments consent cookie cookies disqus footer gdpr menu modal nav navbar navigation "
                  "newsletter notice notices overlay pager pagination popup promo promotion related "
                  "replies reply respond share sharing sidebar signup social sponsor sponsored "
                  "subscribe toolbar widget".split())
#: Words that may stand beside those in one name, as in ``site-footer`` or ``comment-list``.
NAME_FILLERS = set("area articles bar block bottom box buttons container content inner item items left links "
                   "list main page posts primary right secondary section site slot top unit wrap wrapper "
                   "thread".split())
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = set("the of and to in a is that it was for on are as with at be this from have by not or "
                 "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
                 "le la les de des du et un une en est que qui dans pour pas sur au il ne "
                 "el los las del y por con no se su al lo como más para es".split())
WORD = re.compile(r"\w+")
NAME = re.compile(r"[a-z]+")
#: A tag that the end of the page cuts off.
CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
CONTENT, BOILERPLATE, OPEN = 1, 0, None


@dataclass
class Block:
    text: str
    section: int
    #: Innermost elements around it that look like an aside, and like an article; 0 for none.
    aside: int
    main: int
    link_chars: int


@dataclass
class Element:
    tag: str
    #: Next elements around it that look like an aside, and like an article.
    aside: int
    main: int


class BlockReader(HTMLParser):
    """Cuts a page into blocks of text between block-level tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.link_chars = 0
        self.links = 0
        self.sections = 0
        self.asides = [Element("", 0, 0)]
        self.mains = [Element("", 0, 0)]
        #: Open tags: name, hidden, innermost aside and article, section number.
        self.stack = [("", False, 0, 0, 0)]

    def handle_starttag(self, tag, attrs):
        if self.stack[-1][0] == "head" and tag not in HEAD_TAGS:
            self.handle_endtag("head")
        if tag in BLOCKS:
            self.end_block()
        if tag in VOID:
            return
        _, hidden, aside, main, section = self.stack[-1]
        starts_aside = tag in ASIDE or (tag == "header" and not main) or (
            tag not in ("html", "body", *MAIN, *HEADINGS) and named_aside(attrs))
        if starts_aside or (tag in MAIN and not main):
            self.sections += 1
            section = self.sections
        around = Element(tag, aside, main)
        if starts_aside:
            self.asides.append(around)
            aside = len(self.asides) - 1
        if tag in MAIN:
            self.mains.append(around)
            main = len(self.mains) - 1
        if starts_aside and tag not in BLOCKS:
            self.end_block()
        self.links += tag == "a"
        self.stack.append((tag, hidden or tag in UNSEEN, aside, main, section))

    def handle_endtag(self, tag):
        opened = next((i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i][0] == tag), 0)
        if tag in BLOCKS or (opened and self.stack[opened][2] != self.stack[opened - 1][2]):
            self.end_block()
        if opened:
            self.links -= sum(s[0] == "a" for s in self.stack[opened:])
            del self.stack[opened:]

    def handle_data(self, data):
        if self.stack[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if not self.stack[-1][1]:
            self.parts.append(data)
            self.link_chars += len(data.strip()) if self.links else 0

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            _, _, aside, main, section = self.stack[-1]
            self.blocks.append(Block(text, section, aside, main, self.link_chars))
        self.parts, self.link_chars = [], 0

    def close(self):
        super().close()
        self.end_block()


def named_aside(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether some whole class name, id or role says that the element is no part of an article."""
    for key, value in attrs:
        if key in ("class", "id", "role") and value:
            for name in value.lower().split():
                words = set(NAME.findall(name))
                if words & ASIDE_NAMES and words <= ASIDE_NAMES | NAME_FILLERS:
                    return True
    return False


def main_text(html: str, max_link_share: float = 0.5, min_chars: int = 70,
              min_stop_share: float = 0.2) -> str:
    """The page's content blocks in order, joined by single spaces."""
    reader = BlockReader()
    reader.feed(CUT_TAG.sub("", html))
    reader.close()
    blocks = reader.blocks
    plain = [first_label(b, max_link_share, min_chars, min_stop_share) for b in blocks]
    aside = real_asides(reader, plain)
    labels = [BOILERPLATE if aside[b.aside] else label for b, label in zip(blocks, plain)]
    return " ".join(b.text for b, label in zip(blocks, inherit(blocks, labels)) if label)


def real_asides(reader: BlockReader, labels: list[int | None]) -> list[bool]:
    """For each element that looks like an aside, whether its text is one.

    It isn't if the element encloses the page's ``main`` or, where every article lies in
    such elements, the longest article, if that has more text than lies outside of them.
    Nor is it if the element holds most of the running text, more than all text outside of
    such elements, and is a form or leaves neither an article nor running text outside.
    """
    asides, mains = reader.asides, reader.mains
    if len(asides) == 1:
        return [False]
    fixed = [e.tag in ASIDE - {"form"} for e in asides]
    for i, element in enumerate(asides):
        fixed[i] = fixed[i] or fixed[element.aside]
    running, article_chars, outside = [0] * len(asides), [0] * len(mains), 0
    for block, label in zip(reader.blocks, labels):
        chars = len(block.text) - block.link_chars
        article_chars[block.main] += chars
        outside += 0 if block.aside else chars
        if label is CONTENT and not fixed[block.aside]:
            running[block.aside] += len(block.text)
    open_running = running[0]
    for i in range(len(asides) - 1, 0, -1):
        running[asides[i].aside] += running[i]
    for i in range(len(mains) - 1, 0, -1):
        article_chars[mains[i].main] += article_chars[i]

    cores = [e.aside for e in mains if e.tag == "main"]
    articles = [i for i, e in enumerate(mains) if e.tag == "article"]
    if articles and all(mains[i].aside for i in articles):
        longest = max(articles, key=lambda i: article_chars[i])
        if article_chars[longest] > outside:
            cores.append(mains[longest].aside)
    lifted = {0}
    for core in cores:
        while core not in lifted:
            lifted.add(core)
            core = asides[core].aside
    whole_page = not open_running and all(e.aside for e in mains[1:])
    lifted.update(i for i, e in enumerate(asides) if not fixed[i] and 2 * running[i] > running[0]
                  and running[i] > outside and (e.tag == "form" or whole_page))
    real = [i not in lifted for i in range(len(asides))]
    for i, element in enumerate(asides):
        real[i] = real[i] or real[element.aside]
    return real


def first_label(block: Block, max_link_share: float, min_chars: int, min_stop_share: float):
    """The block's label by its own text, wherever it stands."""
    if not block.main and block.link_chars > max_link_share * len(block.text):
        return BOILERPLATE
    words = WORD.findall(block.text.lower())
    stops = sum(w in STOP_WORDS for w in words)
    if len(block.text) >= min_chars and stops >= min_stop_share * len(words):
        return CONTENT
    return OPEN


def inherit(blocks: list[Block], labels: list[int | None]) -> list[int]:
    """Fill open labels from the nearest decided block of the section; the later of two
    equally near ones counts, since headings belong to what follows.  A section without
    any decided block is content if it is an article, or if the page has no content yet."""
    before, after = nearest(blocks, labels, 1), nearest(blocks, labels, -1)[::-1]
    bare = CONTENT not in labels and not any(b.main for b in blocks)
    done = []
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if label is OPEN:
            (back, earlier), (ahead, later) = before[i], after[i]
            label = earlier if back < ahead else later
            if label is OPEN:
                label = CONTENT if block.main or bare else BOILERPLATE
        done.append(label)
    return done


def nearest(blocks: list[Block], labels: list[int | None], step: int) -> list[tuple]:
    """Distance to and label of the last decided block of the same section, in reading
    direction ``step``."""
    last: dict[int, tuple[int, int]] = {}
    found = []
    for i, (block, label) in enumerate(list(zip(blocks, labels))[::step]):
        if label is not OPEN:
            last[block.section] = (i, label)
        place, known = last.get(block.section, (float("-inf"), OPEN))
        found.append((i - place, known))
    return found


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """``id``, ``url`` and the main ``text`` of every page.

    Null and empty pages, and pages without content, give an empty text.  Repeated
    rows are read each time.
    """
    @F.arrow_udf("string")
    def text(html: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py() or "") for h in html], pa.string())

    return pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        text(F.col(html_col).cast("string")).alias("text"))
