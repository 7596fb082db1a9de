"""Boilerplate lines, found by how much of their own site repeats them.

For each site, a line's frequency is the number of pages that hold it divided by
the site's pages.  Lines over the ratio are menus, footers and notices, and go;
the same line on a site where it is rare stays.

Near copies of a page count as one page, or a page copied with small edits would
be its own boilerplate.  Pages that are mostly menu look like near copies too.  They
are told apart by their other lines: those of a copy are edits of lines
that many copies hold and share word pairs with them, those of a page of its own don't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagemerge.llm.sketches import near_copies, with_bands
from stagemerge.llm.storage import materialize, unused_name

#: Share of word pairs in a copy's own lines that other copies hold too.
EDITED = 0.3
#: The rows of a site are dealt into so many parts wherever they meet the site's lines.
PARTS = 64
SPACE = " \t\n\x0b\f\r"


def drop_boilerplate_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                           max_ratio: float = 0.04, min_pages: int = 10) -> DataFrame:
    """``docs`` with the boilerplate lines taken out of ``text_col``, and a new last
    column ``dropped_lines`` that counts them.

    Lines are compared without surrounding white space, and blank lines always
    stay.  Copies and near copies of a page within its site count as one page, in
    a line's count and in the site's.  A line needs ``min_pages`` pages,
    which keeps small sites whole.  Rows with a null site form one site.
    Null texts stay null; a text whose lines all go becomes empty.  Texts of any
    length are read whole.

    A site can have at most (lines per page / ``max_ratio``) such lines, so the
    list joined to its pages stays short however large the site is.
    """
    site = F.xxhash64(F.lit("site"), F.col(site_col).cast("string"))
    keys = F.array_distinct(F.transform(_lines(F.col(text_col)), _line_key))
    texts = docs.where(F.col(text_col).isNotNull()).select(
        site.alias("site"), F.xxhash64(site, text_col).alias("page"),
        F.col(text_col).cast("string").alias("text"), F.array_compact(keys).alias("keys"))
    pages = materialize(with_bands(texts, "text", "bands").dropDuplicates(["page"]), "pages")
    copies = materialize(near_copies(pages, "site", "page", "bands"), "copies")
    pages = (pages.join(copies, F.col("page") == F.col("node"), "left")
             .select("site", "page", "root", "keys"))

    # The fewest pages that the site can have, and the most that a line can be on.
    fewest = _page_counts(pages.withColumn("page", F.coalesce("root", "page")))
    held = pages.select("site", F.explode("keys").alias("key")).groupBy("site", "key").agg(
        F.count("*").alias("held"))
    possible = materialize(_frequent(held, fewest, max_ratio, min_pages), "possible-lines")

    own = _pages_of_their_own(texts, copies, possible, min_pages).withColumnRenamed("page", "own")
    counted = (pages.join(own, F.col("page") == F.col("own"), "left")
               .select("site", F.when(F.col("own").isNull(), F.coalesce("root", "page"))
                       .otherwise(F.col("page")).alias("page"), "keys"))
    counted = materialize(_with_site_lines(counted, possible, "page").select(
        "site", "page", F.array_intersect("keys", F.coalesce("lines", F.array().cast("array<long>")))
        .alias("keys")), "counted-pages")
    held = (counted.select("site", "page", F.explode("keys").alias("key")).distinct()
            .groupBy("site", "key").agg(F.count("*").alias("held")))
    frequent = _frequent(held, _page_counts(counted), max_ratio, min_pages)

    names = {c: unused_name(docs, c) for c in ("site", "part", "lines", "kept", "dropped_lines")}
    bad, parts, count = names["lines"], names["kept"], names["dropped_lines"]
    kept = F.filter(_lines(F.col(text_col)), lambda line: F.coalesce(
        ~F.array_contains(F.col(bad), _line_key(line)), F.lit(True)))
    joined = (_with_site_lines(docs.withColumn(names["site"], site), frequent, text_col, names)
              .withColumn(parts, F.when(F.col(bad).isNotNull(), kept)))
    return joined.select(
        *[F.coalesce(F.array_join(parts, "\n"), F.col(text_col)).alias(c)
          if c == text_col else F.col(c) for c in docs.columns],
        F.coalesce(F.size(_lines(F.col(text_col))) - F.when(
            F.col(parts).isNotNull(), F.size(parts)), F.lit(0)).alias(count))


def _page_counts(pages: DataFrame) -> DataFrame:
    return pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))


def _frequent(held: DataFrame, totals: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """``(site, lines)``: the keys of each site's lines that are over both limits."""
    return (held.where(F.col("held") >= min_pages).join(totals, "site")
            .where(F.col("held") > max_ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_list("key").alias("lines")))


def _with_site_lines(rows: DataFrame, lists: DataFrame, dealt_by: str,
                     names: dict[str, str] | None = None) -> DataFrame:
    """``rows`` with the ``lines`` of their site, null if it has none.  A site's rows are dealt into
    parts, each with its own copy of the short list, so that no task gets a whole large site."""
    site, part, lines = ((names or {}).get(c, c) for c in ("site", "part", "lines"))
    lists = lists.select(F.col("site").alias(site), F.col("lines").alias(lines),
                         F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias(part))
    return rows.withColumn(part, F.pmod(F.hash(dealt_by), F.lit(PARTS))).join(lists, [site, part], "left")


def _pages_of_their_own(texts: DataFrame, copies: DataFrame, possible: DataFrame,
                        min_pages: int) -> DataFrame:
    """``(page)`` of those among the ``copies`` that only share frequent lines with the others."""
    alike = (texts.join(copies, F.col("page") == F.col("node")).select("site", "page", "root", "text")
             .dropDuplicates(["page"]))
    lines = (_with_site_lines(alike, possible, "page").where("lines IS NOT NULL")
             .select("root", "page", "lines", F.explode(F.array_distinct(_lines(F.col("text")))).alias("line"))
             .select("root", "page", _word_pairs(F.col("line")).alias("pairs"), _line_key(F.col("line")).alias("key"),
                     F.array_contains("lines", _line_key(F.col("line"))).alias("frequent"))
             .where("key IS NOT NULL"))
    lines = materialize(lines, "lines-of-copies")
    frequent = (lines.where("frequent").groupBy("root", "key").agg(F.first("pairs").alias("pairs"))
                .select("root", F.explode("pairs").alias("pair"), F.lit(min_pages).alias("pages")))
    others = (lines.where("NOT frequent").select("root", "page", F.explode("pairs").alias("pair"))
              .distinct())
    known = (others.select("root", "pair", F.lit(1).alias("pages")).unionByName(frequent)
             .groupBy("root", "pair").agg(F.sum("pages").alias("pages"))
             .where(F.col("pages") >= min_pages).select("root", "pair", F.lit(1).alias("known")))
    return (others.join(known, ["root", "pair"], "left").groupBy("page")
            .agg(F.count("known").alias("known"), F.count("*").alias("pairs"))
            .where(F.col("known") < EDITED * F.col("pairs")).select("page"))


def _word_pairs(line):
    """Hashes of each word with the next one; the last word stands alone."""
    words = F.split(F.btrim(F.lower(line), F.lit(SPACE)), r"\s+")
    return F.array_distinct(F.transform(F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b")),
                                        lambda pair: F.xxhash64(pair)))


def _lines(text):
    return F.split(text, "\n", -1)


def _line_key(line):
    """Hash of the trimmed line; null for a blank one."""
    bare = F.btrim(line, F.lit(SPACE))
    return F.when(bare != "", F.xxhash64(bare))
