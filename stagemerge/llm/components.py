"""Connected components of a link table, by alternating star contractions.

Every pass rewires each node to the smallest node it can see, first among its
smaller neighbours, then among all of them.  Paths shorten fast, so the number
of passes grows with the logarithm of the table, not with the longest chain.
Links stay in tables throughout; the driver sees two numbers per pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagemerge.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the
    component's smallest node.

    Null ends and self-links are ignored; repeated links count once.
    """
    edges = _tidy(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("a IS NOT NULL AND b IS NOT NULL"))
    edges = materialize(edges, "links")
    state = _fingerprint(edges)
    while state[0]:
        edges = materialize(_large_star(_small_star(edges)), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("u > v").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _tidy(moved.unionByName(lowest.withColumnRenamed("m", "v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it can see."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy(F.col("u").alias("v")).agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return _tidy(edges.join(lowest, "v").select("u", F.col("m").alias("v")))


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return tuple(row)
