"""Nearest vectors by inner product, over balanced posting lists.

Centroids are fitted on a bounded sample; every vector is then filed under its
nearest centroid and, when it lies near a boundary, under others almost as near.
A query walks a graph that links neighbouring centroids and stops where
they are more than a set ratio farther away than the nearest one.  It is compared
with every vector in the lists that it reached.

A second search makes the result exact.  No vector of a list is nearer to a query than
the list's centroid less the list's radius, so all other lists are read in which
a vector could still be as near as the last one found.  The ratio only decides how much
of the work the first search does.

Vectors get one more coordinate that makes them all equally long.  The largest
inner product is then the smallest distance, which is what clusters need.

Long lists are dealt into blocks of bounded size, so a list that many equal
vectors fall into is shared by many tasks.  The queries that reach a list are dealt
into parts in the same way, and every part meets every block, so a task's memory
depends neither on the number of vectors nor on the number of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stagemerge.llm.storage import materialize


#: More than the error of a distance between vectors of length 1.
ROUNDING = 1e-6


@dataclass
class CentroidGraph:
    centroids: np.ndarray
    links: np.ndarray
    #: Vectors whose nearest centroid this is.
    own: np.ndarray | None = None
    #: Distance of the farthest of them.
    radius: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, degree: int = 16, rounds: int = 12):
        centroids = sample[np.linspace(0, len(sample) - 1, lists).astype(int)].copy()
        for _ in range(rounds):
            near = distances(sample, centroids).argmin(axis=1)
            sizes = np.bincount(near, minlength=lists)
            sums = np.zeros_like(centroids)
            np.add.at(sums, near, sample)
            centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
            # An empty list takes over part of the longest ones.
            empty, longest = np.flatnonzero(sizes == 0), np.argsort(-sizes)
            for place, source in zip(empty, longest):
                centroids[place] = sample[np.flatnonzero(near == source)[-1]]
        apart = distances(centroids, centroids)
        order = np.argsort(apart, axis=1, kind="stable")[:, 1:degree + 1]
        ring = (np.arange(lists) + 1) % lists  # keeps the graph in one piece
        return cls(centroids, np.column_stack([order, ring]))

    def reachable(self, query: np.ndarray, ratio: float, least: int) -> np.ndarray:
        """Centroids within ``ratio`` of the nearest one's distance, nearest first, and as many
        more as hold ``least`` vectors of their own."""
        # Several starts, so that the walk doesn't end in a group of centroids far from the query.
        starts = np.arange(0, len(self.centroids), int(np.ceil(len(self.centroids) ** 0.5)))
        known = dict(zip(starts.tolist(),
                         np.linalg.norm(self.centroids[starts] - query, axis=1).tolist()))
        expanded: set[int] = set()
        while ahead := [(d, c) for c, d in known.items() if c not in expanded]:
            distance, current = min(ahead)
            if distance > ratio * min(known.values()) and len(expanded) >= 8 and \
                    sum(self.own[c] for c in expanded) >= least:
                break
            expanded.add(current)
            new = [int(c) for c in self.links[current] if int(c) not in known]
            if new:
                known |= zip(new, np.linalg.norm(self.centroids[new] - query, axis=1).tolist())
        ordered = sorted(known, key=lambda c: (known[c], c))
        held = np.cumsum([self.own[c] for c in ordered])
        within = sum(known[c] <= ratio * known[ordered[0]] for c in ordered)
        return np.array(ordered[:max(within, int(np.searchsorted(held, least)) + 1)])

    def unread(self, queries: np.ndarray, read: list[np.ndarray], found: np.ndarray) -> list[np.ndarray]:
        """For each query the lists not yet ``read`` that may hold a vector within ``found``."""
        open_lists = distances(queries, self.centroids) - self.radius <= found[:, None] + ROUNDING
        open_lists &= self.own > 0
        for row, lists in zip(open_lists, read):
            row[lists] = False
        return [np.flatnonzero(row) for row in open_lists]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances; rounding below zero counts as zero."""
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id",
                    vector_col: str = "embedding", k: int = 20, ratio: float = 1.05,
                    boundary: float = 1.03, copies: int = 4, sample_rows: int = 20_000,
                    block_rows: int = 4096, part_rows: int = 4096) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the ``k`` nearest vectors of each query.

    A query never finds its own id.  Equal scores go to the smaller id.  Scores are
    inner products of the original vectors in double precision.  Null, empty and
    zero vectors, those with null or non-finite components, those whose length
    differs from most, and rows without an id take no part; repeated rows count once.
    """
    usable = _usable(vectors, id_col, vector_col)
    stats = usable.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max("norm").alias("norm")).orderBy(F.desc("n"), "size").first()
    id_type = vectors.schema[id_col].dataType
    if stats is None:
        return vectors.sparkSession.createDataFrame(
            [], f"query_id {id_type.simpleString()}, rank int, id {id_type.simpleString()}, "
                "score double")
    size, n, longest = stats
    usable = usable.where(F.size("vector") == size).select("id", "vector")
    asked = _usable(queries, id_col, vector_col).where(F.size("vector") == size)
    share = min(1.0, sample_rows / n)
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= share * 1_000_000)
    sample = _levelled(_matrix(sample.select("vector").toArrow().column(0)), longest)
    lists = max(1, min(len(sample), round(3 * n ** (1 / 3)) if n > 4 * k else 1))
    graph = CentroidGraph.fit(sample, lists)

    filed = materialize(_file(usable, graph, longest, boundary, copies, block_rows), "postings")
    sizes = filed.groupBy("list").agg(
        F.count("*").alias("n"), F.count_if("own").alias("own"),
        F.max(F.when(F.col("own"), F.col("apart"))).alias("radius")).collect()
    held, graph.own, graph.radius = np.zeros(lists, int), np.zeros(lists, int), np.zeros(lists)
    for row in sizes:
        held[row["list"]], graph.own[row["list"]] = row["n"], row["own"]
        graph.radius[row["list"]] = row["radius"] or 0
    search = _best_in_block(k, to_arrow_type(id_type).to_pandas_dtype())

    def nearest_in_lists(rows: DataFrame, sizes: np.ndarray, routes: DataFrame) -> DataFrame:
        reached = np.zeros(lists, int)
        for row in routes.select(F.explode("lists").alias("list")).groupBy("list").count().collect():
            reached[row["list"]] = row["count"]
        dealt, posted = _deal(rows, routes.withColumn("list", F.explode("lists")),
                              -(-sizes // block_rows), -(-reached // part_rows))
        task, name = ["list", "block", "part"], id_type.simpleString()
        found = (dealt.groupBy(*task).cogroup(posted.groupBy(*task))
                 .applyInPandas(search, f"query_id {name}, id {name}, score double"))
        return _first(found, k)

    routes = materialize(_route(asked.select("id", "vector"), graph, ratio, k + 1), "routes")
    near = materialize(nearest_in_lists(filed, held, routes), "nearest-in-lists")
    last = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"),
                                                 F.col("score").alias("last"))
    rest = materialize(_route_rest(routes.drop("last").join(last, "id", "left"), graph, longest),
                       "further-routes")
    further = nearest_in_lists(filed.where("own"), graph.own, rest)
    return _first(near.unionByName(further).drop("rank"), k)


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query; a vector found in several lists counts once."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def _usable(frame: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    return (frame.select(F.col(id_col).alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & sound)
            .withColumn("norm", norm).where("norm > 0").dropDuplicates(["id"]))


def _matrix(column) -> np.ndarray:
    """Arrow lists of equal length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _levelled(rows: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest ** 2 - (rows * rows).sum(axis=1), 0))
    return np.column_stack([rows, rest]) / longest


def _file(vectors: DataFrame, graph: CentroidGraph, longest: float, boundary: float, copies: int,
          block_rows: int) -> DataFrame:
    """A row for each list that a vector belongs to; ``own`` marks its nearest, ``apart`` is the
    distance from the centroid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, block_rows) for b in batches
                      for i in range(0, b.num_rows, block_rows)):
            apart = distances(_levelled(_matrix(batch.column(1)), longest), graph.centroids)
            order = np.argsort(apart, axis=1, kind="stable")[:, :copies]
            near = np.take_along_axis(apart, order, axis=1)
            row, place = np.nonzero(near <= boundary * near[:, :1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                 pa.array(order[row, place].astype(np.int32)), pa.array(place == 0),
                 pa.array(near[row, place])],
                ["id", "vector", "list", "own", "apart"])

    name = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"id {name}, vector array<double>, list int, own boolean, "
                                    "apart double")


def _route(queries: DataFrame, graph: CentroidGraph, ratio: float, least: int) -> DataFrame:
    """The queries with the ``lists`` that each one reaches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch.column(1))
            norms = np.linalg.norm(whole, axis=1, keepdims=True)
            lists = [graph.reachable(query, ratio, least)
                     for query in np.column_stack([whole / norms, np.zeros(len(whole))])]
            yield _routed(batch, lists, np.full(len(whole), -np.inf))

    return queries.mapInArrow(run, _routed_schema(queries))


def _route_rest(routes: DataFrame, graph: CentroidGraph, longest: float) -> DataFrame:
    """The queries with the other lists that may hold a vector as near as the ``last`` one found;
    all others if too few were found."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1024) for b in batches for i in range(0, b.num_rows, 1024)):
            whole = _matrix(batch.column(1))
            norms = np.linalg.norm(whole, axis=1, keepdims=True)
            last = batch.column(3).fill_null(-np.inf).to_numpy(zero_copy_only=False)
            found = np.sqrt(np.maximum(2 - 2 * last / (norms[:, 0] * longest), 0))
            read = [np.array(lists, int) for lists in batch.column(2).to_pylist()]
            yield _routed(batch, graph.unread(np.column_stack([whole / norms, np.zeros(len(whole))]),
                                              read, found), last)

    return routes.select("id", "vector", "lists", "last").mapInArrow(run, _routed_schema(routes))


def _routed(batch: pa.RecordBatch, lists: list[np.ndarray], last: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [batch.column(0), batch.column(1), pa.array(lists, pa.list_(pa.int32())), pa.array(last)],
        ["id", "vector", "lists", "last"])


def _routed_schema(queries: DataFrame) -> str:
    name = queries.schema["id"].dataType.simpleString()
    return f"id {name}, vector array<double>, lists array<int>, last double"


def _deal(filed: DataFrame, posted: DataFrame, blocks: np.ndarray,
          parts: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """Give each candidate a block and each query a part of its list, and copy both so that
    every part of a list meets every block once."""
    def of_list(counts: np.ndarray):
        return F.element_at(F.array(*map(F.lit, counts.tolist())), F.col("list") + 1).cast("int")

    def own(counts: np.ndarray):
        return F.pmod(F.xxhash64("id"), of_list(counts)).cast("int")

    def every(counts: np.ndarray):
        count = of_list(counts)
        return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))

    columns = ["id", "vector", "list"]
    return (filed.select(*columns, own(blocks).alias("block"), every(parts).alias("part")),
            posted.select(*columns, "last", every(blocks).alias("block"), own(parts).alias("part")))


def _best_in_block(k: int, id_type):
    """The ``k`` best candidates of a block for each of its queries, but none below ``last``.

    Equal vectors are compared once and share the score, so ties are exact.  Different
    vectors that tie at the cut all stay until ids decide.  Products of whole
    matrices may round otherwise than the final scores, so all within rounding of the cut are scored."""
    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": np.array([], id_type), "id": np.array([], id_type),
                               "score": np.array([], float)})]
        if candidates.empty or queries.empty:
            return parts[0]
        candidates = candidates.sort_values("id")
        ids = candidates["id"].to_numpy()
        distinct, group = np.unique(np.stack(candidates["vector"].to_numpy()), axis=0,
                                    return_inverse=True)
        order = np.argsort(group, kind="stable")
        starts = np.searchsorted(group[order], np.arange(len(distinct) + 1))
        named = np.minimum(np.diff(starts), k + 1)
        longest = np.linalg.norm(distinct, axis=1).max()
        cut = max(0, len(distinct) - k - 1)
        for first in range(0, len(queries), 256):
            some = queries.iloc[first:first + 256]
            vectors, asked = np.stack(some["vector"].to_numpy()), some["id"].to_numpy()
            products = vectors @ distinct.T
            least = np.maximum(np.partition(products, cut, axis=1)[:, cut], some["last"].to_numpy())
            least -= 1e-12 * longest * np.linalg.norm(vectors, axis=1)
            query, near = np.nonzero(products >= least[:, None])
            score = np.concatenate([(distinct[near[i:i + 65536]] * vectors[query[i:i + 65536]]).sum(axis=1)
                                    for i in range(0, len(near) or 1, 65536)])
            # Every vector that is near enough stands for its first k + 1 ids.
            copies = named[near]
            pair = np.repeat(np.arange(len(near)), copies)
            place = np.arange(len(pair)) - np.repeat(np.cumsum(copies) - copies, copies)
            found = pd.DataFrame({"query": query[pair], "query_id": asked[query[pair]],
                                  "id": ids[order[starts[near[pair]] + place]], "score": score[pair]})
            found = found[found["id"] != found["query_id"]].sort_values(
                ["query", "score", "id"], ascending=[True, False, True])
            parts.append(found[found.groupby("query").cumcount() < k].drop(columns="query"))
        return pd.concat(parts)

    return search
