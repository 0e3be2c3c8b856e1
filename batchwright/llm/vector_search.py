"""Exact largest inner products by dual-tree search of cover trees.

Queries and data are indexed together, at two levels. Above, a bounded number of pivots
divides both into groups of near vectors with a centre and a covering radius. Every group of
queries first meets the data that promise most; after that it only meets groups of data whose
radius lets them beat the worst of its queries' best scores. Below, one task builds a cover
tree over each side of such a meeting and walks both together, leaving out pairs of nodes by the
same rule. The best of all meetings are then merged. Large groups are split into blocks of
bounded size, so a task's memory does not grow with the tables.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwright.llm.storage import stored

LEAF = 64
PIVOTS = 256  # groups of near vectors, at most, on either side


@dataclass
class Node:
    """Rows ``rows`` of a matrix, all within ``radius`` of ``centre``; a node without children is a leaf."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)
    worst: float = -np.inf


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A cover tree: children's centres are points of the node more than half its radius apart, and cover all of it."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own[0]
    away = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(rows, centre, float(away.max()) * (1 + 1e-9))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest, which, chosen = away.copy(), np.zeros(len(rows), np.int64), 0
    while nearest.max() > node.radius / 2:
        # The farthest point so far becomes the next centre, and takes the points that are nearer to it.
        chosen += 1
        distance = np.sqrt(((own - own[int(nearest.argmax())]) ** 2).sum(axis=1))
        closer = distance < nearest
        nearest[closer], which[closer] = distance[closer], chosen
        if chosen >= len(rows) // LEAF + 1:  # in many dimensions halving would take nearly every point
            break
    for i in range(chosen + 1):
        part = rows[which == i]
        if len(part):
            node.children.append(cover_tree(points, part) if len(part) < len(rows) else Node(part, centre, node.radius))
    return node


def largest_product(a: np.ndarray, a_radius: float, b: np.ndarray, b_radius: float) -> float:
    """No product of a point within ``a_radius`` of ``a`` and one within ``b_radius`` of ``b`` is larger."""
    product = float(a @ b) + b_radius * float(np.sqrt(a @ a)) + a_radius * (float(np.sqrt(b @ b)) + b_radius)
    return product + 1e-6 * abs(product) + 1e-3


class TopProducts:
    """The best ``k`` data rows of every query: largest product first, then smallest id.

    Rows whose product is below the query's value in ``least`` are left out.
    """

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray):
        self.queries, self.query_ids, self.data, self.ids, self.k, self.least = queries, query_ids, data, ids, k, least
        # Products of whole numbers below 2**53 are exact in floating point, where they are fastest.
        largest = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * queries.shape[1]
        self.kind = np.float64 if largest < 2 ** 53 else np.int64
        self.best: list[list[tuple]] = [[] for _ in queries]

    def search(self, group: Node, node: Node) -> None:
        """Walk all pairs below ``group`` and ``node`` that may still matter, most promising first."""
        order, group.worst = 0, float(self.least[group.rows].min())
        heap = [(-largest_product(group.centre, group.radius, node.centre, node.radius), order, group, node)]
        while heap:
            bound, _, group, node = heapq.heappop(heap)
            if -bound < group.worst:
                continue
            if not group.children and not node.children:
                self._compare(group, node)
                continue
            split_group = group.children and (not node.children or group.radius > node.radius)
            for a, b in ([(c, node) for c in group.children] if split_group else [(group, c) for c in node.children]):
                if split_group:
                    a.worst = max(a.worst, group.worst, float(self.least[a.rows].min()))
                bound = largest_product(a.centre, a.radius, b.centre, b.radius)
                if bound >= a.worst:
                    order += 1
                    heapq.heappush(heap, (-bound, order, a, b))

    def _compare(self, group: Node, node: Node) -> None:
        scores = self.queries[group.rows].astype(self.kind) @ self.data[node.rows].astype(self.kind).T
        ids = self.ids[node.rows]
        for q, row in zip(group.rows, scores):
            may = np.flatnonzero((row >= self._worst(q)) & (ids != self.query_ids[q]))
            if len(may):
                may = may[np.lexsort((ids[may], -row[may]))][:self.k]
                self.best[q] = sorted(self.best[q] + [(int(row[i]), int(ids[i])) for i in may], key=lambda x: (-x[0], x[1]))[:self.k]
        group.worst = min(self._worst(q) for q in group.rows)

    def _worst(self, q: int) -> float:
        """What a product must reach to be among the best of query ``q``."""
        best = self.best[q]
        return max(self.least[q], best[-1][0]) if len(best) == self.k else self.least[q]


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(id, vector): components times ``scale``, rounded down; rows with a null id or vector, or a null or non-finite component, left out."""
    x = F.col("vector")
    usable = x.isNotNull() & F.col("id").isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    doubles = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return doubles.where(usable).select("id", F.transform("vector", lambda v: F.floor(v * scale)).alias("vector"))


def _matrix(vectors: pd.Series | list, width: int = 0) -> np.ndarray:
    """Vectors as rows of one matrix, the shorter ones ended by zeros."""
    width = max([width, *map(len, vectors)])
    return np.array([np.pad(np.asarray(v, np.int64), (0, width - len(v))) for v in vectors]).reshape(len(vectors), width)


def _far_apart(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` distinct points, each the farthest from those before it."""
    chosen, away = [0], ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < n and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]


class Groups:
    """Rows of ``id`` and ``vector`` divided by the nearest of a bounded number of pivots.

    ``rows`` has the columns ``group`` and ``row``, a number that deals a group's rows evenly into its ``blocks``.
    """

    def __init__(self, vectors: DataFrame, block: int):
        n = min(PIVOTS, -(-vectors.count() // block))
        sample = vectors.orderBy(F.xxhash64("id"), "id", "vector").limit(8 * n).collect() if n else []
        self.pivots = _far_apart(_matrix([r["vector"] for r in sample]), n) if sample else np.zeros((1, 1), np.int64)
        pivots = self.pivots

        def nearest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                own = _matrix(part["vector"], pivots.shape[1]).astype(float)
                centres = np.pad(pivots, ((0, 0), (0, own.shape[1] - pivots.shape[1]))).astype(float)
                group = ((centres ** 2).sum(axis=1) - 2 * own @ centres.T).argmin(axis=1)
                yield part.assign(group=group, away=np.sqrt(((own - centres[group]) ** 2).sum(axis=1)))

        placed = vectors.mapInPandas(nearest, "id long, vector array<long>, group long, away double")
        self.rows = stored(placed.withColumn("row", F.monotonically_increasing_id()), "grouped-vectors")
        sizes = self.rows.groupBy("group").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()
        self.blocks = {r["group"]: -(-r["n"] // block) for r in sizes}
        self.radius = {r["group"]: r["radius"] * (1 + 1e-9) for r in sizes}

    def largest_product(self, group: int, other: Groups, its: int) -> float:
        a, b = _matrix([self.pivots[group], other.pivots[its]]).astype(float)
        return largest_product(a, self.radius[group], b, other.radius[its])


def _meetings(asked: Groups, given: Groups, pairs: list[tuple[int, int, int, int]], least: DataFrame | None, k: int) -> DataFrame:
    """(query_id, score, vec_id): the best of every meeting in ``pairs`` (group of queries, group of data, its first block, its last block)."""
    met = [(q, d, asked.blocks[q], given.blocks[d], first, last) for q, d, first, last in pairs]

    def meeting(side: Groups, name: str) -> DataFrame:
        table = side.rows.sparkSession.createDataFrame(met, "q long, d long, q_blocks long, d_blocks long, first long, last long")
        return side.rows.withColumnRenamed("group", name).join(F.broadcast(table), name)  # at most the square of PIVOTS rows

    data = meeting(given, "d").withColumn("j", F.pmod("row", "d_blocks")).where("j BETWEEN first AND last").select(
        "id", "vector", "q", "d", "j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("q_blocks") - 1)).alias("i"))
    queries = meeting(asked, "q")
    queries = queries.withColumn("least", F.lit(None).cast("long")) if least is None else queries.join(least, "id", "left")
    queries = queries.select(
        "id", "vector", "least", "q", "d", F.explode(F.sequence("first", "last")).alias("j"), F.pmod("row", "q_blocks").alias("i"))

    def search(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(given):
            x = _matrix(asked["vector"], given["vector"].map(len).max())
            y = _matrix(given["vector"], x.shape[1])
            least = np.nextafter(asked["least"].astype(float).fillna(-np.inf).to_numpy(), -np.inf)  # never above the whole number
            top = TopProducts(x, asked["id"].to_numpy(), y, given["id"].to_numpy(), k, least)
            top.search(cover_tree(x.astype(float)), cover_tree(y.astype(float)))
            found = [(q, score, other) for q, best in zip(asked["id"], top.best) for score, other in best]
        return pd.DataFrame(found, columns=["query_id", "score", "vec_id"]).astype("int64")

    keys = ["q", "d", "i", "j"]
    return queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(search, "query_id long, score long, vec_id long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    by = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by)).where(F.col("rank") <= k)


def top_inner_products(rows: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
                       scale: int = 256, data_block: int = 16384, query_block: int = 2048) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the ``k`` other rows of largest inner product.

    Vectors are multiplied by ``scale`` and rounded down first, and scores are exact whole
    numbers (of 64 bits). Ties go to the smaller id. Rows with a null id, a null vector or a
    null or non-finite component take no part, and vectors of unequal length are compared
    as if the shorter ended in zeros. Rows that repeat an id are each a candidate, but for that id's
    own query, which is asked once for each of its distinct vectors. With fewer than ``k`` candidates
    all are returned; without queries there are no rows.
    """
    given = Groups(whole_vectors(rows, id_column, vector_column, scale), data_block)
    asked = Groups(whole_vectors(rows.where(is_query), id_column, vector_column, scale).distinct(), query_block)
    bounds = {q: {d: asked.largest_product(q, given, d) for d in given.blocks} for q in asked.blocks}
    promising = {q: max(of, key=of.get) for q, of in bounds.items()}
    first = stored(_ranked(_meetings(asked, given, [(q, d, 0, 0) for q, d in promising.items()], None, k), k), "first-products")

    least = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    worst = asked.rows.join(least, "id", "left").groupBy("group").agg(
        F.when(F.count("*") == F.count("least"), F.min("least")).alias("least")).where("least IS NOT NULL")
    worst = {r["group"]: r["least"] for r in worst.collect()}
    pairs = [(q, d, int(d == promising[q]), given.blocks[d] - 1) for q, of in bounds.items() for d, bound in of.items()
             if bound >= worst.get(q, -np.inf)]
    others = _meetings(asked, given, [p for p in pairs if p[2] <= p[3]], least, k)
    return _ranked(first.drop("rank").unionByName(others), k).select("query_id", "rank", "vec_id", "score")
