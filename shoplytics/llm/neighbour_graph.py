"""Approximate nearest neighbours with a pruned directed graph per shard.

Vectors are dealt into shards of about ``SHARD`` by hash. In a shard, greedy
searches through the graph so far propose neighbours for each vector. Pruning
then keeps an edge only if no kept one leads nearly as close, so edges point in
different directions and a search needs few steps. A query is answered by a
beam search in every shard, and exact distances decide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplytics.llm.tables import written

SHARD, DEGREE = 16_384, 24
#: Vectors that a search keeps in view, while a graph is built and for an answer.
BEAM, ANSWER_BEAM = 64, 160
#: How much closer a kept neighbour must be to a candidate than the vector itself is, to make the candidate's edge needless.
SLACK = 1.2
BLOCK = 512


class Graph:
    """Directed edges between vectors; row ``n`` of ``edges`` and the number ``n`` in a row mean no vector."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None) -> None:
        self.n = len(vectors)
        self.vectors = np.vstack((vectors, np.zeros((1, vectors.shape[1]), np.float32)))
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.entry = int(self._distances(vectors.mean(axis=0, keepdims=True), np.arange(self.n)[None]).argmin())
        self.edges = self._built() if edges is None else edges

    def _distances(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distances, up to a constant of each query; endless for no vector."""
        found = self.squares[ids] - 2 * np.matmul(self.vectors[ids], queries[:, :, None])[:, :, 0]
        return np.where(ids == self.n, np.inf, found)

    def search(self, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """The ``beam`` nearest vectors that a greedy search finds for each query, nearest first."""
        ids = np.full((len(queries), beam), self.n)
        ids[:, 0] = self.entry
        far = self._distances(queries, ids)
        opened = ids == self.n
        seen = np.zeros((len(queries), self.n + 1), bool)
        seen[:, self.entry] = True
        while len(active := np.flatnonzero(~opened.all(axis=1))):
            best = (~opened[active]).argmax(axis=1)
            opened[active, best] = True
            near = self.edges[ids[active, best]]
            near = np.where(seen[active[:, None], near], self.n, near)
            seen[active[:, None], near] = True
            every = np.hstack((far[active], self._distances(queries[active], near)))
            order = np.argsort(every, axis=1, kind="stable")[:, :beam]
            far[active] = np.take_along_axis(every, order, axis=1)
            ids[active] = np.take_along_axis(np.hstack((ids[active], near)), order, axis=1)
            opened[active] = np.take_along_axis(np.hstack((opened[active], near == self.n)), order, axis=1)
        return ids

    def pruned(self, points: np.ndarray, ids: np.ndarray, slack: float) -> np.ndarray:
        """At most ``DEGREE`` of the candidates ``ids`` for each of ``points``, near ones in different directions."""
        kept = np.full((len(points), DEGREE), self.n)
        for start in range(0, len(points), 256):
            p, c = points[start:start + 256], ids[start:start + 256]
            rows = np.arange(len(p))
            vectors, squares = self.vectors[c], self.squares[c]
            far = self._distances(self.vectors[p], c) + self.squares[p][:, None]
            between = squares[:, :, None] + squares[:, None, :] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
            far[(c == self.n) | (c == p[:, None])] = np.inf
            for k in range(DEGREE):
                best = far.argmin(axis=1)
                found = np.isfinite(far[rows, best])
                if not found.any():
                    break
                kept[start + rows[found], k] = c[rows, best][found]
                far[(slack * slack * between[rows, best] <= far) | (c == c[rows, best][:, None])] = np.inf
        return kept

    def _built(self) -> np.ndarray:
        draw = np.random.default_rng(5)
        room = 2 * DEGREE
        self.edges = np.full((self.n + 1, room), self.n)
        self.edges[:self.n, :DEGREE] = draw.integers(0, self.n, (self.n, DEGREE))
        for slack in (1.0, SLACK):
            order = draw.permutation(self.n)
            for points in (order[i:i + BLOCK] for i in range(0, self.n, BLOCK)):
                proposed = np.hstack((self.search(self.vectors[points]), self.edges[points]))
                self.edges[points] = self.n
                self.edges[points, :DEGREE] = self.pruned(points, proposed, slack)
                self._turn_back(points, slack)
        return self.edges

    def _turn_back(self, points: np.ndarray, slack: float) -> None:
        """Let the new neighbours of ``points`` point back; prune those that run out of room."""
        room = self.edges.shape[1]
        heads = self.edges[points, :DEGREE].ravel()
        order = np.argsort(heads, kind="stable")
        heads, tails = heads[order], np.repeat(points, DEGREE)[order]
        heads, tails = heads[heads < self.n], tails[heads < self.n]
        ends, first, counts = np.unique(heads, return_index=True, return_counts=True)
        back = np.full((len(ends), int(counts.max(initial=0))), self.n)
        back[np.repeat(np.arange(len(ends)), counts), np.arange(len(heads)) - np.repeat(first, counts)] = tails
        back[(back[:, :, None] == self.edges[ends][:, None, :]).any(axis=2)] = self.n
        every = np.sort(np.hstack((self.edges[ends], back)), axis=1)
        full = (every < self.n).sum(axis=1) > room
        self.edges[ends[~full]] = every[~full, :room]
        if full.any():
            self.edges[ends[full]] = self.n
            self.edges[ends[full], :DEGREE] = self.pruned(ends[full], every[full], slack)


def _usable(vector: Column) -> Column:
    """Vectors that aren't null, empty or zero, and have only finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0)


def _frame(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """The mean of a shard's vectors and how far from it they typically are."""
    vectors = vectors.astype(np.float64)
    centre = vectors.mean(axis=0)
    return centre, float(np.median(np.abs(vectors - centre).max(axis=1))) or 1.0


def _placed(vectors: np.ndarray, frame: tuple[np.ndarray, float]) -> np.ndarray:
    """Vectors seen from a shard's mean and at its scale, where single precision tells near from far."""
    return np.clip((vectors.astype(np.float64) - frame[0]) / frame[1], -1e15, 1e15).astype(np.float32)


def _build(parts: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(parts["vector"]).astype(np.float32)
    graph = Graph(_placed(vectors, _frame(vectors)))
    sizes = parts["ids"].map(len).to_numpy(np.int32)
    return pd.DataFrame({"dims": parts["dims"].iloc[:1], "shard": parts["shard"].iloc[:1], "vectors": [vectors.tobytes()],
                         "edges": [graph.edges.astype(np.int32).tobytes()], "sizes": [sizes.tobytes()],
                         "ids": [np.concatenate(parts["ids"].to_list()).astype(np.int64).tobytes()]})


def _search(k: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = [_nearest(row, k) for row in rows.itertuples()]
        return pd.concat(out, ignore_index=True)
    return run


def _nearest(row: tuple, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of one shard for a block of queries."""
    vectors = np.frombuffer(row.vectors, np.float32).reshape(-1, row.dims)
    frame = _frame(vectors)
    graph = Graph(_placed(vectors, frame), np.frombuffer(row.edges, np.int32).reshape(len(vectors) + 1, -1).astype(np.int64))
    ids, ends = np.frombuffer(row.ids, np.int64), np.cumsum(np.frombuffer(row.sizes, np.int32))
    queries = np.stack([q["vector"] for q in row.queries])
    found = []
    for q, near in zip(row.queries, graph.search(_placed(queries, frame), max(ANSWER_BEAM, 4 * k))):
        near = near[near < len(vectors)]
        far = np.sqrt(((vectors[near].astype(np.float64) - np.asarray(q["vector"], np.float64)) ** 2).sum(axis=1))
        members = [(d, i) for c, d in zip(near, far) for i in ids[ends[c - 1] if c else 0:ends[c]].tolist() if i != q["query_id"]]
        found += [(q["query_id"], i, d) for d, i in sorted(members)[:k]]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors found for every row that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` (Euclidean distance in double precision), nearest first and the
    smaller id first among equals; all others if there are fewer than ``k``.

    Every usable vector is in a graph. Null, empty and zero vectors, those with a
    null or a number that isn't finite, and rows without an id take no part.
    Vectors of different length are never compared. Equal vectors are one node,
    which names its ``k + 1`` smallest ids, as many as an answer can need. An id
    with several vectors answers with the nearest ones of them all. No usable
    vectors, no rows.

    Shards hold about ``SHARD`` vectors and queries come in blocks, so a task's
    memory doesn't grow with the table.
    """
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"),
                           F.coalesce(queries, F.lit(False)).alias("asks"))
            .where("vec_id is not null").where(_usable(F.col("vector"))))
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = written(rows.select("vector", "vec_id", rank.alias("rank")).where(F.col("rank") <= k + 1)
                    .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    shards = max(1, -(-nodes.count() // SHARD))
    dealt = nodes.withColumn("dims", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    graphs = written(dealt.groupBy("dims", "shard").applyInPandas(
        _build, "dims int, shard int, vectors binary, edges binary, sizes binary, ids binary"), "graphs")
    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").distinct()
    blocks = max(1, -(-asked.count() // BLOCK))
    asked = (asked.groupBy(F.size("vector").alias("dims"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("query_id", "vector")).alias("queries"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    found = (asked.join(graphs, ["dims", "shard"]).groupBy("dims", "shard", "block")
             .applyInPandas(_search(k), "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
