"""Nearest neighbours by small-world graphs, one for each shard of the vectors.

A shard's graph has layers: every vector is in the lowest, and each layer above
holds a random part of the one below.  A search goes down from the top, taking
the best place found as the start in the next layer.  Links are flat arrays of
positions.  Many searches run side by side as array operations, and the graph
is built by the same searches.  Every query visits every shard; the results are
merged by exact distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionbars.llm.text import saved
from sessionbars.session import read_table

SHARD_VECTORS = 8192
#: Links of a vector, places kept during a search, and searches side by side.
LINKS, BEAM, TOGETHER = 24, 96, 256
QUERY_BLOCK = 4096
NEAREST = 10


def _squared(vectors: np.ndarray, at: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances of each query to its own row of places."""
    near = vectors[at]
    return np.einsum("qkd,qkd->qk", near, near) - 2 * np.einsum("qkd,qd->qk", near, queries) + (queries**2).sum(axis=1)[:, None]


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int, at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest places found from ``start`` (one row for each query), nearest first; -1 where there are fewer."""
    n = len(queries)
    rows = np.arange(n)[:, None]
    seen = np.full((n, len(vectors)), -1, np.int32)
    seen[rows, start] = np.arange(start.shape[1])
    at = np.where(seen[rows, start] == np.arange(start.shape[1]), start, -1)
    distance = np.where(at >= 0, _squared(vectors, at, queries), np.inf)
    open_ = at >= 0
    while True:
        left = np.where(open_, distance, np.inf)
        take = np.argpartition(left, min(at_once, left.shape[1] - 1), axis=1)[:, :at_once]
        useful = np.isfinite(left[rows, take])
        if not useful.any():
            break
        open_[rows, take] = False
        more = np.where(useful[:, :, None], links[at[rows, take]], -1).reshape(n, -1)
        new = (more >= 0) & (seen[rows, more] < 0)
        order = np.broadcast_to(np.arange(more.shape[1], dtype=np.int32), more.shape)
        r, c = np.nonzero(new)
        seen[r, more[r, c]] = order[r, c]
        new[r, c] = seen[r, more[r, c]] == order[r, c]
        found = np.where(new, _squared(vectors, more, queries), np.inf)
        at = np.concatenate([at, np.where(new, more, -1)], axis=1)
        distance = np.concatenate([distance, found], axis=1)
        open_ = np.concatenate([open_, new], axis=1)
        if at.shape[1] > beam:
            best = np.argpartition(distance, beam - 1, axis=1)[:, :beam]
            at, distance, open_ = at[rows, best], distance[rows, best], open_[rows, best]
    best = np.argsort(distance, axis=1, kind="stable")
    return at[rows, best], distance[rows, best]


def _chosen(vectors: np.ndarray, of: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row of ``near`` as links: first those nearer to ``of`` than to a link taken before, then the nearest others."""
    distance = np.where(near >= 0, _squared(vectors, near, vectors[of]), np.inf)
    order = np.argsort(distance, axis=1, kind="stable")[:, : 3 * most]
    rows = np.arange(len(of))[:, None]
    near, distance = near[rows, order], distance[rows, order]
    points = vectors[near]
    length = np.einsum("qkd,qkd->qk", points, points)
    between = length[:, :, None] + length[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    taken = np.zeros(near.shape, bool)
    for k in range(near.shape[1]):
        blocked = (taken & (between[:, k, :] < distance[:, k, None])).any(axis=1)
        taken[:, k] = np.isfinite(distance[:, k]) & ~blocked & (taken.sum(axis=1) < most)
    order = np.argsort(~taken, axis=1, kind="stable")[:, :most]
    out = np.full((len(of), most), -1, np.int32)
    out[:, : order.shape[1]] = np.where(np.isfinite(distance[rows, order]), near[rows, order], -1)
    return out


class Graph:
    """Layers of links over the vectors of one shard; layer k holds the first ``sizes[k]`` vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.sizes = [len(vectors)]
        while self.sizes[-1] > TOGETHER:
            self.sizes.append(self.sizes[-1] // 16 + 1)
        self.links = [np.full((n, LINKS if k else 2 * LINKS), -1, np.int32) for k, n in enumerate(self.sizes)]
        for layer in range(len(self.sizes) - 1, -1, -1):
            self._build(layer)

    def _build(self, layer: int) -> None:
        size, links = self.sizes[layer], self.links[layer]
        for a in range(0, size, TOGETHER):
            own = np.arange(a, min(a + TOGETHER, size))
            near = np.tile(own, (len(own), 1))
            near[np.arange(len(own)), np.arange(len(own))] = -1
            if a:
                start = self._start(self.vectors[own], layer)
                start = np.where(start < a, start, 0)
                near = np.concatenate([walk(self.vectors[:a], links[:a], self.vectors[own], start, BEAM)[0], near], axis=1)
            some = links.shape[1] // 2  # the rest is for links from later vectors
            links[own, :some] = _chosen(self.vectors, own, near, some)
            # Links go both ways; a vector with too many keeps the most useful.
            source, place = np.nonzero(links[own] >= 0)
            target, source = links[own][source, place], own[source]
            order = np.argsort(target, kind="stable")
            target, source = target[order], source[order]
            to, first, count = np.unique(target, return_index=True, return_counts=True)
            incoming = np.full((len(to), count.max(initial=0)), -1, np.int32)
            row = np.repeat(np.arange(len(to)), count)
            incoming[row, np.arange(len(target)) - first[row]] = source
            repeated = (incoming[:, :, None] == links[to][:, None, :]).any(axis=2)
            links[to] = _chosen(self.vectors, to, np.concatenate([links[to], np.where(repeated, -1, incoming)], axis=1), links.shape[1])

    def _start(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """A few good places to enter a layer, from the layers above."""
        start = np.zeros((len(queries), 1), np.int64)
        for above in range(len(self.sizes) - 1, layer, -1):
            found, _ = walk(self.vectors[: self.sizes[above]], self.links[above], queries, start, 8)
            start = np.where(found >= 0, found, 0)
        return start

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        return walk(self.vectors, self.links[0], queries, self._start(queries, 0), beam)[0]


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows whose vector is neither null, empty nor zero and has only finite numbers."""
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).filter(F.col("vec_id").isNotNull() & good)


def build_index(vectors: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """A graph for each shard: rows (width, shard, ids, vectors, links), written to the shared folder.

    Equal vectors are one place in a graph.  It keeps their ``nearest`` + 1
    smallest ids: all have the same distance to any query, so no others can be
    in a result.
    """
    good = usable(vectors).distinct()
    ranked = good.withColumn("_k", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).filter(F.col("_k") <= nearest + 1)
    places = saved(ranked.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    shards = places.count() // SHARD_VECTORS + 1
    dealt = places.select(F.size("vector").alias("width"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "vector", "ids")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ids", key=lambda ids: ids.str[0].map(lambda i: (i * 0x9E3779B97F4A7C15) % 2**64))  # at random, but always the same
        graph = Graph(np.stack(rows["vector"].to_list()))
        return pd.DataFrame({"width": rows["width"].iloc[:1], "shard": rows["shard"].iloc[:1], "ids": [rows["ids"].to_list()], "vectors": [graph.vectors.tobytes()], "links": [[x.tobytes() for x in graph.links]]})

    return saved(dealt.groupBy("width", "shard").applyInPandas(build, "width int, shard int, ids array<array<long>>, vectors binary, links array<binary>"), "graphs")


def search_index(index: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score) of the nearest vectors found for each query, without the query's own row.

    ``score`` is the Euclidean distance, ties go to the smaller vec_id.  Queries
    without a usable vector have no rows.  Only vectors of a query's width count.
    """
    asked = usable(queries).select(F.size("vector").alias("width"), F.col("vec_id").alias("query_id"), "vector")
    blocks = asked.count() // QUERY_BLOCK + 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    shards = index.select(F.col("width").alias("of"), F.col("shard").alias("to"))
    to = asked.join(shards, asked["width"] == shards["of"]).select("of", "to", F.col("block").alias("part"), "query_id", "vector").groupBy("of", "to", "part")
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(int(blocks) - 1)))).groupBy("width", "shard", "block")

    def search(graphs: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(graphs) and len(asked):
            row = graphs.iloc[0]
            graph = Graph.__new__(Graph)
            graph.vectors = np.frombuffer(row["vectors"]).reshape(-1, row["width"])
            graph.links = [np.frombuffer(x, np.int32).reshape(-1, LINKS if k else 2 * LINKS) for k, x in enumerate(row["links"])]
            graph.sizes = [len(x) for x in graph.links]
            for a in range(0, len(asked), TOGETHER):
                some = asked.iloc[a : a + TOGETHER]
                queries = np.stack(some["vector"].to_list())
                for query_id, query, places in zip(some["query_id"], queries, graph.search(queries, BEAM)):
                    places = places[places >= 0]
                    exact = np.sqrt(((graph.vectors[places] - query) ** 2).sum(axis=1))
                    near = sorted((score, i) for score, place in zip(exact.tolist(), places.tolist()) for i in row["ids"][place] if i != query_id)[:nearest]
                    found += [(query_id, i, score) for score, i in near]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    near = graphs.cogroup(to).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.distinct().withColumn("rank", rank).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.filter("vec_id % 100 = 0"))
