"""Approximate nearest neighbours with one navigable small-world graph per shard."""

from __future__ import annotations

import heapq
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.vectors import usable_vectors
from shelfwise.session import stage

SHARD_ROWS = 8192
#: A task searches one graph for about so many queries.
QUERY_ROWS = 8192
GRAPH = "shard long, size int, vectors binary, ids array<array<long>>, links array<binary>, entry int"
FOUND = "query_id long, vec_id long, score double"


class SmallWorldGraph:
    """A hierarchical navigable small-world graph over unit-length rows, nearest by inner product.

    Each layer keeps its links in one flat array with a row of neighbour
    numbers per vector, -1 where there is none. Upper layers hold ever fewer
    vectors and lead a search quickly to the right region of the bottom layer.
    """

    def __init__(self, vectors: np.ndarray, links: int = 16, effort: int = 96, seed: int = 11) -> None:
        self.vectors, self.links, self.effort = vectors, links, effort
        draws = np.random.default_rng(seed).random(len(vectors))
        self.top_of = np.minimum((-np.log(1 - draws) / math.log(links)).astype(int), 12)
        self.layers = [np.full((len(vectors), links * (2 if layer == 0 else 1)), -1, np.int32)
                       for layer in range(int(self.top_of.max()) + 1)]
        self.seen = np.zeros(len(vectors), np.int32)
        self.stamp, self.entry = 0, 0
        for node in range(1, len(vectors)):
            self._insert(node)

    @classmethod
    def stored(cls, vectors: np.ndarray, links: list[bytes], entry: int) -> SmallWorldGraph:
        """A finished graph for searching, from the flat link arrays of its layers."""
        graph = cls.__new__(cls)
        graph.vectors, graph.entry, graph.stamp = vectors, entry, 0
        graph.seen = np.zeros(len(vectors), np.int32)
        graph.layers = [np.frombuffer(layer, np.int32).reshape(len(vectors), -1) for layer in links]
        return graph

    def _near(self, query: np.ndarray, entries: list[tuple[float, int]], layer: int, effort: int) -> list:
        """The best `effort` vectors that a best-first walk from the entries finds: (score, node), nearest first."""
        self.stamp += 1
        seen, stamp, links = self.seen, self.stamp, self.layers[layer]
        ahead, best = [(-score, node) for score, node in entries], list(entries)
        for _, node in entries:
            seen[node] = stamp
        heapq.heapify(ahead)
        heapq.heapify(best)
        while ahead:
            score, node = heapq.heappop(ahead)
            if len(best) >= effort and -score < best[0][0]:
                break
            others = links[node]
            others = others[others >= 0]
            others = others[seen[others] != stamp]
            if not len(others):
                continue
            seen[others] = stamp
            scores = self.vectors[others] @ query
            if len(best) >= effort:
                keep = scores > best[0][0]
                others, scores = others[keep], scores[keep]
            for found in zip(scores.tolist(), others.tolist()):
                if len(best) < effort:
                    heapq.heappush(best, found)
                elif found[0] > best[0][0]:
                    heapq.heapreplace(best, found)
                else:
                    continue
                heapq.heappush(ahead, (-found[0], found[1]))
        return sorted(best, reverse=True)

    def _spread(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """Up to `most` neighbours, nearest first, none closer to a chosen one than to the vector itself."""
        nodes = [node for _, node in near]
        between = self.vectors[nodes] @ self.vectors[nodes].T
        chosen, closest = [], np.full(len(nodes), -np.inf)
        for i, (score, _) in enumerate(near):
            if score >= closest[i]:
                chosen.append(i)
                if len(chosen) == most:
                    break
                np.maximum(closest, between[i], out=closest)
        taken = set(chosen)
        rest = (i for i in range(len(nodes)) if i not in taken)
        chosen += [i for i, _ in zip(rest, range(most // 2 - len(chosen)))]
        return [nodes[i] for i in chosen]

    def _insert(self, node: int) -> None:
        vector, top = self.vectors[node], int(self.top_of[node])
        near = [(float(self.vectors[self.entry] @ vector), self.entry)]
        highest = int(self.top_of[self.entry])
        for layer in range(highest, top, -1):
            near = self._near(vector, near[:1], layer, 1)
        for layer in range(min(top, highest), -1, -1):
            near = self._near(vector, near, layer, self.effort)
            links = self.layers[layer]
            chosen = self._spread(near, self.links)
            links[node, :len(chosen)] = chosen
            for other in chosen:
                free = np.flatnonzero(links[other] < 0)
                if len(free):
                    links[other, free[0]] = node
                else:
                    known = [*links[other].tolist(), node]
                    scores = (self.vectors[known] @ self.vectors[other]).tolist()
                    kept = self._spread(sorted(zip(scores, known), reverse=True), links.shape[1])
                    links[other] = -1
                    links[other, :len(kept)] = kept
        if top > highest:
            self.entry = node

    def search(self, query: np.ndarray, effort: int) -> list[int]:
        """Numbers of about the `effort` vectors with the largest inner product."""
        near = [(float(self.vectors[self.entry] @ query), self.entry)]
        for layer in range(len(self.layers) - 1, 0, -1):
            near = self._near(query, near, layer, 1)
        return [node for _, node in self._near(query, near, 0, effort)]


def _on_sphere(vectors: np.ndarray) -> np.ndarray:
    """Lift vectors to equal length by one more component, which leaves inner products with queries in order."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    lifted = np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]])
    return (lifted / math.sqrt(squares.max())).astype(np.float32)


def nearest_neighbours(table: DataFrame, queries: DataFrame, count: int = 20, effort: int = 128,
                       shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The `count` rows of `table` with the largest inner product for each query, found approximately.

    Both tables need vec_id and embedding; other columns are ignored. Vectors
    that are null, zero or hold null or non-finite components take no part; a
    query is compared only with vectors of its own length. A row is no
    neighbour of the query with its own vec_id. Equal scores go to the smaller
    vec_id. Repeated rows count once; if a vec_id has several vectors, its
    nearest one counts. Empty tables give an empty result.

    Equal vectors enter the graph once, with the smallest ids that could be in
    an answer, so a vector with very many copies costs no more than another.
    Vectors are dealt out by hash to shards of about `shard_rows`, whose graphs
    are written once as flat arrays. Each task then searches one graph for a
    block of about `query_rows` queries and rescores what it finds in double
    precision, and the answers of all shards are merged.

    Returns query_id, rank (from 1), vec_id, score.
    """
    same = Window.partitionBy("vector").orderBy("id")
    distinct = (usable_vectors(table).distinct().withColumn("copy", F.row_number().over(same))
                .filter(F.col("copy") <= count + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = max(1, math.ceil(table.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / query_rows))

    def build(rows):
        import pandas as pd

        graphs = []
        for size, own in rows.groupby(rows["vector"].map(len)):
            exact = np.array(own["vector"].tolist(), np.float64)
            graph = SmallWorldGraph(_on_sphere(exact))
            graphs.append((rows["shard"].iloc[0], size, exact.tobytes(), own["ids"].tolist(),
                           [layer.tobytes() for layer in graph.layers], graph.entry))
        return pd.DataFrame(graphs, columns=["shard", "size", "vectors", "ids", "links", "entry"])

    def search(graphs, asked):
        import pandas as pd

        out = {"query_id": [], "vec_id": [], "score": []}
        sizes = asked["vector"].map(len)
        for stored in graphs.itertuples():
            rows = asked[sizes == stored.size]
            if rows.empty:
                continue
            exact = np.frombuffer(stored.vectors).reshape(-1, stored.size)
            graph = SmallWorldGraph.stored(_on_sphere(exact), stored.links, stored.entry)
            for query_id, vector in zip(rows["id"], rows["vector"]):
                vector = np.asarray(vector, np.float64)
                lifted = np.append(vector / np.linalg.norm(vector), 0).astype(np.float32)
                found = graph.search(lifted, max(effort, count + 1))
                scores = exact[found] @ vector
                best: dict[int, float] = {}
                for score, vec_id in sorted((-score, vec_id) for score, node in zip(scores.tolist(), found)
                                            for vec_id in stored.ids[node] if vec_id != query_id):
                    best.setdefault(vec_id, -score)
                nearest = list(best.items())[:count]
                out["query_id"] += [query_id] * len(nearest)
                out["vec_id"] += [vec_id for vec_id, _ in nearest]
                out["score"] += [score for _, score in nearest]
        return pd.DataFrame(out)

    def each(number: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    graphs = stage(dealt.groupBy("shard").applyInPandas(build, GRAPH), "vector-graphs").withColumn("block", each(blocks))
    asked = (usable_vectors(queries).distinct().withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
             .withColumn("shard", each(shards)))
    found = graphs.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
