"""Finds rows of another label that are nearly as close to an anchor as its nearest rows of the same label."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import stage

#: A task compares about so many anchors with about so many candidates.
ANCHORS, CANDIDATES = 1024, 8192
#: Dimensions read before the bounds are tested again.
STEP = 8


class Shard:
    """Candidates stored by dimension, so that a scan reads one dimension of all of them at a time.

    Rows are in order of their ids.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.columns = np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, still_open: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The candidates that may matter for an anchor, with their exact inner products.

        Dimensions come in descending magnitude of the anchor, so that partial
        products soon tell candidates apart. What the remaining dimensions can
        still add lies between two sums over the shard's least and greatest
        components. `still_open` gets the lowest and highest possible score of
        every candidate left and says which to keep.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor[order] * self.low[order], anchor[order] * self.high[order]])
        least, most = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(rows), np.int64)
        for at in range(0, len(order), STEP):
            read = order[at:at + STEP]
            part = self.columns[read] if len(rows) == len(self.ids) else self.columns[np.ix_(read, rows)]
            scores += anchor[read] @ part
            done = min(at + STEP, len(order))
            keep = still_open(rows, scores + least[done], scores + most[done])
            if not keep.all():
                rows, scores = rows[keep], scores[keep]
            if not len(rows):
                break
        return rows, scores


def nearest(shard: Shard, anchor: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` candidates with the highest scores, ties by smaller id: rows and scores, best first."""
    def still_open(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if len(rows) <= count:
            return np.ones(len(rows), bool)
        return high >= np.partition(low, -count)[-count]

    rows, scores = shard.scan(anchor, rows, still_open)
    order = np.lexsort((rows, -scores))[:count]
    return rows[order], scores[order]


def within(shard: Shard, anchor: np.ndarray, rows: np.ndarray, windows: np.ndarray, count: int) -> list[tuple]:
    """For each window of scores (least, greatest) the `count` best candidates in it: rows and scores."""
    def still_open(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(rows), bool)
        for least, greatest in windows:
            may = (high >= least) & (low <= greatest)
            sure = low[(low >= least) & (high <= greatest)]
            if len(sure) >= count:  # with so many sure of a place, lower ones are out
                may &= high >= np.partition(sure, -count)[-count]
            keep |= may
        return keep

    rows, scores = shard.scan(anchor, rows, still_open)
    found = []
    for least, greatest in windows:
        inside = np.flatnonzero((scores >= least) & (scores <= greatest))
        inside = inside[np.lexsort((rows[inside], -scores[inside]))[:count]]
        found.append((rows[inside], scores[inside]))
    return found


def whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector of whole numbers, floor(scale * x), of the rows that can take part."""
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           F.col("embedding").cast("array<double>").alias("vector"))
              .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~broken))
    whole = F.struct("label", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    return usable.groupBy("vec_id").agg(F.min(whole).alias("row")).select("vec_id", "row.*")


def _against_all(rows: DataFrame, anchors: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """Apply `compare` to every block of anchors with every shard of candidates of the same length.

    Blocks and shards are dealt by hash and bounded in size, so no task holds
    more than one of each.
    """
    shards = max(1, math.ceil(rows.count() / CANDIDATES))
    blocks = max(1, math.ceil(anchors.count() / ANCHORS))

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        every = F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))
        return (table.withColumn("size", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .withColumn(other, F.explode(every)))

    key = ["size", "shard", "block"]
    return (dealt(anchors, "block", blocks, "shard", shards).groupBy(*key)
            .cogroup(dealt(rows, "shard", shards, "block", blocks).groupBy(*key)).applyInArrow(compare, schema))


def _matrix(table) -> np.ndarray:
    """The vectors of a group, all of one length."""
    vectors = table["vector"].combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _as_table(rows: list[tuple], schema: str):
    """An Arrow table of 64-bit columns."""
    import pyarrow as pa

    names = [column.split()[0] for column in schema.split(", ")]
    return pa.table({name: pa.array([row[i] for row in rows], pa.int64()) for i, name in enumerate(names)})


def _best(found: DataFrame, key: list[str], score: str, other: str, count: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_negatives(table: DataFrame, anchors: Column | str, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Needs vec_id, label and embedding; other columns are ignored. Rows with a
    null vec_id, label or vector, an empty vector, or a null or non-finite
    component take no part, and vectors are compared only with those of the same
    length. Of rows that share a vec_id, the one with the smallest label and
    vector counts. Components are rounded down to whole multiples of 1 / scale,
    so scores are whole numbers: the inner products of the scaled vectors, which
    must fit 64 bits. Equal scores go by smaller vec_id. An empty table gives an
    empty result.

    `anchors` is a condition on vec_id and label. An anchor's positives are its
    `positives` best other rows of the same label. For each of them, the
    negatives are the best rows of other labels whose score is least_percent to
    most_percent of the positive's.

    Anchors are compared with all rows in two scans: the first finds the
    positives, the second the rows in the windows that these set.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.
    """
    def find_positives(chosen, candidates):
        out = []
        if len(chosen) and len(candidates):
            shard = Shard(candidates["vec_id"].to_numpy(), candidates["label"].to_numpy(), _matrix(candidates))
            of_label = {label: np.flatnonzero(shard.labels == label) for label in np.unique(shard.labels).tolist()}
            for anchor, label, vector in zip(chosen["vec_id"].to_pylist(), chosen["label"].to_pylist(), _matrix(chosen)):
                rows = of_label.get(label, np.empty(0, np.int64))
                rows, scores = nearest(shard, vector, rows[shard.ids[rows] != anchor], positives)
                out += [(anchor, other, score) for other, score in zip(shard.ids[rows], scores)]
        return _as_table(out, positive_schema)

    def find_negatives(chosen, candidates):
        out = []
        if len(chosen) and len(candidates):
            shard = Shard(candidates["vec_id"].to_numpy(), candidates["label"].to_numpy(), _matrix(candidates))
            others = {label: np.flatnonzero(shard.labels != label) for label in chosen["label"].unique().to_pylist()}
            for anchor, label, vector, pairs in zip(chosen["vec_id"].to_pylist(), chosen["label"].to_pylist(),
                                                    _matrix(chosen), chosen["pairs"].to_pylist()):
                scores = np.array([pair["positive_score"] for pair in pairs], np.int64)
                windows = np.stack([-(-scores * least_percent // 100), scores * most_percent // 100], axis=1)
                for pair, (rows, found) in zip(pairs, within(shard, vector, others[label], windows, negatives)):
                    out += [(anchor, pair["positive_id"], pair["positive_score"], other, score)
                            for other, score in zip(shard.ids[rows], found)]
        return _as_table(out, negative_schema)

    positive_schema = "anchor_id long, positive_id long, positive_score long"
    negative_schema = positive_schema + ", negative_id long, negative_score long"
    rows = stage(whole_vectors(table, scale), "negative-vectors")
    chosen = rows.filter(anchors)
    near = _best(_against_all(rows, chosen, find_positives, positive_schema),
                 ["anchor_id"], "positive_score", "positive_id", positives)
    pairs = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("pairs"))
    chosen = stage(chosen.join(pairs.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "negative-anchors")
    found = _best(_against_all(rows, chosen, find_negatives, negative_schema),
                  ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
