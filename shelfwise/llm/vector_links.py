"""Near-duplicate embeddings, found among vectors with the same code of random bits in one of several passes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.vectors import usable_vectors
from shelfwise.plans.components import connected_components
from shelfwise.session import stage

KEY_BITS = 62
#: Rows that are compared with others at once.
BLOCK = 256
#: A group of more rows than this is dealt to several tasks.
SHARE = 2048
#: Sending a row through one more pass costs about as much as comparing it with so many others.
ROW_COST = 512
#: About so many rows show how crowded the groups are.
SAMPLE = 20_000
CELL = ["size", "pass", "code", "low", "high"]


def passes_needed(bits: int, cosine: float, recall: float) -> float:
    """How many passes give a pair at the threshold the same code at least once, with the wanted probability.

    Two vectors at an angle a get the same random bit with probability
    1 - a / pi, wherever the other vectors lie.
    """
    together = (1 - math.acos(cosine) / math.pi) ** bits
    if together > recall:
        return 1
    return math.ceil(math.log(1 - recall) / math.log1p(-together)) if together else math.inf


def code_bits(keys: np.ndarray, rows: int, cosine: float, recall: float) -> int:
    """The length of code with the least work, for a table of so many rows whose keys are spread like these.

    Short codes need few passes but leave many rows to compare, above all
    where vectors crowd. The recall is the same for every length.
    """
    def work(bits: int) -> float:
        same = np.unique(keys >> (KEY_BITS - bits), return_counts=True)[1]
        others = rows * (same * (same - 1)).sum() / max(1, len(keys) * (len(keys) - 1))
        return passes_needed(bits, cosine, recall) * (others / 2 + ROW_COST)

    return min(range(KEY_BITS + 1), key=work)


def _codes(vectors: np.ndarray, number: int, bits: int) -> np.ndarray:
    """A code per vector: the signs of its products with this pass's random directions, as bits."""
    directions = np.random.default_rng([number, vectors.shape[1]]).standard_normal((vectors.shape[1], bits))
    return (vectors @ directions > 0) @ (1 << np.arange(bits - 1, -1, -1, dtype=np.int64))


def _matrix(vectors) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _by_size(batches: Iterator) -> Iterator:
    """Ids, vectors and their matrix, for the vectors of each length in a batch."""
    import pyarrow.compute as pc

    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            same = batch.take(np.flatnonzero(sizes == size))
            yield same.column("id"), same.column("vector"), _matrix(same.column("vector"))


def _linked(units: np.ndarray, first: int, cosine: float) -> Iterator:
    """Places of linked rows: the first rows against the others, or all against each other if there are no others."""
    within = first == len(units)
    for at in range(0, first, BLOCK):
        start = at if within else first
        close = units[at:min(at + BLOCK, first)] @ units[start:].T >= cosine
        rows, others = np.nonzero(np.triu(close, 1) if within else close)
        yield at + rows, start + others


def link_vectors(table: DataFrame, cosine: float = 0.95, recall: float = 0.999) -> DataFrame:
    """Link vectors whose cosine reaches the threshold, and name the group that links connect.

    Needs vec_id and embedding; other columns are ignored. Vectors that are
    null, zero or hold null or non-finite components, and vectors of different
    lengths, link with nothing. Repeated vectors are merged first and count as
    links of each other. Repeated rows are returned as often as they occur. An
    empty table gives an empty result.

    Every pass gives each vector a code of random sign bits and compares all
    vectors with the same code in double precision; `recall` is the chance for
    a pair right at the threshold to be found in one of the passes, however
    crowded its surroundings are. Closer pairs are surer.

    Returns vec_id, n_links, component_id (smallest vec_id of the group) and
    kept (whether the row is the group's smallest).
    """
    vectors = stage(usable_vectors(table).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                    "vector-classes")
    rows = vectors.count()

    def sampled(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for _, _, matrix in _by_size(batches):
            yield pa.RecordBatch.from_pydict({"key": _codes(matrix, 0, KEY_BITS)})

    sample = vectors.filter(F.pmod(F.xxhash64("id"), F.lit(rows // SAMPLE + 1)) == 0).select("id", "vector")
    keys = np.array([row.key for row in sample.mapInArrow(sampled, "key long").collect()], np.int64)
    bits = code_bits(keys, rows, cosine, recall)
    passes = passes_needed(bits, cosine, recall)

    def counted(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for _, _, matrix in _by_size(batches):
            for number in range(passes):
                codes, counts = np.unique(_codes(matrix, number, bits), return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "size": np.full(len(codes), matrix.shape[1], np.int32),
                    "pass": np.full(len(codes), number, np.int32), "code": codes, "rows": counts})

    def coded(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for ids, same, matrix in _by_size(batches):
            for number in range(passes):
                yield pa.RecordBatch.from_pydict({
                    "size": np.full(len(ids), matrix.shape[1], np.int32),
                    "pass": np.full(len(ids), number, np.int32), "code": _codes(matrix, number, bits),
                    "id": ids, "vector": same})

    def compared(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def pairs(cell):
            ids, units = cell["id"].to_numpy(), _matrix(cell["vector"].combine_chunks())
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            first = int((cell["share"].to_numpy() == cell["low"][0].as_py()).sum())
            for a, b in _linked(units, first, cosine):
                if len(a):
                    yield pa.RecordBatch.from_pydict({"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b])})

        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, table]).combine_chunks() if waiting else table
            cells = np.stack([waiting[name].to_numpy() for name in CELL])
            starts = [0, *(np.flatnonzero((np.diff(cells) != 0).any(axis=0)) + 1)]
            for start, end in zip(starts, starts[1:]):
                if end - start > 1:
                    yield from pairs(waiting.slice(start, end - start))
            waiting = waiting.slice(starts[-1])
        if waiting:
            yield from pairs(waiting)

    # A crowded group is cut into shares, and each two of them meet in one cell.
    plain = vectors.select("id", "vector")
    crowded = stage(plain.mapInArrow(counted, "size int, pass int, code long, rows long")
                    .groupBy("size", "pass", "code").agg(F.ceil(F.sum("rows") / SHARE).alias("shares"))
                    .filter("shares > 1"), "vector-crowds")
    vector_type = vectors.schema["vector"].dataType.simpleString()
    cells = (plain.mapInArrow(coded, f"size int, pass int, code long, id long, vector {vector_type}")
             .join(crowded, ["size", "pass", "code"], "left")
             .withColumn("shares", F.coalesce("shares", F.lit(1)))
             .withColumn("share", F.pmod(F.xxhash64("id"), "shares"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
             .withColumn("low", F.least("share", "other")).withColumn("high", F.greatest("share", "other"))
             .select(*CELL, "share", "id", "vector")
             .repartition(*CELL).sortWithinPartitions(*CELL, "share"))
    pairs = stage(cells.mapInArrow(compared, "a long, b long").distinct(), "vector-links")
    both = pairs.union(pairs.select("b", "a"))
    partners = (both.join(vectors.select(F.col("id").alias("b"), "copies"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("partners")))
    groups = connected_components(pairs, "a", "b").withColumnRenamed("node", "id")
    classes = (vectors.join(partners, "id", "left").join(groups, "id", "left")
               .select("vector", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    return rows.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"))
