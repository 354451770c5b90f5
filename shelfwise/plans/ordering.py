"""Positions, running sums, ranks and tiles without one-task windows.

A window partitioned by a key sends every row of that key to one task; a
window with no partition key sends the whole input there. One best-selling
book or one very active customer can own a large share of all lines, so the
order-sensitive reports number rows here instead:

1. range-partition the rows on (key, order), which splits a hot key over
   many partitions, and tag each row with its partition id;
2. checkpoint that tagging to the shared checkpoint folder, so a lost
   executor cannot re-run the range split with different boundaries;
3. number rows and run sums inside each (partition, key) piece;
4. add, per piece, the row count and sums of the same key's earlier pieces.
   That offset table has one row per (partition, key) piece, so it is small
   next to the input and is itself partitioned by key.

Large inputs are numbered in more tasks, not in larger ones, so a task's sorts
stay the same size.

The order must be total inside a key (end it with a unique column). Keys must
not be NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir

_PID = "_piece"
#: Where there are more rows than this for each of Spark's tasks, they are numbered in tasks of about this many.
TASK_ROWS = 250_000


def ordered_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      sums: Sequence[str] = (), position: str = "pos") -> DataFrame:
    """Add `position` (1-based row number within each key under `order`) and,
    for each column c in `sums`, `cum_<c>`: the running total up to and
    including the row."""
    checkpoint_dir(df.sparkSession)
    keys = list(keys)
    sort_exprs = [F.col(k).asc() for k in keys] + list(order)
    ranged = (df.repartitionByRange(*sort_exprs)
              .withColumn(_PID, F.spark_partition_id())
              .checkpoint(eager=True))
    tasks = -(-ranged.count() // TASK_ROWS)
    if tasks > df.sparkSession.sparkContext.defaultParallelism:
        ranged = ranged.repartition(tasks, _PID, *keys)

    piece = Window.partitionBy(_PID, *keys).orderBy(*order)
    running = piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local_pos", F.row_number().over(piece))
    for c in sums:
        local = local.withColumn(f"_local_cum_{c}", F.sum(c).over(running))

    stats = ranged.groupBy(_PID, *keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_sum_{c}") for c in sums])
    before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        _PID, *keys,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.sum(f"_sum_{c}").over(before).alias(f"_offset_{c}") for c in sums])

    out = local.join(offsets, [_PID, *keys])
    out = out.withColumn(position, (F.col("_local_pos") + F.col("_offset")).cast("bigint"))
    for c in sums:
        prior = F.col(f"_offset_{c}")
        out = out.withColumn(f"cum_{c}", F.when(prior.isNull(), F.col(f"_local_cum_{c}"))
                             .otherwise(F.col(f"_local_cum_{c}") + prior))
    helpers = [_PID, "_local_pos", "_offset"] + [f"_local_cum_{c}" for c in sums] + [f"_offset_{c}" for c in sums]
    return out.drop(*helpers)


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, unique: str, out: str = "median") -> DataFrame:
    """The exact median of `value` per key, NULLs left out; the mean of the middle two for an even count.

    Values are ranked over range partitions and only the middle ones are read,
    so no task holds all values of a key. `unique` tells equal values apart.
    """
    numbered = ordered_positions(df.filter(F.col(value).isNotNull()).select(*keys, value, unique), keys,
                                 [F.asc(value), F.asc(unique)])
    counts = numbered.groupBy(*keys).agg(F.max("pos").alias("_n"))
    return (numbered.join(counts, list(keys)).filter((2 * F.col("pos")).between(F.col("_n"), F.col("_n") + 2))
            .groupBy(*keys).agg(F.avg(value).alias(out)))


def tile(position: str | Column, count: str | Column, tiles: int) -> Column:
    """Tile number (1..tiles) of a 1-based position among `count` rows.

    Tiles differ in size by at most one and the larger tiles come first, as
    SQL's NTILE does.
    """
    p = F.col(position) if isinstance(position, str) else position
    n = F.col(count) if isinstance(count, str) else count
    p, n = p.cast("long"), n.cast("long")
    size = F.call_function("div", n, F.lit(tiles))
    extra = n - size * tiles
    big_rows = extra * (size + 1)
    in_big = F.call_function("div", p - 1, size + 1) + 1
    in_small = extra + F.call_function("div", p - big_rows - 1, F.when(size == 0, F.lit(1)).otherwise(size)) + 1
    return F.when(p <= big_rows, in_big).otherwise(in_small).cast("int")


def rank_from_positions(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                        position: str = "pos", out: str = "rank") -> DataFrame:
    """SQL RANK from positions: rows with equal values share their first position.

    Groups by (key, value); partial aggregation keeps a value shared by many
    rows from concentrating in one task.
    """
    cols = [*keys, *value_cols]
    firsts = df.groupBy(*cols).agg(F.min(position).alias(out))
    firsts = firsts.select(*[F.col(c).alias(f"_rank_{c}") for c in cols], out)
    cond = [df[c].eqNullSafe(firsts[f"_rank_{c}"]) for c in cols]
    joined = df.join(firsts, cond) if cond else df.crossJoin(firsts)
    return joined.drop(*[f"_rank_{c}" for c in cols]).withColumn(out, F.col(out).cast("int"))
