"""First-come admission of rows under unique keys, without a serial loop over all rows.

Rows arrive in `seq` order and each claims a value of every unique key. One row
at a time, a row is accepted when no earlier accepted row has one of its values,
and a rejected row claims nothing. Here the same is decided in sets:

* a row that shares none of its values is accepted at once, which is most rows;
* of the others, a row that comes first for all its values is accepted, and
  whoever shares a value with it is rejected; a few such rounds settle groups
  in which many rows want the same value;
* what remains are chains, where each row waits for the one before it. They are
  grouped by connected components, and each group is settled in one pass.

Each step is written to the shared checkpoint folder, which cuts lineage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.components import connected_components
from shelfwise.session import stage

KEY = ["key_name", "key_value"]


def _claims(rows: DataFrame, seq: str, keys: Sequence[str]) -> DataFrame:
    """(seq, key_name, key_value) for each value that a row has; NULLs claim nothing."""
    claim = F.explode(F.array(*[F.struct(F.lit(k).alias("key_name"), F.col(k).cast("string").alias("key_value"))
                                for k in keys])).alias("c")
    return rows.select(F.col(seq).alias("seq"), claim).select("seq", "c.*").filter("key_value is not null")


def _settle_groups(claims: DataFrame, group_rows: int) -> tuple[DataFrame, DataFrame]:
    """Decide all groups of up to `group_rows` rows that are connected by shared values, row by row.

    Returns the rows rejected, and all rows decided.
    """
    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, taken = None, set()
        for pdf in batches:
            accepted = []
            for component, values in zip(pdf["component"].tolist(), pdf["claimed"].tolist()):
                if component != group:
                    group, taken = component, set()
                accepted.append(taken.isdisjoint(values))
                if accepted[-1]:
                    taken.update(values)
            yield pd.DataFrame({"seq": pdf["seq"], "accepted": accepted})

    links = claims.join(claims.groupBy(*KEY).agg(F.min("seq").alias("first")), KEY)
    groups = connected_components(links.select("seq", "first"), "seq", "first").withColumnRenamed("node", "seq")
    rows = (claims.groupBy("seq").agg(F.collect_list(F.concat_ws("=", *KEY)).alias("claimed"))
            .join(groups, "seq", "left").withColumn("component", F.coalesce("component", "seq")))
    small = rows.groupBy("component").count().filter(F.col("count") <= group_rows).select("component")
    decided = stage(rows.join(small, "component", "left_semi").repartition("component")
                    .sortWithinPartitions("component", "seq").select("seq", "component", "claimed")
                    .mapInPandas(decide, "seq long, accepted boolean"), "admission")
    return decided.filter("not accepted").select("seq"), decided.select("seq")


def first_come_unique(rows: DataFrame, seq: str, keys: Sequence[str], rounds: int = 3,
                      group_rows: int = 100_000) -> DataFrame:
    """Accept each row unless an earlier accepted row shares one of its non-NULL keys.

    Each column in `keys` is its own unique key. Returns (seq, accepted). Groups
    are formed after `rounds` rounds; only a group of more than `group_rows` rows,
    too large for one task, goes on in rounds.
    """
    claims = _claims(rows, seq, keys)
    shared = claims.groupBy(*KEY).count().filter("count > 1")
    waiting = stage(claims.join(shared, KEY, "left_semi"), "admission")
    rejected, number = waiting.select("seq").limit(0), 0
    while not waiting.isEmpty():
        if number == rounds:
            lost, done = _settle_groups(waiting, group_rows)
        else:
            first = waiting.groupBy(*KEY).agg(F.min("seq").alias("first"))
            winners = stage(waiting.join(first, KEY).groupBy("seq").agg(F.bool_and(F.col("first") == F.col("seq")).alias("wins"))
                            .filter("wins").select("seq"), "admission")
            taken = first.join(winners.withColumnRenamed("seq", "first"), "first", "left_semi")
            lost = stage(waiting.join(taken, KEY, "left_semi").select("seq").distinct()
                         .join(winners, "seq", "left_anti"), "admission")
            done = winners.unionByName(lost)
        rejected, number = rejected.unionByName(lost), number + 1
        waiting = stage(waiting.join(done, "seq", "left_anti"), "admission")
    lost = rejected.select(F.col("seq").alias(seq), F.lit(False).alias("accepted"))
    return rows.select(seq).join(lost, seq, "left").select(seq, F.coalesce("accepted", F.lit(True)).alias("accepted"))


def conflicting_keys(rows: DataFrame, seq: str, keys: Sequence[str], accepted: DataFrame) -> DataFrame:
    """For each rejected row, the keys it shares with an earlier accepted row: (seq, key_name)."""
    claims = _claims(rows, seq, keys).withColumnRenamed("seq", seq).join(accepted, seq)
    owners = (claims.filter("accepted").groupBy("key_name", "key_value")
              .agg(F.min(seq).alias("owner")))
    return (claims.filter(~F.col("accepted")).join(owners, ["key_name", "key_value"])
            .filter(F.col("owner") < F.col(seq)).select(seq, "key_name").distinct())
