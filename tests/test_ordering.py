"""The distributed ordering and admission helpers equal plain serial passes.

Inputs are small rows built here, with one hot key that owns most rows (so it
spans several range partitions), ties, NULL stock, negative stock and zero and
negative quantities.
"""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import ordering
from shelfwise.plans.admission import first_come_unique
from shelfwise.plans.ordering import exact_medians, ordered_positions, rank_from_positions, tile


def make_rows(seed=7, n=600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.7 else rnd.randint(2, 6)  # key 1 is hot
        rows.append((i, key, rnd.randint(0, 5), rnd.randint(-1, 4)))
    return rows


def test_positions_and_running_sums_match_serial(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "id long, k long, v int, q int")
    got = {r["id"]: (r["pos"], r["cum_q"]) for r in
           ordered_positions(df, ["k"], [F.desc("v"), F.asc("id")], sums=["q"]).collect()}
    want = {}
    for key in {r[1] for r in rows}:
        part = sorted((r for r in rows if r[1] == key), key=lambda r: (-r[2], r[0]))
        total = 0
        for pos, r in enumerate(part, 1):
            total += r[3]
            want[r[0]] = (pos, total)
    assert got == want


def test_positions_without_key_cover_the_whole_input(spark):
    rows = make_rows(seed=3)
    df = spark.createDataFrame(rows, "id long, k long, v int, q int")
    got = {r["id"]: r["pos"] for r in ordered_positions(df, [], [F.asc("v"), F.desc("id")]).collect()}
    order = sorted(rows, key=lambda r: (r[2], -r[0]))
    assert got == {r[0]: i for i, r in enumerate(order, 1)}


def test_rank_shares_first_position_on_ties(spark):
    rows = make_rows(seed=11)
    df = spark.createDataFrame(rows, "id long, k long, v int, q int")
    numbered = ordered_positions(df, ["k"], [F.desc("v"), F.asc("id")])
    got = {r["id"]: r["rank"] for r in rank_from_positions(numbered, ["k"], ["v"]).collect()}
    want = {}
    for key in {r[1] for r in rows}:
        part = sorted((r for r in rows if r[1] == key), key=lambda r: (-r[2], r[0]))
        for r in part:
            want[r[0]] = 1 + sum(1 for o in part if o[2] > r[2])
    assert got == want


@pytest.mark.parametrize("n", [1, 3, 4, 7, 10, 23])
def test_tile_matches_sql_ntile(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "pos").withColumn("n", F.lit(n))
    got = [r["t"] for r in df.select(tile("pos", "n", 4).alias("t")).orderBy("pos").collect()]
    size, extra = divmod(n, 4)
    want = []
    for t in range(1, 5):
        want += [t] * (size + (1 if t <= extra else 0))
    assert got == want


def test_first_come_unique_matches_serial(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, "a", "b", "c"]), rnd.choice([None, "x", "y", "z", "w"])) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, k1 string, k2 string")
    got = {r["seq"]: r["accepted"] for r in first_come_unique(df, "seq", ["k1", "k2"]).collect()}
    taken, want = set(), {}
    for seq, k1, k2 in rows:
        claims = {(n, v) for n, v in (("k1", k1), ("k2", k2)) if v is not None}
        want[seq] = not (claims & taken)
        if want[seq]:
            taken |= claims
    assert got == want


def test_exact_medians_of_odd_even_and_tied_groups(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice("aaaaab"), rnd.choice([None, 1.0, 2.5, rnd.random()])) for i in range(301)] + [(900, "c", None), (901, "d", 4.0)]
    got = exact_medians(spark.createDataFrame(rows, "id long, k string, v double"), ["k"], "v", "id")
    groups = {k: [v for _, key, v in rows if key == k and v is not None] for k in "abd"}
    assert {r["k"]: r["median"] for r in got.collect()} == pytest.approx({k: statistics.median(v) for k, v in groups.items()})


@pytest.mark.parametrize("group_rows", [100_000, 5])
def test_a_chain_of_clashing_rows_is_settled_in_groups(spark, group_rows):
    """Each row shares a value with the next one, so every second row is accepted."""
    length = 1000 if group_rows > 1000 else 12
    rows = [(i, f"a{i // 2}", f"b{(i + 1) // 2}") for i in range(length)] + [(length + i, "z", None) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, k1 string, k2 string")
    accepted = [r["seq"] for r in first_come_unique(df, "seq", ["k1", "k2"], group_rows=group_rows).collect() if r["accepted"]]
    assert sorted(accepted) == [*range(0, length, 2), length]


def test_more_rows_are_numbered_in_more_tasks(spark, monkeypatch):
    df = spark.range(90).selectExpr("id", "id % 4 AS k", "id % 5 AS v")
    order = [F.asc("id")]
    whole = sorted(map(tuple, ordered_positions(df, ["k"], order, sums=["v"]).select("k", "id", "pos", "cum_v").collect()))
    widths = []
    repartition = type(df).repartition
    monkeypatch.setattr(ordering, "TASK_ROWS", 1)
    monkeypatch.setattr(type(df), "repartition", lambda rows, n, *by: widths.append(n) or repartition(rows, n, *by))
    cut = ordered_positions(df, ["k"], order, sums=["v"]).select("k", "id", "pos", "cum_v")
    assert widths == [90]
    assert sorted(map(tuple, cut.collect())) == whole
