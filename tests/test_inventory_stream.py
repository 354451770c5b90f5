"""The inventory stream keeps its state over restarts, and no split of its feed changes the result."""

import random

import pandas as pd
import pytest

from shelfwise.streaming.inventory import StockKeeper, current_inventory, start_inventory_stream

CHANGES = "changed_at long, removed boolean, order_item_id long, order_id long, book_id long, quantity int"
BOOKS = [(1, 30), (2, 0), (3, None), (4, 5)]


def made_up_changes():
    """Lines of four books and one unknown book; some are cancelled later, one before it was added."""
    rnd = random.Random(3)
    rows = [(i, False, 100 + i, i // 2, rnd.choice([1, 1, 1, 2, 3, 4, 9]), rnd.choice([0, 1, 2, 5])) for i in range(150)]
    rows += [(t + rnd.randint(0, 40), True, *line) for t, _, *line in rows if rnd.random() < 0.4]
    return sorted(rows + [(3, True, *rows[60][2:])])


def one_by_one(changes):
    stock, fate = dict(BOOKS), {}
    counts = {book: [0, 0, 0] for book in stock}
    for _, removed, item, _, book, quantity in changes:
        if book not in stock or removed and fate.get(item) != 0:
            continue
        fate[item] = 2 if removed else int(stock[book] is not None and stock[book] < quantity)
        counts[book][fate[item]] += 1
        if stock[book] is not None and fate[item] != 1:
            stock[book] += quantity if removed else -quantity
    return sorted((book, stock[book], *counts[book]) for book in stock)


@pytest.mark.parametrize("cuts", [[0, 400], [0, 70, 71, 400]])
def test_any_split_and_restart_give_the_serial_result(spark, tmp_path, cuts):
    changes, books = made_up_changes(), spark.createDataFrame(BOOKS, "book_id long, stock int")
    source, tables = str(tmp_path / "source"), str(tmp_path / "tables")
    for start, end in zip(cuts, cuts[1:]):
        # Each part also brings the last part's changes again, which must do nothing.
        part = [c for c in changes if max(0, start - 30) <= c[0] < end]
        spark.createDataFrame(part, CHANGES).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(CHANGES).parquet(source)
        start_inventory_stream(stream, books, tables, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(map(tuple, current_inventory(spark, books, tables).collect())) == one_by_one(changes)
    ledger = spark.read.parquet(f"{tables}/ledger").filter("book_id = 1").orderBy("change_no").collect()
    assert ledger[0].old_stock == 30 and all(a.new_stock == b.old_stock for a, b in zip(ledger, ledger[1:]))
    assert ledger[0].change_reason == f"Order item added (order_id: {(ledger[0].order_item_id - 100) // 2})"
    aside = spark.read.parquet(f"{tables}/set_aside").select("order_item_id").distinct().count()
    assert aside == sum(c[4] == 9 and not c[1] for c in changes)


class CountedState:
    """Stands in for Spark's state of one group and counts the trips to it."""

    def __init__(self):
        self.value, self.ranges, self.trips = None, {}, 0

    def getValueState(self, *_):
        return self

    getMapState = getValueState

    def get(self):
        self.trips += 1
        return self.value

    def update(self, value):
        self.trips, self.value = self.trips + 1, value

    def getValue(self, key):
        self.trips += 1
        return self.ranges.get(key)

    def updateValue(self, key, value):
        self.trips += 1
        self.ranges[key] = value


def test_trips_to_the_state_do_not_grow_with_the_books():
    state, keeper = CountedState(), StockKeeper()
    keeper.init(state)
    lines = pd.DataFrame({"changed_at": range(600), "removed": False, "order_item_id": range(600), "order_id": 1,
                          "book_id": [i % 300 for i in range(600)], "quantity": 2, "stock": 3, "known": True})
    first = pd.concat(keeper.handleInputRows((0,), iter([lines]), None))
    again = pd.concat(keeper.handleInputRows((0,), iter([lines, lines.assign(removed=True, changed_at=700)]), None))
    assert first["outcome"].value_counts().to_dict() == {"accepted": 300, "refused": 300}
    assert again["outcome"].value_counts().to_dict() == {"restored": 300} and set(again["new_stock"]) == {3}
    assert state.trips == 8
