"""Book stock kept current as order lines are added and cancelled, refusing lines that would oversell a book.

The state holds each book's stock now, and what became of each of its lines. It
is kept by groups of books and ranges of line ids: a trip to the state takes
longer than applying a change, so a trip per book would cost most of the time.
A micro-batch reads and writes only the ranges it touches, however long the
stream has run. A restart resumes from the state of the last finished
micro-batch and replaces what a broken one had written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from shelfwise.operators.changes import ADDED_REASON, REMOVED_REASON
from shelfwise.streaming.batches import ensure_table, read_table, write_batch

ACCEPTED, REFUSED, RESTORED, UNKNOWN = "accepted", "refused", "restored", "unknown book"
OUTCOMES = ("book_id bigint, change_no bigint, order_item_id bigint, order_id bigint, quantity bigint, outcome string, "
            "old_stock bigint, new_stock bigint")
LEDGER_SCHEMA = ("order_item_id bigint, book_id bigint, change_no bigint, old_stock bigint, new_stock bigint, "
                 "change_reason string")
LINES_SCHEMA = "order_item_id bigint, order_id bigint, book_id bigint, quantity bigint"
STOCK_SCHEMA = "book_id bigint, change_no bigint, stock bigint, accepted bigint, refused bigint, restored bigint"
#: Books are dealt to this many groups. A stream's state depends on it, as on the size of the id ranges.
GROUPS = 2048
#: What became of a group's lines with ids in one range of this many is kept together.
ID_RANGE = 1 << 20
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


class LineFates:
    """What became of the lines of a group of books, read and written by ranges of their ids."""

    CODES = {ACCEPTED: 0, REFUSED: 1, RESTORED: 2}

    def __init__(self, state) -> None:
        self._state, self._ranges, self._changed = state, {}, set()

    def of_range(self, number: int) -> dict[int, int]:
        """Fates by the book's place in the group and the line's place in the range, as `place` gives them."""
        if number not in self._ranges:
            stored = self._state.getValue((number,))
            packed = np.frombuffer(stored[0] if stored else b"", np.int64)
            self._ranges[number] = dict(zip((packed >> 2).tolist(), (packed & 3).tolist()))
        return self._ranges[number]

    @staticmethod
    def place(book: int, item: int) -> int:
        return book * ID_RANGE + item % ID_RANGE

    def get(self, book: int, item: int) -> int | None:
        return self.of_range(item // ID_RANGE).get(self.place(book, item))

    def set(self, book: int, item: int, outcome: str) -> None:
        self.of_range(item // ID_RANGE)[self.place(book, item)] = self.CODES[outcome]
        self._changed.add(item // ID_RANGE)

    def save(self) -> None:
        for number in self._changed:
            packed = np.array([place << 2 | code for place, code in self._ranges[number].items()], np.int64)
            self._state.updateValue((number,), (packed.tobytes(),))


class StockKeeper(StatefulProcessor):
    """Applies the changes of a group of books in order and remembers each book's stock and the fate of its lines."""

    def init(self, handle) -> None:
        self._books = handle.getValueState("books", "books binary")
        self._lines = handle.getMapState("lines", "id_range bigint", "fates binary")

    def _stored_books(self) -> dict[int, list]:
        """By book id: its place in the group, its stock, and how many changes it has had."""
        stored = self._books.get()
        rows = np.frombuffer(stored[0] if stored else b"", np.int64).reshape(-1, 4).tolist()
        return {book: [place, stock if known else None, changes] for place, (book, known, stock, changes) in enumerate(rows)}

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # One micro-batch of one group; the stream's trigger options bound its size.
        changes = pd.concat(list(rows)).sort_values(["changed_at", "removed", "order_item_id"])
        if not changes["known"].iloc[0]:
            lines = changes[~changes["removed"]]
            yield self._as_outcomes([(book, 0, *line, UNKNOWN, None, None) for book, *line in self._columns(lines)])
            return
        books, fates, out = self._stored_books(), LineFates(self._lines), []
        for removed, opening, (book_id, item, order, quantity) in zip(
                changes["removed"].tolist(), changes["stock"].tolist(), self._columns(changes)):
            book = books.get(book_id)
            if book is None:
                if removed:
                    continue
                book = books[book_id] = [len(books), None if pd.isna(opening) else int(opening), 0]
            place, stock, _ = book
            if fates.get(place, item) != (LineFates.CODES[ACCEPTED] if removed else None):
                continue  # it was never accepted, or this change has come before
            outcome = RESTORED if removed else ACCEPTED if stock is None or stock >= quantity else REFUSED
            if stock is not None and outcome != REFUSED:
                book[1] += quantity if removed else -quantity
            book[2] += 1
            fates.set(place, item, outcome)
            out.append((book_id, book[2], item, order, quantity, outcome, stock, book[1]))
        if out:
            fates.save()
            packed = np.array([(book, stock is not None, stock or 0, n) for book, (_, stock, n) in books.items()], np.int64)
            self._books.update((packed.tobytes(),))
        yield self._as_outcomes(out)

    @staticmethod
    def _columns(changes: pd.DataFrame) -> Iterator[tuple[int, int, int, int]]:
        return zip(*(changes[name].tolist() for name in ("book_id", "order_item_id", "order_id", "quantity")))

    @staticmethod
    def _as_outcomes(rows: list[tuple]) -> pd.DataFrame:
        names = ["book_id", "change_no", "order_item_id", "order_id", "quantity", "outcome", "old_stock", "new_stock"]
        return pd.DataFrame(rows, columns=names).astype({"old_stock": "Int64", "new_stock": "Int64"})

    def close(self) -> None:
        pass


def start_inventory_stream(changes: DataFrame, books: DataFrame, folder: str, checkpoint: str,
                           trigger: dict[str, object] | None = None) -> StreamingQuery:
    """Apply a stream of added and removed order lines to `books` stock; tables go under `folder`.

    `changes` has changed_at, removed (false where the line is added),
    order_item_id, order_id, book_id and quantity. A book's changes must arrive
    in the order of changed_at, additions before removals, then order_item_id;
    within a micro-batch any order will do. A line is accepted if the stock
    covers its quantity, and only accepted lines take stock or give it back. A
    change that arrives again does nothing. Books without a stock figure accept
    every line.

    Tables: `ledger`, a row per change of stock; `refused`, lines that would
    oversell a book; `set_aside`, lines of unknown books; and `stock`, the
    books that each micro-batch touched.
    """
    spark = changes.sparkSession
    tables = {"ledger": LEDGER_SCHEMA, "refused": LINES_SCHEMA, "set_aside": LINES_SCHEMA, "stock": STOCK_SCHEMA}
    for name, schema in tables.items():
        ensure_table(spark, f"{folder}/{name}", schema)
    line = ["order_item_id", "order_id", "book_id", "quantity"]
    reason = F.when(F.col("outcome") == RESTORED, F.lit(REMOVED_REASON)).otherwise(F.lit(ADDED_REASON))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint(eager=True)
        happened = F.col("outcome")
        moved = batch.filter(happened.isin(ACCEPTED, RESTORED)).withColumn(
            "change_reason", F.replace(reason, F.lit("{}"), F.col("order_id").cast("string")))
        write_batch(moved.select("order_item_id", "book_id", "change_no", "old_stock", "new_stock", "change_reason"),
                    f"{folder}/ledger", batch_id)
        write_batch(batch.filter(happened == REFUSED).select(*line), f"{folder}/refused", batch_id)
        write_batch(batch.filter(happened == UNKNOWN).select(*line), f"{folder}/set_aside", batch_id)
        write_batch(batch.filter(happened != UNKNOWN).groupBy("book_id").agg(
            F.max("change_no").alias("change_no"), F.max_by("new_stock", "change_no").alias("stock"),
            *[F.count_if(happened == name).alias(name) for name in (ACCEPTED, REFUSED, RESTORED)]),
            f"{folder}/stock", batch_id)

    opening = books.select("book_id", F.col("stock").cast("bigint").alias("stock"), F.lit(True).alias("known"))
    # Unknown books have groups of their own, and lines without a book one more.
    number = F.pmod(F.xxhash64("book_id"), F.lit(GROUPS))
    group = F.when(F.col("known"), number).when(F.col("book_id").isNotNull(), -1 - number)
    outcomes = (changes.select("changed_at", "removed", *line).join(opening, "book_id", "left")
                .withColumn("known", F.coalesce("known", F.lit(False))).withColumn("book_group", group).groupBy("book_group")
                .transformWithStateInPandas(StockKeeper(), OUTCOMES, outputMode="Append", timeMode="None"))
    writer = outcomes.writeStream.option("checkpointLocation", checkpoint).outputMode("append").foreachBatch(write)
    # State of this kind needs the RocksDB store; a stream keeps the settings that it started with.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def current_inventory(spark: SparkSession, books: DataFrame, folder: str) -> DataFrame:
    """Per catalog book: closing_stock, and how many of its lines were accepted, refused and restored."""
    counts = [ACCEPTED, REFUSED, RESTORED]
    touched = read_table(spark, f"{folder}/stock").groupBy("book_id").agg(
        F.max_by(F.struct("stock"), "change_no").alias("last"), *[F.sum(name).alias(name) for name in counts])
    closing = F.when(F.col("last").isNull(), F.col("stock").cast("bigint")).otherwise(F.col("last.stock"))
    return (books.select("book_id", "stock").join(touched, "book_id", "left")
            .select("book_id", closing.alias("closing_stock"), *[F.coalesce(n, F.lit(0)).alias(n) for n in counts]))
