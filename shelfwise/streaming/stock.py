"""Book stock lowered, and audit rows appended, as order lines stream in.

Repeated lines (same order_item_id) are dropped by streaming
de-duplication whose state never expires. Each micro-batch applies its
lines in order_item_id order per book, starting from the stock left by
earlier batches, with the same ledger job the batch form uses; lines for
books that are not in the catalog are set aside. A line that arrives after
lines with larger ids takes its place before them: the book's later audit rows
are written anew, and readers take each line's newest row. Batch output
folders make a replay after a restart harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.changes import ADDED_REASON, closing_stock as stock_after, stock_ledger
from shelfwise.streaming.batches import ensure_table, latest, read_table, write_batch

STOCK_SCHEMA = "book_id bigint, stock int, lines bigint, last_item bigint"
LEDGER_COLUMNS = ["book_id", "old_stock", "new_stock", "change_amount", "change_reason"]
LEDGER_SCHEMA = ("order_item_id bigint, book_id bigint, old_stock int, new_stock int, change_amount int, "
                 "change_reason string, order_id bigint")
STATE_COLUMNS = ["stock", "lines", "last_item"]
SET_ASIDE_SCHEMA = "order_item_id bigint, order_id bigint, book_id bigint, quantity int"


def _stock_before(books: DataFrame, state: DataFrame) -> DataFrame:
    """Stock, applied line count and largest line id per book before a batch, from the opening stock where new."""
    prior = state.select("book_id", F.col("stock").alias("_s"), F.col("lines").alias("_l"), "last_item",
                         F.lit(True).alias("_seen"))
    return (books.select("book_id", "stock").join(prior, "book_id", "left")
            .select("book_id", F.when(F.col("_seen"), F.col("_s")).otherwise(F.col("stock")).alias("stock"),
                    F.coalesce("_l", F.lit(0)).cast("bigint").alias("lines"), "last_item"))


def _overtaken(ledger_rows: DataFrame, before: DataFrame, known: DataFrame) -> DataFrame | None:
    """Lines already applied whose id is above a new line of the same book; None if there are none."""
    late = (known.groupBy("book_id").agg(F.min("order_item_id").alias("_first"))
            .join(before.select("book_id", "last_item"), "book_id").filter(F.col("last_item") > F.col("_first")))
    if late.isEmpty():
        return None
    return (ledger_rows.join(late.select("book_id", "_first"), "book_id")
            .filter(F.col("order_item_id") > F.col("_first"))
            .select("order_item_id", "order_id", "book_id", (-F.col("change_amount")).alias("quantity")).distinct())


def start_stock_stream(items: DataFrame, books: DataFrame, folder: str, checkpoint: str,
                       trigger: dict[str, object] | None = None) -> StreamingQuery:
    """Apply a stream of order lines to `books` stock; tables go under `folder`."""
    spark = items.sparkSession
    stock_t, ledger_t, aside_t = f"{folder}/stock", f"{folder}/ledger", f"{folder}/set_aside"
    ensure_table(spark, stock_t, STOCK_SCHEMA)
    ensure_table(spark, ledger_t, LEDGER_SCHEMA)
    ensure_table(spark, aside_t, SET_ASIDE_SCHEMA)
    catalog = books.select("book_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("order_item_id", "order_id", "book_id", "quantity").checkpoint(eager=True)
        write_batch(lines.join(catalog, "book_id", "left_anti").select("order_item_id", "order_id", "book_id", "quantity"),
                    aside_t, batch_id)
        known = lines.join(catalog, "book_id", "left_semi")
        state = latest(read_table(spark, stock_t, before=batch_id), ["book_id"], STATE_COLUMNS)
        before = _stock_before(books, state).join(known.select("book_id").distinct(), "book_id", "left_semi")
        opening, to_log = before, known
        again = _overtaken(read_table(spark, ledger_t, before=batch_id), before, known)
        if again is not None:
            # Their quantities go back first, so that they follow the late lines.
            opening, to_log = stock_after(before, again, +1), known.unionByName(again)
        write_batch(stock_ledger(opening, to_log, -1, ADDED_REASON)
                    .join(to_log.select("order_item_id", "order_id"), "order_item_id"), ledger_t, batch_id)
        applied = known.groupBy("book_id").agg(F.sum("quantity").alias("_q"), F.count(F.lit(1)).alias("_n"),
                                               F.max("order_item_id").alias("_last"))
        write_batch(before.join(applied, "book_id")
                    .select("book_id", (F.col("stock") - F.col("_q")).cast("int").alias("stock"),
                            (F.col("lines") + F.col("_n")).alias("lines"),
                            F.greatest("last_item", "_last").alias("last_item")), stock_t, batch_id)

    writer = (items.dropDuplicates(["order_item_id"]).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def closing_stock(spark: SparkSession, books: DataFrame, folder: str) -> DataFrame:
    """Per catalog book: stock after every applied line, and how many lines were applied."""
    state = latest(read_table(spark, f"{folder}/stock"), ["book_id"], STATE_COLUMNS)
    return _stock_before(books, state).select("book_id", F.col("stock").cast("bigint").alias("closing_stock"), "lines")


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per applied line, as if all lines had arrived in order_item_id order."""
    return latest(read_table(spark, f"{folder}/ledger"), ["order_item_id"], LEDGER_COLUMNS)
