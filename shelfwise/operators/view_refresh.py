"""Keep the customer, book and monthly revenue views current as new store rows arrive.

The views rest on totals per customer, per book, and per month. A batch's rows
are added to the stored totals, so a refresh costs as much as the batch and the
totals; of the store's history it reads only keys. Late rows simply add to
older months.

All state lies in one folder, with one subfolder per table and batch:
`rows/` holds what has been counted, `totals/` and `views/` hold one whole
version per batch. Readers of an earlier version are not disturbed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.columns import as_decimal, is_live, line_total
from shelfwise.operators.views import customer_metrics_view, monthly_revenue_view, popular_books_view
from shelfwise.sources.tables import Tables
from shelfwise.streaming.batches import ensure_table, read_table, write_batch

# The columns that the views need of each table; the first is its key.
ROWS = {
    "book_orders": "order_id bigint, customer_id bigint, order_date timestamp_ntz, live boolean",
    "order_items": "order_item_id bigint, order_id bigint, book_id bigint, quantity int, unit_price decimal(8,2)",
    "reviews": "review_id bigint, customer_id bigint, book_id bigint, rating int",
    "wishlists": "wishlist_id bigint, customer_id bigint, book_id bigint",
}
# What each batch's lines add to their orders, and the customers that are new to a month's live sales.
SALES = ("order_id bigint, customer_id bigint, month timestamp_ntz, live boolean, n_lines bigint, n_priced bigint, "
         "units bigint, amount decimal(28,2)")
BUYERS = "order_date timestamp_ntz, customer_id bigint"
# Stored totals by view. `changed_in` is the last batch that had rows for them.
KEYS = {"customer_metrics": ["customer_id"], "popular_books": ["book_id"], "monthly_revenue": ["order_date"]}
TOTALS = {
    "customer_metrics": "customer_id bigint, total_orders bigint, last_order_date timestamp_ntz, n_lines bigint, "
                        "n_priced bigint, ltv decimal(28,2), total_reviews bigint, rating_sum bigint, "
                        "wishlist_items bigint, changed_in int",
    "popular_books": "book_id bigint, n_lines bigint, units bigint, line_amount decimal(28,2), "
                     "times_wishlisted bigint, review_count bigint, changed_in int",
    "monthly_revenue": "order_date timestamp_ntz, orders bigint, n_lines bigint, units bigint, "
                       "order_total decimal(28,2), priced_lines bigint, customers bigint, changed_in int",
}
LATEST = ["last_order_date", "changed_in"]


def _counted(spark: SparkSession, folder: str, name: str, schema: str, before: int) -> DataFrame:
    """The rows of a table that batches before `before` brought."""
    rows = spark.read.schema(f"{schema}, batch_id int").parquet(f"{folder}/rows/{name}")
    return rows.filter(F.col("batch_id") < before).drop("batch_id")


def _write(rows: DataFrame, path: str, schema: str, batch_id: int) -> DataFrame:
    """Write a batch's part of a table, and return it as it was written."""
    columns = StructType.fromDDL(schema)
    write_batch(rows.select(*[F.col(c.name).cast(c.dataType) for c in columns]), path, batch_id)
    return rows.sparkSession.read.schema(columns).parquet(f"{path}/batch_id={batch_id}")


def _unknown(rows: DataFrame, keys: DataFrame, known: DataFrame) -> DataFrame:
    """The rows whose key is not among the known ones; `keys` holds the rows' keys, repeats allowed.

    The keys are looked up among the known ones first, which lets Spark
    broadcast a small batch instead of shuffling the whole history.
    """
    if known.isEmpty():
        return rows
    return rows.join(known.select(*keys.columns).join(keys, keys.columns, "left_semi"), keys.columns, "left_anti")


def _version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest version of a table that is written whole by each batch."""
    versions = read_table(spark, path, before)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.filter(F.col("batch_id") == F.lit(-1 if newest is None else newest)).drop("batch_id")


def _store_new_rows(t: Tables, name: str, folder: str, batch_id: int) -> DataFrame:
    """Write and return the rows of a batch that no earlier batch had."""
    path, columns = f"{folder}/rows/{name}", StructType.fromDDL(ROWS[name])
    key = columns[0].name
    ensure_table(t.spark, path, columns)
    rows = t.table(name).withColumn("live", is_live("status")) if name == "book_orders" else t.table(name)
    rows = rows.select(*[F.col(c.name).cast(c.dataType) for c in columns])
    new = _unknown(rows.dropDuplicates([key]), rows.select(key), _counted(t.spark, folder, name, ROWS[name], batch_id))
    return _write(new, path, ROWS[name], batch_id)


def _store_sales(lines: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write and return what a batch's new lines add to their orders.

    A line may belong to an order of an earlier batch.
    """
    spark, path = lines.sparkSession, f"{folder}/rows/sales"
    ensure_table(spark, path, SALES)
    orders = _counted(spark, folder, "book_orders", ROWS["book_orders"], batch_id + 1)
    sums = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("line_total").alias("n_priced"),
        F.sum("quantity").alias("units"), F.sum("line_total").alias("amount"))
    return _write(sums.join(orders, "order_id").withColumn("month", F.date_trunc("month", "order_date")), path, SALES, batch_id)


def _store_buyers(sales: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write and return the customers that a batch's sales bring to a month for the first time."""
    spark, path = sales.sparkSession, f"{folder}/rows/buyers"
    ensure_table(spark, path, BUYERS)
    # Orders without a date are a month of their own, which a join would not find by NULL.
    undated = F.lit(dt.datetime(1, 1, 1)).cast("timestamp_ntz")
    pairs = (sales.filter("live AND customer_id IS NOT NULL")
             .select(F.coalesce("month", undated).alias("order_date"), "customer_id"))
    new = _unknown(pairs.distinct(), pairs, _counted(spark, folder, "buyers", BUYERS, batch_id))
    return _write(new, path, BUYERS, batch_id).withColumn("order_date", F.nullif("order_date", undated))


def _changes(spark: SparkSession, new: dict[str, DataFrame], folder: str, batch_id: int) -> dict[str, list[DataFrame]]:
    """What a batch's new rows add to the totals of each view."""
    one = F.lit(1)
    lines = new["order_items"].withColumn("line_total", line_total())
    sales = _store_sales(lines, folder, batch_id)
    live = sales.filter("live")
    # An order with lines of an earlier batch must not be counted again.
    first = _unknown(live, live.select("order_id"), _counted(spark, folder, "sales", SALES, batch_id))
    return {
        "customer_metrics": [
            new["book_orders"].select("customer_id", one.alias("total_orders"), F.col("order_date").alias("last_order_date")),
            sales.select("customer_id", "n_lines", "n_priced", F.col("amount").alias("ltv")),
            new["reviews"].select("customer_id", one.alias("total_reviews"), F.col("rating").alias("rating_sum")),
            new["wishlists"].select("customer_id", one.alias("wishlist_items"))],
        "popular_books": [
            lines.select("book_id", one.alias("n_lines"), F.col("quantity").alias("units"),
                         F.col("line_total").alias("line_amount")),
            new["reviews"].select("book_id", one.alias("review_count")),
            new["wishlists"].select("book_id", one.alias("times_wishlisted"))],
        "monthly_revenue": [
            live.select(F.col("month").alias("order_date"), "n_lines", "units", F.col("amount").alias("order_total"),
                        F.col("n_priced").alias("priced_lines")),
            first.select(F.col("month").alias("order_date"), one.alias("orders")),
            _store_buyers(sales, folder, batch_id).select("order_date", one.alias("customers"))],
    }


def refresh_views(t: Tables, folder: str, batch_id: int, as_of: dt.date = dt.date(2025, 1, 1)) -> None:
    """Add a batch of new rows to the views kept in `folder`, and write the views' next version.

    `t` holds the batch's rows as book_orders, order_items, reviews and
    wishlists, and the whole tables customers, books, authors and book_authors.
    Batches are numbered upwards from 0; the first one brings the store's
    history. An order comes no later than its lines, and stored rows don't change.

    Rows are known by their keys, so those that an earlier batch had count
    once. A batch that is applied again, after a failure or by mistake,
    replaces its own output with the same rows.
    """
    new = {name: _store_new_rows(t, name, folder, batch_id) for name in ROWS}
    totals = {}
    for view, changes in _changes(t.spark, new, folder, batch_id).items():
        path, schema, keys = f"{folder}/totals/{view}", StructType.fromDDL(TOTALS[view]), KEYS[view]
        ensure_table(t.spark, path, schema)
        parts = [_version(t.spark, path, batch_id), *[part.withColumn("changed_in", F.lit(batch_id)) for part in changes]]
        merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*keys).agg(
            *[(F.max if c in LATEST else F.sum)(c).alias(c) for c in schema.names if c not in keys])
        totals[view] = _write(merged, path, TOTALS[view], batch_id)
    views = {
        "customer_metrics": customer_metrics_view(
            t.customers.join(totals["customer_metrics"], "customer_id", "left"), as_of),
        "popular_books": popular_books_view(t, totals["popular_books"]),
        "monthly_revenue": monthly_revenue_view(totals["monthly_revenue"], F.sum("customers")),
    }
    for view, rows in views.items():
        write_batch(rows, f"{folder}/views/{view}", batch_id)


def current_view(spark: SparkSession, folder: str, view: str) -> DataFrame:
    """The newest version of `customer_metrics`, `popular_books` or `monthly_revenue`."""
    return _version(spark, f"{folder}/views/{view}")


def changed_view_rows(spark: SparkSession, folder: str, after: int) -> DataFrame:
    """The view rows that batches later than `after` have changed, with their totals over the whole history.

    Lets a dashboard or cache renew only what is out of date. Months are
    numbered like 202412; reviews and wishes are NULL for them.
    """
    def rows(view: str, totals: DataFrame, key: str, revenue: str, reviews: str, wishes: str) -> DataFrame:
        amounts = [F.coalesce(c, F.lit(0)) for c in ("n_lines", revenue)]
        return totals.filter(F.col("changed_in") > after).select(
            F.lit(view).alias("view_name"), F.expr(key).cast("bigint").alias("row_key"),
            amounts[0].cast("bigint").alias("order_lines"), as_decimal(amounts[1]).alias("revenue"),
            F.expr(reviews).cast("bigint").alias("reviews"), F.expr(wishes).cast("bigint").alias("wishlisted"))

    customers, books, months = [_version(spark, f"{folder}/totals/{view}") for view in KEYS]
    customers = customers.join(current_view(spark, folder, "customer_metrics").select("customer_id"), "customer_id", "left_semi")
    books = books.join(current_view(spark, folder, "popular_books").select("book_id"), "book_id", "left_semi")
    months = months.groupBy(F.date_format("order_date", "yyyyMM").alias("month")).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("order_total").alias("order_total"), F.max("changed_in").alias("changed_in"))
    return (rows("customer_metrics", customers, "customer_id", "ltv", "coalesce(total_reviews, 0)", "coalesce(wishlist_items, 0)")
            .unionByName(rows("popular_books", books, "book_id", "line_amount", "coalesce(review_count, 0)",
                              "coalesce(times_wishlisted, 0)"))
            .unionByName(rows("monthly_revenue", months, "month", "order_total", "NULL", "NULL")))
