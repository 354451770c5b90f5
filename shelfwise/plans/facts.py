"""Sales facts at line, order, book and customer grain.

Order lines can arrive twice as identical copies (same `order_item_id`), so
every fact starts from distinct lines. Lines are joined to their order header
first and de-duplicated on `(order_id, order_item_id)` afterwards: the join
already clusters rows by `order_id`, so the de-duplication and the
order-grain aggregate reuse that partitioning instead of adding shuffles.
Book- and customer-grain aggregates then use partial (map-side) aggregation,
which keeps a best-selling book or a very active customer from landing in one
task with all of its rows.

A large table of lines is cut into as many pieces as it needs, so that a task's
sorts and hash tables stay the same size however long the store's history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import is_live, line_total
from shelfwise.session import stage
from shelfwise.sources.tables import Tables

ITEM_COLUMNS = ["order_item_id", "order_id", "book_id", "quantity", "unit_price"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status"]
# Name under which a table bundle carries written sales lines.
SALES = "sales_lines"
#: Where there are more lines than this for each of Spark's tasks, they are cut into pieces of about this many.
PIECE_LINES = 250_000


def distinct_items(t: Tables) -> DataFrame:
    """Order lines with copies removed (copies share `order_item_id`)."""
    return t.order_items.select(*ITEM_COLUMNS).dropDuplicates(["order_item_id"])


def orders(t: Tables, live: bool = True) -> DataFrame:
    o = t.book_orders.select(*ORDER_COLUMNS)
    return o.filter(is_live("status")) if live else o


def _lines_by_order(t: Tables, header: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order headers and their lines; large tables are cut by order, into pieces that one task each can join."""
    items = t.order_items.select(*ITEM_COLUMNS)
    pieces = -(-t.count("order_items") // PIECE_LINES)
    if pieces <= t.spark.sparkContext.defaultParallelism:
        return header, items  # Spark makes at least that many pieces by itself
    return header.repartition(pieces, "order_id"), items.repartition(pieces, "order_id")


def sales(t: Tables, live: bool = True) -> DataFrame:
    """Distinct order lines of (live) orders, with the line total.

    Columns: order_item_id, order_id, customer_id, order_date, status,
    book_id, quantity, unit_price, line_total. Read from the bundle where
    `with_sales` has written them.
    """
    if t.given(SALES):
        written = t.table(SALES)
        return written.filter(is_live("status")) if live else written
    header, items = _lines_by_order(t, orders(t, live))
    joined = header.join(items, "order_id").dropDuplicates(["order_id", "order_item_id"])
    return joined.withColumn("line_total", line_total())


def with_sales(t: Tables) -> Tables:
    """The same tables with the sales lines of every status written once, for jobs that build many reports from them."""
    return t.override(**{SALES: stage(sales(t, live=False), SALES)})


def order_totals(t: Tables, live: bool = True) -> DataFrame:
    """One row per order that has lines: customer, date, line count, units, total."""
    return (sales(t, live)
            .groupBy("order_id", "customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("line_total").alias("priced_lines"),
                 F.sum("quantity").alias("units"),
                 F.sum("line_total").alias("order_total")))


def book_sales(t: Tables, live: bool = True) -> DataFrame:
    """Per book: copies sold, revenue and line count."""
    return (sales(t, live)
            .groupBy("book_id")
            .agg(F.sum("quantity").alias("copies_sold"),
                 F.sum("line_total").alias("revenue"),
                 F.count(F.lit(1)).alias("lines")))


def customer_spend(t: Tables, live: bool = True) -> DataFrame:
    """Per customer with lines: distinct orders with lines, spend, first and last order date.

    Aggregates to order grain first, so the distinct order count needs no
    row-multiplying expand.
    """
    return (order_totals(t, live)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_total").alias("spend"),
                 F.sum("lines").alias("lines"),
                 F.min("order_date").alias("first_order"),
                 F.max("order_date").alias("last_order")))


def distinct_reviews(t: Tables) -> DataFrame:
    """Reviews with identical copies removed (copies share `review_id`)."""
    return t.reviews.dropDuplicates(["review_id"])


def category_links(t: Tables) -> DataFrame:
    """Distinct (book_id, category_id) links."""
    return t.book_categories.select("book_id", "category_id").dropDuplicates()


def author_links(t: Tables) -> DataFrame:
    """Distinct (book_id, author_id) links."""
    return t.book_authors.select("book_id", "author_id").dropDuplicates()


def name_list(links: DataFrame, names: DataFrame, key: str, name_col: str, out: str) -> DataFrame:
    """Per book: the distinct linked names, sorted by binary order and joined with ', '.

    Links may repeat; those to missing names drop out in the inner join. A book
    without names has NULL, which a left join from the book table keeps.
    """
    found = F.collect_set(name_col)
    return (links.join(names.select(key, name_col), key)
            .groupBy("book_id")
            .agg(F.when(F.size(found) > 0, F.array_join(F.array_sort(found), ", ")).alias(out)))
