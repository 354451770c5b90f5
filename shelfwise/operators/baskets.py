"""What customers buy together: the books that share orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import pct
from shelfwise.plans import facts
from shelfwise.sources.tables import Tables, table_job


@table_job
def bought_together(t: Tables, n: int = 5) -> DataFrame:
    """For each book, the n other books that share the most live orders with it.

    An order's distinct books form one basket, so repeated lines change
    nothing. Each pair is counted once, in one direction, and mirrored only
    after counting; a book that is in a third of all orders is thus spread
    over its partners before the shuffle.
    """
    baskets = (facts.orders(t).select("order_id").join(t.order_items.select("order_id", "book_id"), "order_id")
               .groupBy("order_id").agg(F.sort_array(F.collect_set("book_id")).alias("books")))
    total = baskets.agg(F.count(F.lit(1)).alias("baskets"))
    holding = baskets.select(F.explode("books").alias("book_id")).groupBy("book_id").agg(F.count(F.lit(1)).alias("held"))
    pairs = (baskets.select("books", F.explode("books").alias("a")).select("a", F.explode("books").alias("b"))
             .filter(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together")))
    both_ways = F.inline(F.array(F.struct(F.col("a").alias("book_id"), F.col("b").alias("other_book_id")),
                                 F.struct(F.col("b").alias("book_id"), F.col("a").alias("other_book_id"))))
    place = Window.partitionBy("book_id").orderBy(F.desc("orders_together"), "other_held", "other_book_id")
    together = F.col("orders_together").cast("double")
    return (pairs.select("orders_together", both_ways)
            .join(holding.select(F.col("book_id").alias("other_book_id"), F.col("held").alias("other_held")),
                  "other_book_id")
            .withColumn("position", F.row_number().over(place)).filter(F.col("position") <= n)
            .join(holding, "book_id").crossJoin(F.broadcast(total))
            .select("book_id", "position", "other_book_id", "orders_together",
                    pct("orders_together", "held", precision=5).alias("confidence_pct"),
                    (together * F.col("baskets") / (F.col("held").cast("double") * F.col("other_held"))).alias("lift")))
