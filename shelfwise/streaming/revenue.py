"""Daily live revenue kept current as orders and lines stream in, in any interleaving.

Orders and lines arrive as two streams merged into one. Each micro-batch
stores its new orders and lines, then recomputes only the days it touched:
the days of its new orders and the days of the orders its new lines belong
to. A line that arrives before its order is counted when the order arrives;
a late order updates its own, older day. Nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.columns import as_decimal, is_live, line_total
from shelfwise.streaming.batches import ensure_table, latest, read_table, write_batch

ORDERS_SCHEMA = "order_id bigint, customer_id bigint, order_date timestamp_ntz, status string"
ITEMS_SCHEMA = "order_item_id bigint, order_id bigint, book_id bigint, quantity int, unit_price decimal(8,2)"
DAILY_SCHEMA = "order_date date, orders bigint, revenue decimal(18,2)"
MERGED = ["kind", "order_id", "customer_id", "order_date", "status", "order_item_id", "book_id", "quantity",
          "unit_price"]


def merge_feeds(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One stream of tagged rows from an order stream and a line stream."""
    o = orders.select(F.lit("order").alias("kind"), "order_id", "customer_id", "order_date", "status",
                      F.lit(None).cast("bigint").alias("order_item_id"), F.lit(None).cast("bigint").alias("book_id"),
                      F.lit(None).cast("int").alias("quantity"), F.lit(None).cast("decimal(8,2)").alias("unit_price"))
    i = items.select(F.lit("item").alias("kind"), "order_id", F.lit(None).cast("bigint").alias("customer_id"),
                     F.lit(None).cast("timestamp_ntz").alias("order_date"), F.lit(None).cast("string").alias("status"),
                     "order_item_id", "book_id", "quantity", "unit_price")
    return o.unionByName(i)


def daily_live_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per day with live sales: distinct orders and revenue over distinct lines."""
    lines = items.dropDuplicates(["order_item_id"]).withColumn("line_total", line_total())
    return (orders.filter(is_live("status")).dropDuplicates(["order_id"]).join(lines, "order_id")
            .groupBy(F.to_date("order_date").alias("order_date"))
            .agg(F.countDistinct("order_id").alias("orders"), as_decimal(F.sum("line_total")).alias("revenue")))


def start_revenue_stream(orders: DataFrame, items: DataFrame, folder: str, checkpoint: str,
                         trigger: dict[str, object] | None = None) -> StreamingQuery:
    spark = orders.sparkSession
    orders_t, items_t, daily_t = f"{folder}/orders", f"{folder}/items", f"{folder}/daily"
    for path, schema in [(orders_t, ORDERS_SCHEMA), (items_t, ITEMS_SCHEMA), (daily_t, DAILY_SCHEMA)]:
        ensure_table(spark, path, schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        b = batch.checkpoint(eager=True)
        write_batch(b.filter(F.col("kind") == "order").select("order_id", "customer_id", "order_date", "status"),
                    orders_t, batch_id)
        write_batch(b.filter(F.col("kind") == "item")
                    .select("order_item_id", "order_id", "book_id", "quantity", "unit_price"), items_t, batch_id)
        all_orders = read_table(spark, orders_t).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        all_items = read_table(spark, items_t).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        touched_orders = b.select("order_id").distinct()
        days = (all_orders.join(touched_orders, "order_id", "left_semi")
                .select(F.to_date("order_date").alias("day")).distinct())
        day_orders = (all_orders.withColumn("day", F.to_date("order_date")).join(days, "day", "left_semi")
                      .drop("day"))
        day_items = all_items.join(day_orders.select("order_id"), "order_id", "left_semi")
        write_batch(daily_live_revenue(day_orders, day_items), daily_t, batch_id)

    writer = merge_feeds(orders, items).writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return latest(read_table(spark, f"{folder}/daily"), ["order_date"], ["orders", "revenue"])
