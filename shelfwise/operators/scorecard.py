"""The store's monthly management scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import as_decimal, mean_half_up, normalized_status, pct
from shelfwise.plans import facts
from shelfwise.sources.tables import Tables, table_job


def _switches(events: DataFrame, key: str, **states: Column) -> DataFrame:
    """Per month, by how much the number of keys in each state changes.

    `events` has one row per key and month in which something happened, so a
    window over one key never holds more rows than the calendar has months.
    """
    w = Window.partitionBy(key).orderBy("month")
    flags = events.select(key, "month", *[F.coalesce(s, F.lit(False)).cast("int").alias(n) for n, s in states.items()])
    steps = flags.select("month", *[(F.col(n) - F.coalesce(F.lag(n).over(w), F.lit(0))).alias(n) for n in states])
    return steps.groupBy("month").agg(*[F.sum(n).alias(n) for n in states])


def _customer_states(t: Tables, first: DataFrame) -> DataFrame:
    """Monthly changes in registered, active, repeat and high-value customers.

    What a customer did before registering counts from the month of registration.
    """
    since = F.greatest(F.trunc("created_at", "month"), F.col("first"))
    customers = (t.customers.groupBy("customer_id").agg(F.min("created_at").alias("created_at"))
                 .crossJoin(F.broadcast(first)).select("customer_id", since.alias("since")))
    month = F.trunc("order_date", "month").alias("month")
    placed = (facts.orders(t).groupBy("customer_id", month).agg(F.countDistinct("order_id").alias("orders"))
              .withColumn("spend", F.lit(None).cast("decimal(38,2)")))
    spent = (facts.order_totals(t).groupBy("customer_id", month)
             .agg(F.sum("order_total").cast("decimal(38,2)").alias("spend")).withColumn("orders", F.lit(0).cast("long")))
    joined = customers.select("customer_id", F.col("since").alias("month"), F.lit(0).cast("long").alias("orders"),
                              F.lit(0).cast("decimal(38,2)").alias("spend"))
    active = placed.unionByName(spent).join(customers, "customer_id").withColumn("month", F.greatest("month", "since"))
    per_month = (active.drop("since").unionByName(joined).groupBy("customer_id", "month")
                 .agg(F.sum("orders").alias("orders"), F.sum("spend").alias("spend")))
    so_far = (Window.partitionBy("customer_id").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = per_month.select("customer_id", "month", F.sum("orders").over(so_far).alias("orders"),
                              F.sum("spend").over(so_far).alias("spend"))
    return _switches(totals, "customer_id", registered=F.lit(True), active=F.col("orders") >= 1,
                     repeat=F.col("orders") >= 2, high_value=F.col("spend") >= 10000)


def _open_orders(t: Tables) -> DataFrame:
    """Monthly changes in the number of orders that wait for shipment."""
    placed = (t.book_orders.filter(F.col("order_date").isNotNull()).groupBy("order_id")
              .agg(F.trunc(F.min("order_date"), "month").alias("placed")))
    waiting = F.coalesce(normalized_status("new_status").isin("pending", "processing"), F.lit(False))
    changes = (t.order_status_log.filter(F.col("changed_at").isNotNull())
               .groupBy("order_id", F.trunc("changed_at", "month").alias("month"))
               .agg(F.max(F.struct("changed_at", "log_id", waiting.alias("open"))).alias("last"))
               .join(placed, "order_id").select("order_id", F.greatest("month", "placed").alias("month"), "last"))
    new = placed.select("order_id", F.col("placed").alias("month"),
                        F.lit(None).cast(changes.schema["last"].dataType).alias("last"))
    # An order without a change is open; max ignores the NULL of its first row.
    states = changes.unionByName(new).groupBy("order_id", "month").agg(F.max("last.changed_at").alias("_at"),
                                                                      F.max("last").alias("last"))
    return _switches(states, "order_id", open_orders=F.col("_at").isNull() | F.col("last.open"))


@table_job
def monthly_scorecard(t: Tables) -> DataFrame:
    """Revenue, order value, prepaid share, customer activity and open orders, for every calendar month.

    Figures as of a month's end are kept as monthly changes per customer or
    order, then added up over the calendar, so the history is read once and
    not once per month.
    """
    month = F.trunc("order_date", "month")
    span = t.book_orders.agg(F.min(month).alias("first"), F.max(month).alias("last"))
    calendar = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    revenue = (facts.order_totals(t).groupBy(month.alias("month"))
               .agg(F.sum("order_total").alias("revenue"), F.count("order_total").alias("priced")))
    prepaid = F.col("payment_method") != "Cash on Delivery"
    payments = (t.payments.dropDuplicates().groupBy(F.trunc("payment_date", "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("payments"), F.count_if(prepaid).alias("prepaid")))
    row = calendar
    for part in (revenue, payments, _customer_states(t, span.select("first")), _open_orders(t)):
        row = row.join(part, "month", "left")
    # One row per calendar month, so a window over all of them is small.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = ["registered", "active", "repeat", "high_value", "open_orders"]
    row = row.withColumns({s: F.coalesce(F.sum(s).over(so_far), F.lit(0)).cast("bigint") for s in states})
    return row.select(
        F.date_format("month", "yyyy-MM").alias("month"), as_decimal(F.coalesce("revenue", F.lit(0))).alias("revenue"),
        mean_half_up("revenue", "priced").alias("avg_order_value"),
        pct("prepaid", "payments", precision=5).alias("prepaid_pct"),
        pct("active", "registered", precision=5).alias("active_pct"),
        pct("repeat", "active", precision=5).alias("repeat_pct"),
        F.col("high_value").alias("high_value_customers"), "open_orders").orderBy("month")
