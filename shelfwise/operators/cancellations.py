"""Why orders are lost: when they are cancelled, and what that costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import CANCELLED, as_decimal, line_total, month_key, normalized_status, pct
from shelfwise.plans import facts
from shelfwise.sources.tables import Tables, table_job


@table_job
def cancellation_causes(t: Tables) -> DataFrame:
    """Cancelled orders per month of ordering and stage they had reached, with failed payments and lost revenue.

    The status log decides when an order was cancelled, so one that was
    cancelled and later revived counts too. A failed payment counts if it came
    before the cancellation. Log and payments are reduced to one row per order
    first, and only lines of cancelled orders are checked for copies.
    """
    cancelled = (t.order_status_log.filter(normalized_status("new_status") == CANCELLED).groupBy("order_id")
                 .agg(F.min(F.struct("changed_at", "log_id", normalized_status("old_status").alias("stage"))).alias("change"))
                 .select("order_id", "change.changed_at", "change.stage"))
    failed = (t.payments.filter(normalized_status("payment_status") == "failed")
              .groupBy("order_id").agg(F.min("payment_date").alias("failed_at")))
    placed = t.book_orders.select("order_id", "order_date", month_key("order_date").alias("month"))
    lost = placed.join(cancelled, "order_id")
    amounts = (t.order_items.select(*facts.ITEM_COLUMNS).join(lost.select("order_id"), "order_id", "left_semi").distinct()
               .groupBy("order_id").agg(F.sum(line_total()).alias("amount")))
    hours = (F.unix_micros(F.col("changed_at").cast("timestamp"))
             - F.unix_micros(F.col("order_date").cast("timestamp"))) / F.lit(3_600_000_000)
    stages = (lost.join(failed, "order_id", "left").join(amounts, "order_id", "left").groupBy("month", "stage")
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.count_if(F.col("failed_at") < F.col("changed_at")).alias("after_failed_payment"),
                   as_decimal(F.coalesce(F.sum("amount"), F.lit(0))).alias("lost_revenue"),
                   F.avg(hours).alias("avg_hours")))
    months = placed.groupBy("month").agg(F.count(F.lit(1)).alias("placed"))
    return (stages.join(months, "month")
            .select("month", "stage", "orders", pct("orders", "placed", precision=5).alias("pct_of_month"),
                    "after_failed_payment", "lost_revenue", "avg_hours").orderBy("month", "stage"))
