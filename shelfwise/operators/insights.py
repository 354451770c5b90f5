"""Figures behind the written business insights, plus two reconciliation jobs.

`published_customer_ltv` reproduces the dashboard's customer value, which
multiplies spend by review and wishlist rows, beside the true value, so the
two can be reconciled. `payment_reconciliation` re-derives every order's
expected payment and reports the stored ones that are missing or differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    as_decimal, half_up_div, line_total, mean_half_up, money_pct, month_key, normalized_status, pct,
    spend_tier,
)
from shelfwise.operators.business import monthly_live_revenue
from shelfwise.operators.views import latest_payment
from shelfwise.plans import facts
from shelfwise.sources.tables import Tables, table_job


@table_job
def customer_activation(t: Tables) -> DataFrame:
    """Registered customers, those with a live order, and those with more than one."""
    live = facts.orders(t).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    c = (t.customers.select("customer_id").join(live, "customer_id", "left")
         .agg(F.count(F.lit(1)).alias("registered"),
              F.count_if(F.col("n") >= 1).alias("active"),
              F.count_if(F.col("n") > 1).alias("repeat_buyers")))
    return c.select("registered", "active", "repeat_buyers",
                    pct("active", "registered").alias("active_pct"),
                    pct("repeat_buyers", "active").alias("repeat_pct"))


@table_job
def revenue_vs_baseline(t: Tables, from_month: str = "2022-01", to_month: str = "2022-06") -> DataFrame:
    """Each month's live revenue against the mean monthly revenue of a baseline period.

    The deviation uses the exact (unrounded) baseline:
    100 * (revenue - S/k) / (S/k) = 100 * (revenue * k - S) / S.
    """
    m = monthly_live_revenue(t)
    base = (m.filter((F.col("month") >= from_month) & (F.col("month") <= to_month))
            .agg(F.sum("revenue").alias("base_sum"), F.count(F.lit(1)).alias("base_months")))
    above = F.col("revenue") * F.col("base_months").cast("decimal(10,0)") - F.col("base_sum")
    return (m.crossJoin(F.broadcast(base))
            .select("month", as_decimal("revenue").alias("revenue"),
                    mean_half_up("base_sum", "base_months").alias("baseline"),
                    money_pct(above, "base_sum", precision=12).alias("deviation_pct"))
            .orderBy("month"))


@table_job
def revenue_concentration(t: Tables, n: int = 10) -> DataFrame:
    """Share of live revenue earned by the top n books, and their share of the catalog."""
    per_book = facts.book_sales(t).join(t.books.select("book_id"), "book_id", "left_semi")
    top = (per_book.orderBy(F.desc("revenue"), "book_id").limit(n)
           .agg(F.sum("revenue").alias("top_revenue")))
    everything = per_book.agg(F.sum("revenue").alias("all_revenue"))
    catalog = t.books.agg(F.count(F.lit(1)).alias("catalog"))
    return (top.crossJoin(everything).crossJoin(catalog)
            .select(as_decimal("top_revenue").alias("top_revenue"),
                    money_pct("top_revenue", "all_revenue").alias("revenue_pct"),
                    pct(F.lit(n), "catalog", scale=4, precision=9).alias("catalog_pct")))


@table_job
def segment_revenue(t: Tables) -> DataFrame:
    """Revenue, share and spend per head for each live-spend tier."""
    buyers = facts.customer_spend(t).join(t.customers.select("customer_id"), "customer_id", "left_semi")
    tiers = (buyers.groupBy(spend_tier("spend").alias("spending_tier"))
             .agg(F.count(F.lit(1)).alias("customers"), F.sum("spend").alias("revenue")))
    total = tiers.agg(F.sum("revenue").alias("all_revenue"))
    return (tiers.crossJoin(F.broadcast(total))
            .select("spending_tier", "customers", as_decimal("revenue").alias("revenue"),
                    money_pct("revenue", "all_revenue").alias("revenue_pct"),
                    mean_half_up("revenue", "customers").alias("avg_spend"))
            .orderBy(F.desc("revenue")))


@table_job
def category_link_share(t: Tables) -> DataFrame:
    """Each category's share of all distinct book-category links, and links per linked book."""
    links = facts.category_links(t)
    per_cat = links.groupBy("category_id").agg(F.count(F.lit(1)).alias("links"))
    totals = links.agg(F.count(F.lit(1)).alias("all_links"), F.countDistinct("book_id").alias("books"))
    return (per_cat.join(t.categories.select("category_id", "category_name"), "category_id")
            .crossJoin(F.broadcast(totals))
            .select("category_name", "links", pct("links", "all_links").alias("link_pct"),
                    half_up_div("all_links", "books", precision=10).alias("links_per_book"))
            .orderBy(F.desc("links"), "category_name"))


@table_job
def payment_mix(t: Tables) -> DataFrame:
    """Share of payments per method over every status, and the share not paid on delivery."""
    p = t.payments
    per_method = p.groupBy("payment_method").agg(F.countDistinct("order_id").alias("orders"),
                                                 F.count(F.lit(1)).alias("payments"))
    totals = p.agg(F.count(F.lit(1)).alias("all_payments"),
                   F.count_if(F.col("payment_method") != "Cash on Delivery").alias("prepaid"))
    return (per_method.crossJoin(F.broadcast(totals))
            .select("payment_method", "orders", pct("payments", "all_payments").alias("pct"),
                    pct("prepaid", "all_payments").alias("prepaid_pct"))
            .orderBy(F.desc("orders"), F.col("payment_method").asc_nulls_last()))


@table_job
def fulfilment_backlog(t: Tables) -> DataFrame:
    """Number and committed value of orders still pending or processing (both rows always present)."""
    label = (F.when(normalized_status() == "pending", F.lit("Pending"))
             .when(normalized_status() == "processing", F.lit("Processing")))
    open_orders = t.book_orders.select("order_id", label.alias("status")).filter(F.col("status").isNotNull())
    counts = open_orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    value = (open_orders.join(facts.distinct_items(t), "order_id")
             .groupBy("status").agg(F.sum(line_total()).alias("committed")))
    statuses = t.spark.createDataFrame([("Pending",), ("Processing",)], "status string")
    return (statuses.join(counts, "status", "left").join(value, "status", "left")
            .select("status", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    as_decimal(F.coalesce("committed", F.lit(0))).alias("committed_revenue")))


@table_job
def published_customer_ltv(t: Tables) -> DataFrame:
    """Per customer with an order: true line value and the dashboard's value inflated by
    max(1, review rows) * max(1, wishlist rows)."""
    ordered = t.book_orders.select("customer_id").distinct()
    value = facts.sales(t, live=False).groupBy("customer_id").agg(F.sum("line_total").alias("v"))
    reviews = facts.distinct_reviews(t).groupBy("customer_id").agg(F.count(F.lit(1)).alias("r"))
    wishes = t.wishlists.groupBy("customer_id").agg(F.count(F.lit(1)).alias("w"))
    factor = (F.greatest(F.coalesce("r", F.lit(0)), F.lit(1)) * F.greatest(F.coalesce("w", F.lit(0)), F.lit(1)))
    true_value = F.coalesce(F.col("v"), F.lit(0).cast("decimal(29,2)"))
    return (t.customers.select("customer_id").join(ordered, "customer_id", "left_semi")
            .join(value, "customer_id", "left").join(reviews, "customer_id", "left")
            .join(wishes, "customer_id", "left")
            .select("customer_id", as_decimal(true_value).alias("true_value"),
                    as_decimal(true_value * factor.cast("decimal(20,0)"), 22).alias("published_value")))


@table_job
def payment_reconciliation(t: Tables) -> DataFrame:
    """Orders whose stored payment is missing or differs from the payment their lines imply."""
    lines = facts.distinct_items(t).filter((F.col("quantity") > 0) & F.col("unit_price").isNotNull())
    expected = lines.groupBy("order_id").agg(F.sum(line_total()).alias("expected_amount"))
    stored = latest_payment(t).select("order_id", F.col("amount").alias("stored_amount"),
                                      F.col("payment_status").alias("stored_status"), "payment_method")
    s = normalized_status()
    rule = (F.when(s == "cancelled", F.lit("Refunded"))
            .when((s == "pending") & (F.col("payment_method") == "Cash on Delivery"), F.lit("Pending"))
            .otherwise(F.lit("Completed")))
    return (t.book_orders.select("order_id", "status").join(expected, "order_id")
            .join(stored, "order_id", "left")
            .withColumn("expected_status", rule)
            .filter(F.col("stored_amount").isNull()
                    | (F.col("stored_amount") != F.col("expected_amount"))
                    | ~F.col("stored_status").eqNullSafe(F.col("expected_status")))
            .select("order_id", as_decimal("expected_amount").alias("expected_amount"), "expected_status",
                    "stored_amount", "stored_status"))


@table_job
def cohort_retention(t: Tables) -> DataFrame:
    """Monthly buyer cohorts and how many of each come back in later months.

    A customer's cohort is the calendar month of their first live order; they
    are active in every month in which they place a live order (with or
    without lines). One row per cohort and month offset with any active
    customer: cohort size, active customers and their percentage of the
    cohort. Orders are reduced to distinct (customer, month) pairs first, so
    the per-customer window holds at most one row per calendar month however
    many orders a customer places.
    """
    month_index = F.year("order_date") * 12 + F.month("order_date")
    active = (facts.orders(t).select("customer_id", month_key("order_date").alias("month"),
                                     month_index.alias("_m"))
              .distinct())
    per_customer = Window.partitionBy("customer_id")
    tagged = (active.withColumn("_first", F.min("_m").over(per_customer))
              .withColumn("cohort_month", F.min_by("month", "_m").over(per_customer)))
    counts = (tagged.groupBy("cohort_month", (F.col("_m") - F.col("_first")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = counts.filter(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", F.col("months_since").cast("int").alias("months_since"), "cohort_size",
                    "active_customers", pct("active_customers", "cohort_size").alias("retention_pct"))
            .orderBy("cohort_month", "months_since"))
