"""Headline KPIs and the data behind the dashboard charts.

`kpi_summary` is the whole KPI job: it computes the thirteen KPIs as one row
of one-row aggregates, unpivots them to (kpi, value), writes them as a headed
CSV and writes every chart data set beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    as_decimal, half_up_div, mean_half_up, pct,
)
from shelfwise.operators.business import (
    order_status_share, payment_method_stats, spending_segments, with_grand_total,
)
from shelfwise.operators.views import monthly_revenue
from shelfwise.plans import facts
from shelfwise.session import output_folder
from shelfwise.sources.exports import export_csv
from shelfwise.sources.tables import Tables, table_job

# Segment labels used on the segments chart, best first.
SEGMENT_CHART_LABELS = ("High Value (₹10K+)", "Medium Value (₹5-10K)", "Low Value (<₹5K)")

# The thirteen KPIs, in the order they are published.
KPI_NAMES = [
    "total_books", "total_customers", "total_orders", "total_revenue", "total_reviews",
    "avg_customer_ltv", "avg_orders_per_customer", "repeat_rate", "avg_order_value",
    "revenue_per_customer", "avg_book_price", "avg_book_rating", "total_inventory_units",
]


@table_job
def kpi_health(t: Tables) -> DataFrame:
    """Books, customers, live orders, live revenue and distinct reviews."""
    books = t.books.agg(F.count(F.lit(1)).alias("total_books"))
    customers = t.customers.agg(F.count(F.lit(1)).alias("total_customers"))
    orders = facts.orders(t).agg(F.count(F.lit(1)).alias("total_orders"))
    revenue = facts.order_totals(t).agg(as_decimal(F.sum("order_total")).alias("total_revenue"))
    reviews = t.reviews.select("review_id").distinct().agg(F.count(F.lit(1)).alias("total_reviews"))
    return books.crossJoin(customers).crossJoin(orders).crossJoin(revenue).crossJoin(reviews)


def _customer_values(t: Tables) -> DataFrame:
    """Per customer of customers with an order of any status: orders and line value (0 without lines)."""
    orders = t.book_orders.join(t.customers.select("customer_id"), "customer_id", "left_semi")
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    value = facts.sales(t, live=False).groupBy("customer_id").agg(F.sum("line_total").alias("value"))
    return (per_customer.join(value, "customer_id", "left")
            .withColumn("value", F.coalesce(F.col("value"), F.lit(0).cast("decimal(29,2)"))))


@table_job
def kpi_customers(t: Tables) -> DataFrame:
    """Mean value, mean order count and repeat rate over customers who have ordered."""
    c = _customer_values(t).agg(F.sum("value").alias("v"), F.sum("orders").alias("o"),
                                F.count(F.lit(1)).alias("n"), F.count_if(F.col("orders") > 1).alias("r"))
    return c.select(mean_half_up("v", "n").alias("avg_customer_ltv"),
                    half_up_div("o", "n", precision=10).alias("avg_orders_per_customer"),
                    (F.col("r").cast("double") * 100 / F.col("n").cast("double")).alias("repeat_rate"))


@table_job
def kpi_revenue(t: Tables) -> DataFrame:
    """Mean live order total and live revenue per distinct buyer."""
    o = facts.order_totals(t).agg(F.sum("order_total").alias("s"), F.count("order_total").alias("n"),
                                  F.countDistinct("customer_id").alias("buyers"))
    return o.select(mean_half_up("s", "n").alias("avg_order_value"),
                    mean_half_up("s", "buyers").alias("revenue_per_customer"))


@table_job
def kpi_catalog(t: Tables) -> DataFrame:
    """Mean price, mean rating and units in stock over rated books."""
    b = (t.books.filter(F.col("avg_rating").isNotNull())
         .agg(F.sum("price").alias("p"), F.sum("avg_rating").alias("r"), F.count(F.lit(1)).alias("n"),
              F.sum("stock").cast("bigint").alias("total_inventory_units")))
    return b.select(mean_half_up("p", "n", precision=10).alias("avg_book_price"),
                    mean_half_up("r", "n", precision=10).alias("avg_book_rating"),
                    "total_inventory_units")


@table_job
def chart_top_books(t: Tables, n: int = 10) -> DataFrame:
    """The n books with the most revenue over lines of any status."""
    return (facts.distinct_items(t).groupBy("book_id")
            .agg(F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).alias("revenue"))
            .filter(F.col("revenue") > 0)
            .join(t.books.select("book_id", "title"), "book_id")
            .orderBy(F.desc("revenue"), "book_id").limit(n)
            .select("book_id", "title", as_decimal("revenue").alias("total_revenue")))


@table_job
def chart_categories(t: Tables, n: int = 10) -> DataFrame:
    """The n categories with the most books and each one's share of those n, to one decimal."""
    top = (facts.category_links(t).groupBy("category_id").agg(F.count(F.lit(1)).alias("book_count"))
           .join(t.categories.select("category_id", "category_name"), "category_id")
           .orderBy(F.desc("book_count"), "category_id").limit(n))
    return (with_grand_total(top, "book_count", "top_books")
            .select("category_name", "book_count", pct("book_count", "top_books", scale=1, precision=5).alias("pct"))
            .orderBy(F.desc("book_count"), "category_name"))


@table_job
def chart_segments(t: Tables) -> DataFrame:
    """Buyers per live-spend segment with chart labels; every buyer id counts."""
    tier = (F.when(F.col("spend") >= 10000, F.lit(SEGMENT_CHART_LABELS[0]))
            .when(F.col("spend") >= 5000, F.lit(SEGMENT_CHART_LABELS[1]))
            .otherwise(F.lit(SEGMENT_CHART_LABELS[2])))
    return (facts.customer_spend(t).groupBy(tier.alias("spending_tier"))
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(F.desc("customer_count")))


@table_job
def chart_payment_methods(t: Tables) -> DataFrame:
    """Completed payments per method, by count."""
    return (t.payments.filter(F.col("payment_status") == "Completed")
            .groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("count"), as_decimal(F.sum("amount")).alias("total_amount"))
            .orderBy(F.desc("count"), F.col("payment_method").asc_nulls_last()))


def kpi_row(t: Tables) -> DataFrame:
    """The thirteen KPIs as one row of doubles."""
    health = kpi_health(t)
    row = (health.crossJoin(kpi_customers(t)).crossJoin(kpi_revenue(t)).crossJoin(kpi_catalog(t)))
    return row.select(*[F.col(k).cast("double").alias(k) for k in KPI_NAMES])


def chart_data(t: Tables) -> dict[str, DataFrame]:
    """The data sets behind the dashboard's charts."""
    return {
        "monthly_revenue": monthly_revenue(t),
        "top_books": chart_top_books(t),
        "categories": chart_categories(t),
        "segments": chart_segments(t),
        "order_statuses": order_status_share(t),
        "payment_methods": chart_payment_methods(t),
    }


@table_job
def kpi_summary(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Compute the thirteen KPIs, write them as a headed two-column CSV, write the chart data sets.

    Returns the KPI table as read back from the written CSV. Nothing depends
    on the clock. When no folder is given, a new one under the shared
    checkpoint folder is used.
    """
    out = out_dir or output_folder(t.spark, "kpi_summary")
    t = facts.with_sales(t)
    kpis = kpi_row(t).unpivot([], KPI_NAMES, "kpi", "value")
    # Thirteen rows: one file is the natural form of this export.
    export_csv(kpis.coalesce(1), f"{out}/kpi_summary")
    for name, frame in chart_data(t).items():
        export_csv(frame, f"{out}/charts/{name}")
    return t.spark.read.schema("kpi string, value double").option("header", True).csv(f"{out}/kpi_summary")
