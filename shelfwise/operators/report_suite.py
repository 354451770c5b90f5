"""Run every business and window report together and write each result.

Most reports start from the same sales lines (orders joined to their distinct
lines). The suite writes those once, and each report reads the columns it needs
from there instead of repeating the join. Reports are submitted from a few
driver threads at once: each one is a distributed job, and running several side
by side keeps a large cluster busy while a small report's last stage drains.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import business, windows
from shelfwise.plans import facts
from shelfwise.session import output_folder
from shelfwise.sources.tables import Tables, table_job

# The thirty business reports, in the order the store publishes them.
BUSINESS_REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "most_expensive_books": business.most_expensive_books,
    "books_by_language": business.books_by_language,
    "prolific_authors": business.prolific_authors,
    "category_price_rating": business.category_price_rating,
    "low_stock_books": business.low_stock_books,
    "inventory_value": business.inventory_value,
    "hidden_gems": business.hidden_gems,
    "books_by_decade": business.books_by_decade,
    "sales_totals": business.sales_totals,
    "revenue_trend": business.revenue_trend,
    "best_sellers": business.best_sellers,
    "average_order_value": business.average_order_value,
    "category_revenue": business.category_revenue,
    "order_status_share": business.order_status_share,
    "payment_method_stats": business.payment_method_stats,
    "top_customers": business.top_customers,
    "customers_without_orders": business.customers_without_orders,
    "above_average_spenders": business.above_average_spenders,
    "spending_segments": business.spending_segments,
    "repeat_customers": business.repeat_customers,
    "latest_orders": business.latest_orders,
    "rating_distribution": business.rating_distribution,
    "most_reviewed_books": business.most_reviewed_books,
    "wishlisted_low_stock": business.wishlisted_low_stock,
    "reviewer_share": business.reviewer_share,
    "wishlisted_never_ordered": business.wishlisted_never_ordered,
    "author_revenue_share": business.author_revenue_share,
    "mom_growth_calendar": business.mom_growth_calendar,
    "above_category_price": business.above_category_price,
    "business_health": business.business_health,
}

# The fifteen window reports (rankings, running totals, period comparisons).
WINDOW_REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "category_revenue_rank": windows.category_revenue_rank,
    "category_top_sellers": windows.category_top_sellers,
    "spending_quartiles": windows.spending_quartiles,
    "rating_dense_rank": windows.rating_dense_rank,
    "cumulative_revenue": windows.cumulative_revenue,
    "customer_order_number": windows.customer_order_number,
    "cumulative_units_sold": windows.cumulative_units_sold,
    "moving_average_orders": windows.moving_average_orders,
    "rolling_revenue": windows.rolling_revenue,
    "mom_growth_lag": windows.mom_growth_lag,
    "previous_order": windows.previous_order,
    "next_order": windows.next_order,
    "customer_lifespan": windows.customer_lifespan,
    "price_extremes": windows.price_extremes,
    "customer_pareto": windows.customer_pareto,
}


# The store tables the reports read.
REPORT_TABLES = ["books", "authors", "book_authors", "categories", "book_categories", "customers",
                 "book_orders", "order_items", "payments", "reviews", "wishlists"]


def all_reports() -> list[tuple[str, str, Callable[[Tables], DataFrame]]]:
    """(family, report name, job) for all forty-five reports."""
    return ([("business", n, f) for n, f in BUSINESS_REPORTS.items()]
            + [("window", n, f) for n, f in WINDOW_REPORTS.items()])


@table_job
def sql_report_suite(t: Tables, out_dir: str | None = None, parallel: int = 4) -> DataFrame:
    """Write every report as Parquet under `out_dir/<family>/<report>`.

    Returns one row per report (family, report, rows, path) counted from what
    was written, so the summary reflects the files and not a second run of
    the reports. When no folder is given, a new one under the shared
    checkpoint folder is used; a report's folder must not already exist.
    """
    out = (out_dir or output_folder(t.spark, "sql_report_suite")).rstrip("/")
    reports = all_reports()
    for name in REPORT_TABLES:  # open every table before the threads share the bundle
        t.table(name)
    t = facts.with_sales(t)

    def write(item: tuple[str, str, Callable[[Tables], DataFrame]]) -> str:
        family, name, job = item
        path = f"{out}/{family}/{name}"
        job(t).write.mode("errorifexists").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        paths = list(pool.map(write, reports))

    summaries = [t.spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(family).alias("family"), F.lit(name).alias("report"), "rows",
                         F.lit(path).alias("path"))
                 for (family, name, _), path in zip(reports, paths)]
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result
