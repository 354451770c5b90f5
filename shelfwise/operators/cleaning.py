"""Cleaning and exploratory profiling of the catalog and of sales lines.

Unlike the SQL reports, cleaned sales keep repeated line rows and drop only
orders whose status is exactly 'Cancelled' (a NULL status is kept), which is
how the cleaning step has always filtered. `cleaning_eda_run` runs the whole
job and exports the cleaned tables as headed CSV.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    PRICE_BANDS, as_decimal, half_up_div, line_total, mean_half_up, month_key, price_band, unscaled,
)
from shelfwise.session import output_folder, stage
from shelfwise.sources.exports import export_csv
from shelfwise.sources.tables import Tables, table_job

log = logging.getLogger(__name__)

# The columns a deduplicated book row keeps, key first.
DEDUPED_BOOK_COLUMNS = ["book_id", "title", "price", "stock"]

EXTRACT_COLUMNS = ["book_id", "title", "language", "num_pages", "publish_date", "avg_rating",
                   "num_ratings", "num_reviews", "price", "stock"]


@table_job
def extract_books(t: Tables) -> DataFrame:
    """The catalog columns the cleaning step works on."""
    return t.books.select(*EXTRACT_COLUMNS)


@table_job
def extract_sales(t: Tables) -> DataFrame:
    """Order lines of every status joined to their order header; repeated rows kept."""
    o = t.book_orders.select("order_id", "customer_id", "order_date", "status")
    return (t.order_items.join(o, "order_id")
            .select("order_item_id", "order_id", "customer_id", "order_date", "status", "book_id", "quantity",
                    "unit_price", as_decimal(line_total()).alias("line_total")))


@table_job
def profile_missing(t: Tables) -> DataFrame:
    """NULL count per column of the books extract, only for columns that have some.

    One pass computes every count; the one-row result is unpivoted.
    """
    counts = extract_books(t).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in EXTRACT_COLUMNS])
    return (counts.unpivot([], EXTRACT_COLUMNS, "column_name", "n_missing")
            .filter(F.col("n_missing") > 0))


def with_file_order(df: DataFrame) -> DataFrame:
    """Add `_file` and `_row`: the source file and the row's position in it."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


@table_job
def dedupe_books(t: Tables, report: Callable[[int], None] | None = None) -> DataFrame:
    """One row per book_id: the first in file order when a book_id repeats.

    `min_by` over (file, position) is an aggregate, so a repeated id never
    needs a sort of its whole group, and only the kept columns travel through
    the shuffle. The number of removed rows is counted by one aggregate over
    the table and handed to `report` (by default it is logged).
    """
    ordered = with_file_order(t.books).select(*DEDUPED_BOOK_COLUMNS, "_file", "_row")
    first = F.min_by(F.struct(*DEDUPED_BOOK_COLUMNS[1:]), F.struct("_file", "_row"))
    removed = duplicate_book_rows(t).first()["n_duplicates"]
    (report or _log_removed_books)(int(removed or 0))
    return (ordered.groupBy("book_id").agg(first.alias("b"))
            .select("book_id", "b.title", "b.price", "b.stock"))


def _log_removed_books(n: int) -> None:
    log.info("dedupe_books removed %d surplus book rows", n)


@table_job
def duplicate_book_rows(t: Tables) -> DataFrame:
    """The number of surplus book rows that `dedupe_books` removes."""
    return t.books.agg((F.count(F.lit(1)) - F.countDistinct("book_id")).alias("n_duplicates"))


@table_job
def clean_books(t: Tables) -> DataFrame:
    """Books with a positive price; negative pages and ratings outside 0-5 become NULL."""
    b = extract_books(t).filter(F.col("price") > 0)
    return b.select("book_id", "title", "language",
                    F.when(F.col("num_pages") >= 0, F.col("num_pages")).alias("num_pages"),
                    "publish_date",
                    F.when(F.col("avg_rating").between(0, 5), F.col("avg_rating")).alias("avg_rating"),
                    "num_ratings", "num_reviews", "price", "stock")


def add_features(cleaned: DataFrame) -> DataFrame:
    """Price band and publication decade of cleaned books."""
    return cleaned.withColumns({
        "price_band": price_band("price"),
        "publish_decade": (F.floor(F.year("publish_date") / 10) * 10).cast("int"),
    })


@table_job
def book_features(t: Tables) -> DataFrame:
    """Each cleaned book's price band and publication decade."""
    return add_features(clean_books(t)).select("book_id", "price", "price_band", "publish_decade")


def cleaned_sales(t: Tables) -> DataFrame:
    """Sales lines whose order is not exactly 'Cancelled', with positive quantity and price, and their month."""
    o = t.book_orders.select("order_id", "customer_id", "order_date", "status")
    return (t.order_items.join(o, "order_id")
            .filter(~F.col("status").eqNullSafe("Cancelled") & (F.col("quantity") > 0) & (F.col("unit_price") > 0))
            .select("order_id", "customer_id", "order_date", "status", "book_id", "quantity", "unit_price",
                    as_decimal(line_total()).alias("line_total"), month_key("order_date").alias("order_month")))


@table_job
def clean_sales(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Export the cleaned sales lines as headed CSV to `out_dir`/sales_cleaned and return them."""
    sales = cleaned_sales(t)
    export_csv(sales, f"{out_dir or output_folder(t.spark, 'clean_sales')}/sales_cleaned")
    return sales


@table_job
def eda_book_summary(t: Tables) -> DataFrame:
    """Count, price range, mean and exact median price, mean rating and units of cleaned books.

    The exact median counts values per distinct price, so its memory grows
    with the number of distinct prices, not with the number of books.
    """
    b = clean_books(t)
    s = b.agg(F.count(F.lit(1)).alias("n_books"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
              F.sum("price").alias("price_sum"), F.percentile(unscaled("price"), F.lit(0.5)).alias("median_cents"),
              F.sum("avg_rating").alias("rating_sum"), F.count("avg_rating").alias("rated"),
              F.sum("stock").cast("bigint").alias("total_units"))
    # The median of integer cents is k or k + 0.5; doubling makes it an exact integer for half-up rounding.
    twice = F.round(F.col("median_cents") * 2).cast("long")
    return s.select("n_books", "min_price", "max_price",
                    mean_half_up("price_sum", "n_books", precision=10).alias("avg_price"),
                    half_up_div(twice, F.lit(2), precision=10, num_scale=2).alias("median_price"),
                    mean_half_up("rating_sum", "rated", precision=10).alias("avg_rating"),
                    "total_units")


@table_job
def eda_price_bands(t: Tables) -> DataFrame:
    """Cleaned books per price band; all four bands always present."""
    counts = add_features(clean_books(t)).groupBy("price_band").agg(F.count(F.lit(1)).alias("count"))
    bands = t.spark.createDataFrame([(b,) for b in PRICE_BANDS], "price_band string")
    return (bands.join(counts, "price_band", "left")
            .select("price_band", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy(F.desc("count"), "price_band"))


@table_job
def eda_sales_summary(t: Tables) -> DataFrame:
    """Line count, revenue, mean line value and units of cleaned sales."""
    return sales_summary(cleaned_sales(t))


def sales_summary(sales: DataFrame) -> DataFrame:
    s = sales.agg(F.count(F.lit(1)).alias("order_lines"), F.sum("line_total").alias("revenue"),
                  F.sum("quantity").cast("bigint").alias("units"))
    return s.select("order_lines", as_decimal("revenue").alias("total_revenue"),
                    mean_half_up("revenue", "order_lines").alias("avg_line_value"), "units")


@table_job
def eda_monthly_revenue(t: Tables) -> DataFrame:
    """Cleaned sales revenue per month that has lines."""
    return revenue_by_month(cleaned_sales(t))


def revenue_by_month(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("order_month").agg(as_decimal(F.sum("line_total")).alias("revenue"))
            .orderBy("order_month"))


@table_job
def eda_status_counts(t: Tables) -> DataFrame:
    """Cleaned sales lines per stored, non-NULL status."""
    return status_counts(cleaned_sales(t))


def status_counts(sales: DataFrame) -> DataFrame:
    return (sales.filter(F.col("status").isNotNull())
            .groupBy("status").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count")))


@table_job
def cleaning_eda_run(t: Tables, out_dir: str | None = None) -> DataFrame:
    """The whole cleaning and profiling job.

    Extracts and cleans books and sales, adds features, computes every
    summary, and exports cleaned books (with features) and cleaned sales as
    headed CSV plus each summary. Returns one row per written output with
    the rows read back from it.
    """
    out = out_dir or output_folder(t.spark, "cleaning_eda_run")
    sales = stage(cleaned_sales(t), "cleaning_eda_run")  # joined once, read by four outputs
    outputs = {
        "books_cleaned": add_features(clean_books(t)),
        "sales_cleaned": sales,
        "missing_values": profile_missing(t),
        "duplicate_books": duplicate_book_rows(t),
        "book_summary": eda_book_summary(t),
        "price_bands": eda_price_bands(t),
        "sales_summary": sales_summary(sales),
        "monthly_revenue": revenue_by_month(sales),
        "status_counts": status_counts(sales),
    }
    for name, frame in outputs.items():
        export_csv(frame, f"{out}/{name}")
    counts = [t.spark.read.option("header", True).csv(f"{out}/{name}")
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
              for name in outputs]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
