"""The store's thirty business reports: catalog, sales, customers, engagement.

"Live" orders are those whose status is set and is not cancelled (trimmed,
any case). Revenue is always quantity * unit_price at the price paid, over
distinct order lines. Every top-k breaks ties on the row's key so that results
do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    as_decimal, customer_name, half_up_div, mean_half_up, money_pct, month_key, pct,
    spend_tier, stock_status,
)
from shelfwise.plans import facts
from shelfwise.sources.tables import Tables, table_job


def with_grand_total(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Attach the sum of `column` over all rows of a small grouped result.

    The total is a one-row aggregate joined by broadcast, so no window runs
    over the whole input on a single partition.
    """
    total = df.agg(F.sum(column).alias(alias))
    return df.crossJoin(F.broadcast(total))


@table_job
def most_expensive_books(t: Tables, n: int = 10) -> DataFrame:
    """The n most expensive books, ties by smaller book_id."""
    return (t.books.select("book_id", "title", "price", "stock")
            .orderBy(F.col("price").desc_nulls_last(), "book_id").limit(n))


@table_job
def books_by_language(t: Tables) -> DataFrame:
    """Books per stored language value; NULL is its own group."""
    return (t.books.groupBy("language").agg(F.count(F.lit(1)).alias("book_count"))
            .orderBy(F.desc("book_count"), F.col("language").asc_nulls_last()))


@table_job
def prolific_authors(t: Tables, n: int = 15) -> DataFrame:
    """Authors (by id) with the most distinct linked books."""
    per_author = facts.author_links(t).groupBy("author_id").agg(F.count(F.lit(1)).alias("total_books"))
    return (per_author.join(t.authors.select("author_id", "author_name"), "author_id")
            .select("author_id", "author_name", "total_books")
            .orderBy(F.desc("total_books"), "author_id").limit(n))


@table_job
def category_price_rating(t: Tables, min_books: int = 5) -> DataFrame:
    """Mean price and rating of each category with at least `min_books` books."""
    books = t.books.select("book_id", "price", "avg_rating")
    per_cat = (facts.category_links(t).join(books, "book_id")
               .groupBy("category_id")
               .agg(F.count(F.lit(1)).alias("book_count"),
                    F.sum("price").alias("price_sum"),
                    F.sum("avg_rating").alias("rating_sum"),
                    F.count("avg_rating").alias("rated"))
               .filter(F.col("book_count") >= min_books))
    return (per_cat.join(t.categories.select("category_id", "category_name"), "category_id")
            .select("category_name", "book_count",
                    mean_half_up("price_sum", "book_count", precision=10).alias("avg_price"),
                    mean_half_up("rating_sum", "rated", precision=10).alias("avg_rating"))
            .orderBy(F.col("avg_rating").desc_nulls_last(), "category_name"))


@table_job
def low_stock_books(t: Tables, n: int = 20, threshold: int = 15) -> DataFrame:
    """The n lowest-stock books at or below `threshold`, with a severity label."""
    return (t.books.filter(F.col("stock") <= threshold)
            .select("book_id", "title", "stock", stock_status("stock").alias("stock_status"))
            .orderBy("stock", "book_id").limit(n))


@table_job
def inventory_value(t: Tables) -> DataFrame:
    """Titles, units on hand and stock value at list price."""
    b = t.books
    return b.agg(F.count(F.lit(1)).alias("total_titles"),
                 F.sum("stock").cast("bigint").alias("total_units"),
                 as_decimal(F.sum(F.col("price") * F.col("stock").cast("decimal(10,0)"))).alias("total_inventory_value"))


@table_job
def hidden_gems(t: Tables, n: int = 15) -> DataFrame:
    """Highly rated books with few reviews."""
    return (t.books.filter((F.col("avg_rating") >= 4.5) & (F.col("num_reviews") < 100) & (F.col("num_ratings") > 0))
            .select("book_id", "title", "avg_rating", "num_ratings", "num_reviews")
            .orderBy(F.desc("avg_rating"), F.desc("num_ratings"), "book_id").limit(n))


@table_job
def books_by_decade(t: Tables) -> DataFrame:
    """Dated books per publication decade, labelled like '1990s'."""
    decade = F.concat((F.floor(F.year("publish_date") / 10) * 10).cast("int").cast("string"), F.lit("s"))
    return (t.books.filter(F.col("publish_date").isNotNull())
            .groupBy(decade.alias("decade")).agg(F.count(F.lit(1)).alias("book_count"))
            .orderBy("decade"))


@table_job
def sales_totals(t: Tables) -> DataFrame:
    """Distinct live orders with lines, units and revenue."""
    return (facts.order_totals(t)
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("units").cast("bigint").alias("total_books_sold"),
                 as_decimal(F.sum("order_total")).alias("total_revenue")))


@table_job
def revenue_trend(t: Tables) -> DataFrame:
    """Live orders and revenue per calendar month."""
    return (facts.order_totals(t)
            .groupBy(month_key("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), as_decimal(F.sum("order_total")).alias("revenue"))
            .orderBy("month"))


@table_job
def best_sellers(t: Tables, n: int = 10) -> DataFrame:
    """The n books with the most live revenue."""
    return (facts.book_sales(t).join(t.books.select("book_id", "title"), "book_id")
            .select("book_id", "title", F.col("copies_sold").cast("bigint").alias("copies_sold"),
                    as_decimal("revenue").alias("revenue"))
            .orderBy(F.desc("revenue"), "book_id").limit(n))


@table_job
def average_order_value(t: Tables) -> DataFrame:
    """Mean total of live orders that have lines; an order without any priced line has no total and is left out."""
    return (facts.order_totals(t)
            .agg(F.sum("order_total").alias("s"), F.count("order_total").alias("n"))
            .select(mean_half_up("s", "n").alias("avg_order_value")))


def _category_sales(t: Tables) -> DataFrame:
    """Per category: copies and revenue of every distinct linked book, each credited in full."""
    return (facts.book_sales(t).join(facts.category_links(t), "book_id")
            .groupBy("category_id")
            .agg(F.sum("copies_sold").alias("copies_sold"), F.sum("revenue").alias("revenue")))


@table_job
def category_revenue(t: Tables, n: int = 10) -> DataFrame:
    """The n categories with the most live revenue."""
    return (_category_sales(t).join(t.categories.select("category_id", "category_name"), "category_id")
            .orderBy(F.desc("revenue"), "category_id").limit(n)
            .select("category_name", F.col("copies_sold").cast("bigint").alias("copies_sold"),
                    as_decimal("revenue").alias("revenue")))


@table_job
def order_status_share(t: Tables) -> DataFrame:
    """Count and percent of all orders per stored status."""
    grouped = t.book_orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
    return (with_grand_total(grouped, "order_count", "all_orders")
            .select("status", "order_count", pct("order_count", "all_orders", precision=5).alias("percentage"))
            .orderBy(F.desc("order_count"), F.col("status").asc_nulls_last()))


@table_job
def payment_method_stats(t: Tables) -> DataFrame:
    """Completed payments per method: count, total and mean amount."""
    return (t.payments.filter(F.col("payment_status") == "Completed")
            .groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total"))
            .select("payment_method", "transaction_count", as_decimal("total").alias("total_amount"),
                    mean_half_up("total", "transaction_count").alias("avg_transaction"))
            .orderBy(F.desc("total_amount"), F.col("payment_method").asc_nulls_last()))


def _named_customers(t: Tables) -> DataFrame:
    return t.customers.select("customer_id", customer_name().alias("customer_name"))


@table_job
def top_customers(t: Tables, n: int = 10) -> DataFrame:
    """The n customers with the most live spend."""
    return (facts.customer_spend(t).join(_named_customers(t), "customer_id")
            .select("customer_id", "customer_name", F.col("orders").alias("total_orders"),
                    as_decimal("spend").alias("lifetime_value"))
            .orderBy(F.desc("lifetime_value"), "customer_id").limit(n))


@table_job
def customers_without_orders(t: Tables) -> DataFrame:
    """Customers who never placed an order of any status."""
    return (t.customers.select("customer_id")
            .join(t.book_orders.select("customer_id").distinct(), "customer_id", "left_anti")
            .agg(F.count(F.lit(1)).alias("customers_without_orders")))


@table_job
def above_average_spenders(t: Tables) -> DataFrame:
    """Customers whose live spend is above the unrounded mean spend per buyer.

    The mean runs over every buyer id with a priced line, including ids with no
    customer row.
    `spend > sum / n` is tested exactly as `spend * n > sum`.
    """
    spend = facts.customer_spend(t).select("customer_id", "spend")
    mean = spend.agg(F.sum("spend").alias("all_spend"), F.count("spend").alias("buyers"))
    return (spend.crossJoin(F.broadcast(mean))
            .filter(F.col("spend") * F.col("buyers").cast("decimal(20,0)") > F.col("all_spend"))
            .join(_named_customers(t), "customer_id")
            .select("customer_id", "customer_name", as_decimal("spend").alias("total_spent"))
            .orderBy(F.desc("total_spent"), "customer_id"))


def _buyer_spend(t: Tables) -> DataFrame:
    """Live spend of buyers that have a customer row."""
    return facts.customer_spend(t).join(t.customers.select("customer_id"), "customer_id", "left_semi")


@table_job
def spending_segments(t: Tables, labels: tuple[str, str, str] = ("High Value", "Medium Value", "Low Value")) -> DataFrame:
    """Buyers per live-spend tier."""
    return (_buyer_spend(t)
            .groupBy(spend_tier("spend", labels).alias("spending_tier"))
            .agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(F.desc("customer_count"), "spending_tier"))


@table_job
def repeat_customers(t: Tables) -> DataFrame:
    """Customer ids with more than one live order, with or without lines."""
    return (facts.orders(t).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
            .agg(F.count(F.lit(1)).alias("repeat_customers")))


@table_job
def latest_orders(t: Tables, n: int = 15) -> DataFrame:
    """The n newest of each customer's latest orders; orders at the same instant all qualify."""
    o = facts.orders(t, live=False).join(t.customers.select("customer_id"), "customer_id", "left_semi")
    latest = o.groupBy("customer_id").agg(F.max("order_date").alias("order_date"))
    return (o.join(latest, ["customer_id", "order_date"], "left_semi")
            .orderBy(F.desc("order_date"), "order_id").limit(n)
            .join(_named_customers(t), "customer_id")
            .select("customer_id", "customer_name", "order_id", "order_date", "status")
            .orderBy(F.desc("order_date"), "order_id"))


@table_job
def rating_distribution(t: Tables) -> DataFrame:
    """Count and percent of distinct reviews per rating value."""
    grouped = facts.distinct_reviews(t).groupBy("rating").agg(F.count(F.lit(1)).alias("review_count"))
    return (with_grand_total(grouped, "review_count", "all_reviews")
            .select("rating", "review_count", pct("review_count", "all_reviews", precision=5).alias("percentage"))
            .orderBy(F.desc("rating")))


@table_job
def most_reviewed_books(t: Tables, n: int = 10) -> DataFrame:
    """The n books with the most store reviews, with their mean store rating."""
    per_book = (facts.distinct_reviews(t).groupBy("book_id")
                .agg(F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("rating_sum")))
    return (per_book.join(t.books.select("book_id", "title"), "book_id")
            .orderBy(F.desc("review_count"), "book_id").limit(n)
            .select("book_id", "title", "review_count",
                    half_up_div("rating_sum", "review_count", precision=10).alias("avg_customer_rating")))


def _wishlist_counts(t: Tables) -> DataFrame:
    return t.wishlists.groupBy("book_id").agg(F.count(F.lit(1)).alias("wishlist_count"))


@table_job
def wishlisted_low_stock(t: Tables, n: int = 15, threshold: int = 25) -> DataFrame:
    """Low-stock books with the most wishlist rows."""
    return (t.books.filter(F.col("stock") <= threshold).select("book_id", "title", "stock")
            .join(_wishlist_counts(t), "book_id")
            .orderBy(F.desc("wishlist_count"), "book_id").limit(n))


@table_job
def reviewer_share(t: Tables) -> DataFrame:
    """Percent of customers who wrote at least one review (reviewer ids need no customer row)."""
    reviewers = t.reviews.select("customer_id").distinct().agg(F.count(F.lit(1)).alias("reviewers"))
    customers = t.customers.agg(F.count(F.lit(1)).alias("customers"))
    return (reviewers.crossJoin(customers)
            .select(pct("reviewers", "customers", precision=10).alias("pct_customers_reviewed")))


@table_job
def wishlisted_never_ordered(t: Tables, n: int = 10) -> DataFrame:
    """Wishlisted books that appear on no order line of any status."""
    ordered = t.order_items.select("book_id").distinct()
    return (t.books.select("book_id", "title")
            .join(ordered, "book_id", "left_anti")
            .join(_wishlist_counts(t), "book_id")
            .orderBy(F.desc("wishlist_count"), "book_id").limit(n))


@table_job
def author_revenue_share(t: Tables, n: int = 10) -> DataFrame:
    """The n authors with the most live revenue and their share of all author-attributed revenue.

    A book's full revenue goes to each of its authors, so the denominator
    counts a co-written book once per author.
    """
    per_author = (facts.book_sales(t).join(facts.author_links(t), "book_id")
                  .groupBy("author_id").agg(F.sum("revenue").alias("revenue"))
                  .join(t.authors.select("author_id", "author_name"), "author_id"))
    total = per_author.agg(F.sum("revenue").alias("all_revenue"))
    return (per_author.orderBy(F.desc("revenue"), "author_id").limit(n)
            .crossJoin(F.broadcast(total))
            .select("author_id", "author_name", as_decimal("revenue").alias("revenue"),
                    money_pct("revenue", "all_revenue").alias("pct_of_total"))
            .orderBy(F.desc("revenue"), "author_id"))


def monthly_live_revenue(t: Tables) -> DataFrame:
    """Live revenue per month with sales: month 'yyyy-MM', month index, revenue."""
    return (facts.order_totals(t)
            .groupBy(month_key("order_date").alias("month"),
                     (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month_index"))
            .agg(F.sum("order_total").alias("revenue")))


@table_job
def mom_growth_calendar(t: Tables) -> DataFrame:
    """Live revenue against the previous calendar month; NULL when that month had no sales."""
    m = monthly_live_revenue(t)
    prev = m.select((F.col("month_index") + 1).alias("month_index"), F.col("revenue").alias("prev_revenue"))
    change = F.col("revenue") - F.col("prev_revenue")
    return (m.join(prev, "month_index", "left")
            .select("month", as_decimal("revenue").alias("revenue"),
                    as_decimal(change).alias("mom_change"),
                    money_pct(change, "prev_revenue", precision=12).alias("mom_growth_pct"))
            .orderBy("month"))


@table_job
def above_category_price(t: Tables, n: int = 20) -> DataFrame:
    """(book, category) pairs priced above the category's mean price; first n by category, price."""
    books = t.books.select("book_id", "title", "price")
    links = (facts.category_links(t).join(books, "book_id")
             .join(t.categories.select("category_id", "category_name"), "category_id"))
    means = links.groupBy("category_id").agg(F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("n"))
    return (links.join(means, "category_id")
            .filter(F.col("price") * F.col("n").cast("decimal(20,0)") > F.col("price_sum"))
            .select("book_id", "title", "category_name", "price")
            .orderBy("category_name", F.desc("price"), "book_id").limit(n))


@table_job
def business_health(t: Tables) -> DataFrame:
    """Six headline figures: books, customers, live orders, live revenue, reviews, mean rating."""
    books = t.books.agg(F.count(F.lit(1)).alias("total_books"))
    customers = t.customers.agg(F.count(F.lit(1)).alias("total_customers"))
    orders = facts.orders(t).agg(F.count(F.lit(1)).alias("total_orders"))
    revenue = facts.order_totals(t).agg(F.sum("order_total").alias("revenue"))
    reviews = facts.distinct_reviews(t).agg(F.count(F.lit(1)).alias("total_reviews"),
                                            F.sum("rating").alias("rating_sum"))
    return (books.crossJoin(customers).crossJoin(orders).crossJoin(revenue).crossJoin(reviews)
            .select("total_books", "total_customers", "total_orders",
                    as_decimal("revenue").alias("total_revenue"),
                    "total_reviews",
                    half_up_div("rating_sum", "total_reviews", precision=10).alias("avg_review_rating")))
