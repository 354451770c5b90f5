"""The store's fifteen window reports: ranks, tiles, running totals, lags.

Windows over calendar days or months run as ordinary Spark windows: those
series are bounded by the calendar, not by data volume. Numbering within a
customer or a book, and over all buyers, goes through
`plans.ordering.ordered_positions`, so a hot key never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    as_decimal, customer_name, half_up_div, money_pct,
)
from shelfwise.operators.business import monthly_live_revenue
from shelfwise.plans import facts
from shelfwise.plans.ordering import ordered_positions, rank_from_positions, tile
from shelfwise.sources.tables import Tables, table_job

# Spend quartile labels, best first.
QUARTILE_TIERS = ["Top 25% (Platinum)", "Top 50% (Gold)", "Top 75% (Silver)", "Bottom 25% (Bronze)"]


def _named_customers(t: Tables) -> DataFrame:
    return t.customers.select("customer_id", customer_name().alias("customer_name"))


def _sold_book_categories(t: Tables, measure: str) -> DataFrame:
    """(category, book) links of existing books with live sales, with the book's measure."""
    return (facts.book_sales(t).select("book_id", measure)
            .join(t.books.select("book_id", "title"), "book_id")
            .join(facts.category_links(t), "book_id")
            .join(t.categories.select("category_id", "category_name"), "category_id"))


@table_job
def category_revenue_rank(t: Tables) -> DataFrame:
    """Rank of every sold book by live revenue within each of its categories (ties share a rank).

    One category can hold a large share of all books, so the ranking is built
    from distributed positions rather than a window over the category.
    """
    links = _sold_book_categories(t, "revenue")
    numbered = ordered_positions(links, ["category_id"], [F.desc("revenue"), F.asc("book_id")])
    return (rank_from_positions(numbered, ["category_id"], ["revenue"], out="revenue_rank")
            .select("category_name", "book_id", "title", as_decimal("revenue").alias("revenue"), "revenue_rank"))


@table_job
def category_top_sellers(t: Tables, n: int = 3) -> DataFrame:
    """The n books with the most live copies sold in every category.

    `row_number() <= n` becomes a per-partition group limit before the
    shuffle, so a category with many books never ships them all.
    """
    w = Window.partitionBy("category_id").orderBy(F.desc("copies_sold"), "book_id")
    return (_sold_book_categories(t, "copies_sold")
            .withColumn("category_rank", F.row_number().over(w))
            .filter(F.col("category_rank") <= n)
            .select("category_name", "book_id", "title", F.col("copies_sold").cast("bigint").alias("copies_sold"),
                    "category_rank"))


def _buyers(t: Tables) -> DataFrame:
    """Live spend of customers that have a customer row."""
    return facts.customer_spend(t).join(_named_customers(t), "customer_id")


@table_job
def spending_quartiles(t: Tables) -> DataFrame:
    """All buyers split into four near-equal tiers by live spend, best first."""
    buyers = _buyers(t)
    numbered = ordered_positions(buyers, [], [F.desc("spend"), F.asc("customer_id")])
    total = buyers.agg(F.count(F.lit(1)).alias("n_buyers"))
    quartile = tile("pos", "n_buyers", 4)
    labels = F.element_at(F.array(*[F.lit(x) for x in QUARTILE_TIERS]), quartile)
    return (numbered.crossJoin(F.broadcast(total))
            .select("customer_id", "customer_name", as_decimal("spend").alias("total_spent"),
                    quartile.alias("spending_quartile"), labels.alias("tier")))


@table_job
def rating_dense_rank(t: Tables, n: int = 20, min_ratings: int = 100) -> DataFrame:
    """Dense-ranked leaderboard of the n best-rated books with at least `min_ratings` ratings.

    The top n rows by (rating, ratings count, id) hold every rank up to the
    cut, so ranking just those n rows gives the global dense rank.
    """
    top = (t.books.filter(F.col("avg_rating").isNotNull() & (F.col("num_ratings") >= min_ratings))
           .select("book_id", "title", "avg_rating", "num_ratings")
           .orderBy(F.desc("avg_rating"), F.desc("num_ratings"), "book_id").limit(n))
    w = Window.orderBy(F.desc("avg_rating"), F.desc("num_ratings"))
    return top.withColumn("rating_rank", F.dense_rank().over(w))


def _daily_live_revenue(t: Tables) -> DataFrame:
    return (facts.order_totals(t).groupBy(F.to_date("order_date").alias("order_date"))
            .agg(F.sum("order_total").alias("daily_revenue")))


@table_job
def cumulative_revenue(t: Tables) -> DataFrame:
    """Daily live revenue and its running total over all earlier days."""
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (_daily_live_revenue(t)
            .select("order_date", as_decimal("daily_revenue").alias("daily_revenue"),
                    as_decimal(F.sum("daily_revenue").over(w), 22).alias("cumulative_revenue")))


@table_job
def customer_order_number(t: Tables) -> DataFrame:
    """Each live order's position among its customer's live orders in time order."""
    o = facts.orders(t).join(t.customers.select("customer_id"), "customer_id", "left_semi")
    numbered = ordered_positions(o.select("customer_id", "order_id", "order_date"), ["customer_id"],
                                 [F.asc("order_date"), F.asc("order_id")], position="order_number")
    return (numbered.join(_named_customers(t), "customer_id")
            .select("customer_id", "customer_name", "order_id", "order_date", "order_number"))


@table_job
def cumulative_units_sold(t: Tables) -> DataFrame:
    """Running units sold per book, line by line in time order, over live lines."""
    lines = (facts.sales(t).select("order_item_id", "book_id", "order_date", "quantity")
             .join(t.books.select("book_id"), "book_id", "left_semi"))
    numbered = ordered_positions(lines, ["book_id"], [F.asc("order_date"), F.asc("order_item_id")],
                                 sums=["quantity"])
    return (numbered.join(t.books.select("book_id", "title"), "book_id")
            .select("order_item_id", "book_id", "title", "order_date", "quantity",
                    F.col("cum_quantity").cast("bigint").alias("cumulative_sold")))


@table_job
def moving_average_orders(t: Tables, days: int = 7) -> DataFrame:
    """Daily live order count and its mean over this and the previous days that had orders."""
    daily = (facts.orders(t).groupBy(F.to_date("order_date").alias("order_date"))
             .agg(F.count(F.lit(1)).alias("daily_orders")))
    w = Window.orderBy("order_date").rowsBetween(-(days - 1), Window.currentRow)
    return daily.select("order_date", "daily_orders",
                        half_up_div(F.sum("daily_orders").over(w), F.count(F.lit(1)).over(w),
                                    precision=10).alias("moving_avg_7day"))


@table_job
def rolling_revenue(t: Tables, days: int = 30) -> DataFrame:
    """Daily live revenue and its sum over this and the previous days that had sales."""
    w = Window.orderBy("order_date").rowsBetween(-(days - 1), Window.currentRow)
    return (_daily_live_revenue(t)
            .select("order_date", as_decimal("daily_revenue").alias("daily_revenue"),
                    as_decimal(F.sum("daily_revenue").over(w), 22).alias("rolling_30day_revenue")))


@table_job
def daily_sales_trend(t: Tables) -> DataFrame:
    """Live orders and revenue of every calendar day, with a 7-day mean and a 30-day sum over the calendar.

    Days without orders count as zero. The windows run over one row per day,
    however many orders the days have.
    """
    orders = (facts.orders(t).groupBy(F.to_date("order_date").alias("order_date"))
              .agg(F.count(F.lit(1)).alias("orders")))
    span = orders.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    days = (span.select(F.explode(F.sequence("first", "last")).alias("order_date"))
            .join(orders, "order_date", "left").join(_daily_live_revenue(t), "order_date", "left")
            .select("order_date", F.coalesce("orders", F.lit(0)).cast("bigint").alias("daily_orders"),
                    as_decimal(F.coalesce("daily_revenue", F.lit(0))).alias("daily_revenue")))
    week = Window.orderBy("order_date").rowsBetween(-6, Window.currentRow)
    month = Window.orderBy("order_date").rowsBetween(-29, Window.currentRow)
    return days.select("order_date", "daily_orders",
                       half_up_div(F.sum("daily_orders").over(week), F.count(F.lit(1)).over(week),
                                   precision=10).alias("moving_avg_7day"),
                       "daily_revenue",
                       as_decimal(F.sum("daily_revenue").over(month), 22).alias("rolling_30day_revenue"))


@table_job
def mom_growth_lag(t: Tables) -> DataFrame:
    """Live revenue against the latest earlier month that had sales."""
    w = Window.orderBy("month")
    m = monthly_live_revenue(t).withColumn("prev", F.lag("revenue").over(w))
    change = F.col("revenue") - F.col("prev")
    return m.select("month", as_decimal("revenue").alias("current_revenue"),
                    as_decimal("prev").alias("previous_month_revenue"),
                    as_decimal(change).alias("revenue_change"),
                    money_pct(change, "prev", precision=12).alias("growth_percentage"))


@table_job
def previous_order(t: Tables) -> DataFrame:
    """Each live order with lines beside the same customer's previous such order."""
    o = (facts.order_totals(t).select("customer_id", "order_id", "order_date", "order_total")
         .join(t.customers.select("customer_id"), "customer_id", "left_semi"))
    numbered = ordered_positions(o, ["customer_id"], [F.asc("order_date"), F.asc("order_id")])
    prev = numbered.select("customer_id", (F.col("pos") + 1).alias("pos"),
                           F.col("order_date").alias("previous_order_date"),
                           F.col("order_total").alias("previous_order_value"))
    return (numbered.join(prev, ["customer_id", "pos"], "left")
            .join(_named_customers(t), "customer_id")
            .select("customer_id", "customer_name", "order_id", "order_date",
                    as_decimal("order_total").alias("order_value"), "previous_order_date",
                    as_decimal("previous_order_value").alias("previous_order_value"),
                    F.datediff(F.to_date("order_date"), F.to_date("previous_order_date")).alias("days_since_last_order")))


@table_job
def next_order(t: Tables) -> DataFrame:
    """Each live order with the same customer's next live order."""
    o = facts.orders(t).select("customer_id", "order_id", "order_date")
    numbered = ordered_positions(o, ["customer_id"], [F.asc("order_date"), F.asc("order_id")])
    nxt = numbered.select("customer_id", (F.col("pos") - 1).alias("pos"),
                          F.col("order_date").alias("next_order_date"), F.col("order_id").alias("next_order_id"))
    return (numbered.join(nxt, ["customer_id", "pos"], "left")
            .select("customer_id", "order_id", "order_date", "next_order_date", "next_order_id"))


@table_job
def customer_lifespan(t: Tables) -> DataFrame:
    """Each customer's first and latest live order and the calendar days between."""
    spans = (facts.orders(t).groupBy("customer_id")
             .agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("most_recent_order_date")))
    return (spans.join(_named_customers(t), "customer_id")
            .select("customer_id", "customer_name", "first_order_date", "most_recent_order_date",
                    F.datediff(F.to_date("most_recent_order_date"), F.to_date("first_order_date"))
                    .alias("customer_lifetime_days")))


@table_job
def price_extremes(t: Tables) -> DataFrame:
    """Highest and lowest unit price ever paid per sold book, beside its list price."""
    paid = (t.order_items.groupBy("book_id")
            .agg(F.max("unit_price").alias("highest_price_sold"), F.min("unit_price").alias("lowest_price_sold")))
    return (paid.join(t.books.select("book_id", "title", "price"), "book_id")
            .select("book_id", "title", "highest_price_sold", "lowest_price_sold",
                    F.col("price").alias("current_price")))


@table_job
def customer_pareto(t: Tables) -> DataFrame:
    """Buyers ranked by live spend with decile, running total and share of all revenue."""
    buyers = _buyers(t).select("customer_id", "customer_name", "orders", "spend", "first_order", "last_order")
    numbered = ordered_positions(buyers, [], [F.desc("spend"), F.asc("customer_id")], sums=["spend"])
    ranked = rank_from_positions(numbered, [], ["spend"], out="value_rank")
    totals = buyers.agg(F.count(F.lit(1)).alias("n_buyers"), F.sum("spend").alias("all_spend"))
    return (ranked.crossJoin(F.broadcast(totals))
            .select("customer_id", "customer_name", F.col("orders").alias("total_orders"),
                    as_decimal("spend").alias("lifetime_value"), "first_order", "last_order", "value_rank",
                    tile("pos", "n_buyers", 10).alias("value_decile"),
                    as_decimal("cum_spend", 22).alias("cumulative_ltv"),
                    money_pct("spend", "all_spend").alias("pct_of_total_revenue")))
