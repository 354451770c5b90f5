"""How fast orders are fulfilled, wishes turn into orders, and stock sells out, and what will sell next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import as_decimal, half_up_div, month_key, pct
from shelfwise.plans import facts
from shelfwise.plans.ordering import exact_medians
from shelfwise.session import stage
from shelfwise.sources.tables import Tables, table_job

# Weights that the latest month may get in a book's smoothed rate of sale.
SMOOTHING = [0.02, 0.05, 0.1, 0.2, 0.4]
# Months before the forecast one on which those weights are compared.
TRIAL_MONTHS = 3


@table_job
def order_fulfilment_times(t: Tables) -> DataFrame:
    """Days from order to first shipment and first delivery, per month of ordering.

    The log is reduced to one row per order before it meets the orders.
    """
    status = F.lower(F.trim("new_status"))
    reached = (t.order_status_log.filter(status.isin("shipped", "delivered")).groupBy("order_id")
               .agg(F.min(F.when(status == "shipped", F.col("changed_at"))).alias("shipped_at"),
                    F.min(F.when(status == "delivered", F.col("changed_at"))).alias("delivered_at")))

    def days(until: str) -> F.Column:
        micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in (until, "order_date")]
        return (micros[0] - micros[1]) / F.lit(86_400_000_000)

    orders = stage(t.book_orders.select("order_id", "order_date").join(reached, "order_id", "left")
                   .select("order_id", month_key("order_date").alias("month"), days("shipped_at").alias("ship"),
                           days("delivered_at").alias("deliver")), "order-fulfilment")
    medians = exact_medians(orders, ["month"], "deliver", "order_id", "median_days_to_deliver")
    return (orders.groupBy("month")
            .agg(F.count(F.lit(1)).alias("orders"), F.count("ship").alias("shipped"),
                 F.count("deliver").alias("delivered"), F.avg("ship").alias("avg_days_to_ship"),
                 F.avg("deliver").alias("avg_days_to_deliver"))
            .join(medians, "month", "left").orderBy("month"))


@table_job
def wishlist_conversion(t: Tables) -> DataFrame:
    """Share of wishes whose customer ordered the book later, per month of wishing.

    Only each customer's latest order of a book matters, so orders are reduced
    to that before the join.
    """
    pair = ["customer_id", "book_id"]
    wishes = t.wishlists.groupBy(*pair).agg(F.min("added_at").alias("added_at"))
    bought = facts.sales(t).groupBy(*pair).agg(F.max("order_date").alias("last_order"))
    return (wishes.join(bought, pair, "left").groupBy(month_key("added_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("wishes"), F.count_if(F.col("last_order") > F.col("added_at")).alias("converted"))
            .select("*", pct("converted", "wishes", precision=5).alias("conversion_pct")).orderBy("month"))


@table_job
def stock_cover(t: Tables, as_of: str = "2025-01-01", days: int = 90) -> DataFrame:
    """How many days each book's stock lasts at the rate of its last `days` days of sales."""
    until = F.lit(as_of).cast("timestamp_ntz")
    recent = F.col("order_date") >= F.date_sub(F.lit(as_of).cast("date"), days).cast("timestamp_ntz")
    sold = (facts.sales(t).filter(F.col("order_date") < until).groupBy("book_id")
            .agg(F.sum(F.when(recent, F.col("quantity"))).alias("units"), F.max("order_date").alias("last_order")))
    units = F.coalesce("units", F.lit(0)).cast("long")
    cover = half_up_div(F.col("stock").cast("long") * days, F.when(units > 0, units), scale=1)
    return t.books.select("book_id", "title", "stock", "price").join(sold, "book_id", "left").select(
        "book_id", "title", "stock", units.alias("units_90d"), F.col("last_order").cast("date").alias("last_sold"),
        cover.alias("days_of_cover"),
        (F.col("stock").cast("decimal(10,0)") * F.col("price")).cast("decimal(18,2)").alias("stock_value"))


@table_job
def revenue_drivers(t: Tables) -> DataFrame:
    """Each category's change in live revenue from month to month, ranked, with its current stock.

    Sales are summed per book and month before they meet the category links.
    Each month's figure then counts twice: for its own month, and as the
    previous figure of the next one.
    """
    month = F.trunc("order_date", "month")
    links = facts.category_links(t)
    sold = (facts.sales(t).groupBy("book_id", month.alias("sold_in")).agg(F.sum("line_total").alias("amount"))
            .join(links, "book_id").groupBy("category_id", "sold_in").agg(F.sum("amount").alias("amount")))
    span = facts.orders(t).agg(F.min(month).alias("first"), F.max(month).alias("last"))
    used_in = F.explode(F.array("sold_in", F.add_months("sold_in", 1)))
    moves = (sold.select("*", used_in.alias("m"))
             .join(F.broadcast(span), F.col("m").between(F.add_months("first", 1), F.col("last")))
             .groupBy("category_id", "m")
             .agg(*[as_decimal(F.coalesce(F.sum(F.when(of_month, F.col("amount"))), F.lit(0))).alias(name)
                    for name, of_month in [("revenue", F.col("sold_in") == F.col("m")),
                                           ("previous_revenue", F.col("sold_in") < F.col("m"))]])
             .withColumn("change", as_decimal(F.col("revenue") - F.col("previous_revenue"))))
    stock = (links.join(t.books.select("book_id", "stock"), "book_id")
             .groupBy("category_id").agg(F.sum("stock").alias("units")))
    return (moves.join(t.categories.select("category_id", "category_name"), "category_id")
            .join(stock, "category_id", "left")
            .select(F.date_format("m", "yyyy-MM").alias("month"), "category_id", "category_name", "revenue",
                    "previous_revenue", "change",
                    F.rank().over(Window.partitionBy("m").orderBy(F.desc("change"))).alias("change_rank"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units_in_stock")))


@table_job
def demand_forecast(t: Tables, month: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Copies of every book expected to sell in the month that starts at `month`, from earlier sales only.

    Most books sell in few months, so a book's own recent sales say little.
    Its monthly sales, months without any included, are smoothed
    exponentially. How much such a rate tells about the next month is learned
    from all books: for the last months before the forecast one, sales are
    regressed on the rates known before them, and the smoothing with the
    smallest error is used. That pulls rates towards the mean of all books as
    far as past sales call for.

    Beside the forecast stand the rate of the last 90 days and what was sold.
    A store without earlier sales gets forecasts of 0.
    """
    start = F.lit(month).cast("date")
    age = F.months_between(start, F.trunc("order_date", "month")).cast("int")
    recent = (age > 0) & (F.col("order_date") >= F.date_sub(start, 90).cast("timestamp_ntz"))
    monthly = stage(facts.sales(t).filter(F.col("order_date") < F.add_months(start, 1).cast("timestamp_ntz"))
                    .groupBy("book_id", age.alias("age"))
                    .agg(F.sum("quantity").alias("units"), F.sum(F.when(recent, F.col("quantity"))).alias("recent")),
                    "demand-forecast")
    history = monthly.filter("age > 0").agg(F.max("age")).first()[0] or 0
    trials = range(1, min(TRIAL_MONTHS, history - 1) + 1)

    def rate(weight: float, at: int) -> F.Column:
        """The smoothed monthly sales known `at` months before the forecast one; the weights add up to 1."""
        share = F.pow(F.lit(1 - weight), F.col("age") - at - 1) * F.lit(weight / (1 - (1 - weight) ** (history - at)))
        return F.sum(F.when(F.col("age") > at, F.col("units") * share))

    rates = {f"rate_{i}_{at}": rate(weight, at) for i, weight in enumerate(SMOOTHING) for at in [0, *trials] if history}
    sold = {f"sold_{at}": F.sum(F.when(F.col("age") == at, F.col("units"))) for at in [0, *trials]}
    totals = monthly.groupBy("book_id").agg(F.sum("recent").alias("recent"),
                                            *[value.alias(name) for name, value in (rates | sold).items()])
    books = t.books.select("book_id").join(totals, "book_id", "left").fillna(0)
    forecast = F.col("rate_0_0") if history else F.lit(0.0)
    if trials:
        pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"rate_{i}_{at}").alias("x"),
                                             F.col(f"sold_{at}").cast("double").alias("y"))
                                    for i in range(len(SMOOTHING)) for at in trials]))
        best = (books.select(pairs.alias("p")).select("p.*").groupBy("i")
                .agg(F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
                     F.corr("y", "x").alias("fit"), F.avg("y").alias("mean"))
                .orderBy(F.desc_nulls_last(F.nanvl("fit", F.lit(None).cast("double"))), "i").first())
        if best is not None:
            fitted = best.slope is not None
            forecast = (F.lit(best.intercept) + F.lit(best.slope) * F.col(f"rate_{best.i}_0")) if fitted else F.lit(best.mean)
    days = F.datediff(F.add_months(start, 1), start)
    return books.select("book_id", F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
                        (F.col("recent") * days / 90).cast("double").alias("baseline_units"),
                        F.col("sold_0").cast("bigint").alias("actual_units"))
