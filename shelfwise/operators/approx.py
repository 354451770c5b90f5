"""Approximate dashboard figures for cheap refreshes at scale.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both merge partial results across tasks, so no task ever holds
a whole group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import as_decimal, month_key
from shelfwise.operators.cleaning import clean_books
from shelfwise.plans import facts
from shelfwise.sources.tables import Tables, table_job


@table_job
def approx_monthly_buyers(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Per month with live sales: estimated distinct buyers and orders, exact revenue.

    `rsd` is the sketch's relative standard deviation; 0.01 keeps every
    month's estimate well inside 5% of the exact count.
    """
    return (facts.sales(t)
            .groupBy(month_key("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("unique_customers"),
                 F.approx_count_distinct("order_id", rsd).alias("total_orders"),
                 as_decimal(F.sum("line_total")).alias("total_revenue"))
            .orderBy("month"))


@table_job
def approx_price_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles and median of cleaned list prices.

    Each value is a price from the input whose rank is within n / accuracy
    of the exact rank.
    """
    b = clean_books(t)
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (b.agg(F.count(F.lit(1)).alias("n_books"), q.alias("q"))
            .select("n_books", as_decimal(F.col("q")[0], 8).alias("p25"),
                    as_decimal(F.col("q")[1], 8).alias("median"), as_decimal(F.col("q")[2], 8).alias("p75")))
