"""Money arithmetic at the limits of the columns, and means over orders without a total."""

from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions.columns import money_pct
from shelfwise.operators import business, insights
from shelfwise.sources.tables import Tables


def store(spark, lines):
    orders = [(i, i, "2024-01-05 10:00:00", "Delivered") for i in sorted({line[1] for line in lines})]
    return Tables(
        spark,
        book_orders=spark.createDataFrame(orders, "order_id long, customer_id long, order_date string, status string")
        .withColumn("order_date", F.col("order_date").cast("timestamp_ntz")),
        order_items=spark.createDataFrame(
            lines, "order_item_id long, order_id long, book_id long, quantity int, unit_price decimal(8,2)"),
        books=spark.createDataFrame([(1,), (2,)], "book_id long"),
        customers=spark.createDataFrame([(1, "Ada", "B"), (2, "Cy", "D"), (3, "Eve", "F")],
                                        "customer_id long, first_name string, last_name string"))


def test_shares_of_very_large_amounts(spark):
    big = Decimal("9999999999999999.99")
    row = spark.createDataFrame([(big / 4, big)], "part decimal(18,2), whole decimal(18,2)")
    assert row.select(money_pct("part", "whole")).first()[0] == Decimal("25.00")


def test_revenue_reports_do_not_overflow(spark):
    price, most = Decimal("999999.99"), 2_000_000_000
    t = store(spark, [(1, 1, 1, most, price), (2, 2, 2, most, price)])
    assert insights.revenue_concentration(t).first()["revenue_pct"] == Decimal("100.00")
    assert insights.segment_revenue(t).first()["revenue_pct"] == Decimal("100.00")


def test_orders_without_a_price_do_not_lower_the_mean(spark):
    t = store(spark, [(1, 1, 1, 1, Decimal(10)), (2, 2, 1, 1, Decimal(21)), (3, 3, 2, 4, None)])
    assert business.average_order_value(t).first()[0] == Decimal("15.50")
    assert [row.customer_id for row in business.above_average_spenders(t).collect()] == [2]
