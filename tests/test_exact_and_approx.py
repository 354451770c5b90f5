"""Queries without a SQL statement, checked against brute force or exact counts.

Deduplication is checked against a plain first-in-file-order pass, and the
approximate figures against exact DuckDB counts within their stated error.
"""

import math
import os

import pyarrow.parquet as pq
import pytest

from shelfwise.operators.approx import approx_monthly_buyers, approx_price_quantiles
from shelfwise.operators.cleaning import dedupe_books
from testkit import DATA_DIR, duck

LIVE_SALES = """
    SELECT DISTINCT i.order_item_id, i.order_id, i.book_id, i.quantity, i.unit_price,
           o.customer_id, o.order_date
    FROM order_items i JOIN book_orders o USING (order_id)
    WHERE o.status IS NOT NULL AND lower(trim(o.status)) <> 'cancelled'
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedupe_keeps_first_row_in_file_order_and_reports_removed(spark, folder):
    root = os.path.join(DATA_DIR, folder)
    books = pq.read_table(os.path.join(root, "books.parquet")).to_pandas()
    want = books.drop_duplicates("book_id", keep="first")[["book_id", "title", "price", "stock"]]
    reported = []
    got = dedupe_books(spark, root, report=reported.append)
    assert got.columns == ["book_id", "title", "price", "stock"]
    have = sorted(tuple(r) for r in got.collect())
    expected = sorted(tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in r)
                      for r in want.itertuples(index=False))
    assert have == expected
    assert reported == [len(books) - len(want)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_buyer_estimates_within_five_percent(spark, folder):
    root = os.path.join(DATA_DIR, folder)
    exact = {m: (c, o, r) for m, c, o, r in duck(root).execute(f"""
        SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT customer_id), count(DISTINCT order_id),
               sum(quantity * unit_price)
        FROM ({LIVE_SALES}) GROUP BY 1""").fetchall()}
    got = {r["month"]: r for r in approx_monthly_buyers(spark, root).collect()}
    assert set(got) == set(exact)
    for month, (customers, orders, revenue) in exact.items():
        row = got[month]
        assert abs(row["unique_customers"] - customers) <= 0.05 * customers
        assert abs(row["total_orders"] - orders) <= 0.05 * orders
        assert row["total_revenue"] == revenue


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_are_input_prices_within_rank_error(spark, folder):
    root = os.path.join(DATA_DIR, folder)
    prices = sorted(p for (p,) in duck(root).execute("SELECT price FROM books WHERE price > 0").fetchall())
    n = len(prices)
    row = approx_price_quantiles(spark, root).first()
    assert row["n_books"] == n
    for q, value in ((0.25, row["p25"]), (0.5, row["median"]), (0.75, row["p75"])):
        assert value in prices
        exact_rank = math.ceil(q * n)
        lo = prices.index(value) + 1
        hi = n - prices[::-1].index(value)
        assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n
