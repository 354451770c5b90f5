"""Author names spelled differently, against a comparison of all pairs; demand forecasts, against later sales."""

import datetime as dt
import itertools
import os
import re
import unicodedata

from pyspark.sql import functions as F

from shelfwise.operators.author_names import match_author_names
from shelfwise.operators.demand import demand_forecast
from shelfwise.sources.tables import Tables
from testkit import DATA_DIR


def cleaned(name):
    kept = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " "
                   for c in name.split("(")[0].lower())
    return re.sub(" +", " ", kept).strip()


def edits(a, b):
    """0 or 1 edits between two texts, None for more."""
    if a == b:
        return 0
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return 1 if any(a[start + i:] == b[start + j:] for i, j in [(1, 1), (0, 1), (1, 0)]) else None


def all_pairs(names):
    for a, b in itertools.combinations(sorted(names), 2):
        x, y = cleaned(a), cleaned(b)
        if x and y and abs(len(x) - len(y)) < 2 and edits(x, y) is not None:
            yield a, b, edits(x, y)


def test_name_pairs_equal_a_comparison_of_all_pairs(spark):
    stored = ["J.K. Rowling", "J. K. Rowling", "j k rowling (Author)", "J.K. Rowlings", "Zoë Müller", "Zoe Müller", "Zoë Muller",
              "a", "b", "ab", "(Editor)", "...", "", " a", "李白", "李 白", "aab", "aba", "baa", "Ann\nLee(\nx)", "Ann Lee", "x" * 3000]
    exported = ["Zoë Müller,  Ann  Lee ,,Anne Lee, Not Read", None, "", "J.K. Rowling", "x" * 3001]
    t = Tables(spark, authors=spark.createDataFrame([(i, n) for i, n in enumerate([*stored, "a", None])],
                                                    "author_id long, author_name string"),
               catalog_rows=spark.createDataFrame([(n,) for n in exported], "author string"))
    names = {*stored, "Ann  Lee", "Anne Lee", "x" * 3001}
    assert sorted(map(tuple, match_author_names(t).collect())) == sorted(all_pairs(names))


def test_name_pairs_of_a_store(spark):
    t = Tables(spark, os.path.join(DATA_DIR, "sf0.01"))
    exported = [[n.strip() for n in r.author.split(",") if n.strip()][:3]
                for r in t.catalog_rows.filter("author IS NOT NULL").select("author").collect()]
    names = {r.author_name for r in t.authors.collect()} | set(itertools.chain(*exported))
    have = sorted(map(tuple, match_author_names(t).collect()))
    assert have == sorted(all_pairs(names)) and have


def test_forecast_beats_the_rate_of_the_last_90_days(spark):
    t = Tables(spark, os.path.join(DATA_DIR, "sf0.01"))
    for month in (dt.date(2024, 12, 1), dt.date(2024, 6, 1)):
        rows = demand_forecast(t, month).collect()
        assert len(rows) == t.books.count() and min(r.forecast_units for r in rows) >= 0
        errors = [sum((r[c] - r.actual_units) ** 2 for r in rows) for c in ("forecast_units", "baseline_units")]
        assert errors[0] < 0.9 * errors[1]


def test_forecast_ignores_later_orders_and_repeated_lines(spark):
    t = Tables(spark, os.path.join(DATA_DIR, "sf0.001"))
    earlier = t.override(book_orders=t.book_orders.filter("order_date < '2024-12-01'"),
                         order_items=t.order_items.union(t.order_items))
    have, want = [{r.book_id: (round(r.forecast_units, 9), round(r.baseline_units, 9)) for r in demand_forecast(x).collect()}
                  for x in (earlier, t)]
    assert have == want


def test_forecast_with_little_or_no_history(spark):
    t = Tables(spark, os.path.join(DATA_DIR, "sf0.001"))
    assert {r.forecast_units for r in demand_forecast(t.override(book_orders=t.book_orders.limit(0))).collect()} == {0.0}
    for months in (1, 2):
        since = t.book_orders.filter(F.col("order_date") >= F.add_months(F.lit(dt.date(2024, 12, 1)), -months))
        assert sum(r.forecast_units for r in demand_forecast(t.override(book_orders=since)).collect()) > 0
