"""Shared helpers for the test suite: table paths, DuckDB views and row comparison."""

import os

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]
STORE_TABLES = [
    "catalog_rows", "books", "authors", "book_authors", "categories", "book_categories",
    "customers", "book_orders", "order_items", "payments", "order_status_log", "reviews", "wishlists",
]


def duck(folder):
    con = duckdb.connect()
    for name in STORE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def same_rows(a, b):
    key = lambda r: tuple((x is None, str(type(x)), repr(x)) for x in r)
    return sorted(a, key=key) == sorted(b, key=key)
