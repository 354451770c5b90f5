"""The table bundle every job reads from."""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# The store's tables, one Parquet file (or folder) each.
STORE_TABLES = [
    "catalog_rows", "books", "authors", "book_authors", "categories", "book_categories",
    "customers", "book_orders", "order_items", "payments", "order_status_log", "reviews", "wishlists",
]


class Tables:
    """Lazily opened store tables under one root folder.

    Each table is read once per bundle; column pruning and filter pushdown
    happen later, when a job's plan is optimized. Tables can also be given
    directly as DataFrames (for tests or derived snapshots) with `override`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(frames)
        self._counts: dict[str, int] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not given and no root folder is set")
            self._frames[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._frames[name]

    def count(self, name: str) -> int:
        """The table's number of rows, counted once; Parquet files hold theirs in their footers."""
        if name not in self._counts:
            self._counts[name] = self.table(name).count()
        return self._counts[name]

    def given(self, name: str) -> bool:
        """Whether the bundle already holds the table, opened or given as a DataFrame."""
        return name in self._frames

    def override(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables replaced, e.g. by a changed snapshot."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, **merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def table_job(fn: Callable[..., Any]) -> Callable[..., Any]:
    """Let a job be called with a `Tables` bundle or with `(spark, root_folder)`."""

    @functools.wraps(fn)
    def run(first: Any, *args: Any, **kwargs: Any) -> Any:
        if isinstance(first, SparkSession):
            if not args:
                raise TypeError(f"{fn.__name__}(spark, root) needs the root folder")
            first, args = Tables(first, args[0]), args[1:]
        return fn(first, *args, **kwargs)

    return run
