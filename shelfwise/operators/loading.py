"""Append batches of new rows to a store that grows over time.

A store is a folder with one Parquet folder per table. Orders lie there by the
month they were placed in, so a report on one month reads only that month.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import ORDER_STATUSES, PAYMENT_METHODS, PAYMENT_STATUSES
from shelfwise.session import output_folder, stage

MONTH = "order_month"

# Tables that take new rows, parents first, with their primary keys.
KEYS = {"customers": "customer_id", "books": "book_id", "book_orders": "order_id", "order_items": "order_item_id",
        "payments": "payment_id", "reviews": "review_id"}
# Columns that refer to another table's primary key.
PARENTS = {
    "book_orders": {"customer_id": "customers"},
    "order_items": {"order_id": "book_orders", "book_id": "books"},
    "payments": {"order_id": "book_orders"},
    "reviews": {"customer_id": "customers", "book_id": "books"},
}
# Columns that together may occur only once.
UNIQUE = {"payments": ["order_id"], "reviews": ["customer_id", "book_id"]}


def _valid(name: str) -> Column:
    """Whether a row's own values are allowed; NULL counts as not allowed."""
    rules = {
        "book_orders": lambda: F.col("status").isNull() | F.col("status").isin(ORDER_STATUSES),
        "order_items": lambda: (F.col("quantity") > 0) & F.col("unit_price").isNotNull(),
        "payments": lambda: ((F.col("payment_method").isNull() | F.col("payment_method").isin(PAYMENT_METHODS))
                             & F.col("payment_status").isin(PAYMENT_STATUSES)),
        "reviews": lambda: F.col("rating").between(1, 5),
    }
    return F.coalesce(rules[name](), F.lit(False)) if name in rules else F.lit(True)


def fill_defaults(rows: DataFrame, name: str, load_time: dt.datetime) -> DataFrame:
    """Add the columns with a default that a batch omits: Pending statuses, the load time, zero counts and stock."""
    now, pending, zero = F.lit(load_time).cast("timestamp_ntz"), F.lit("Pending"), F.lit(0)
    defaults = {
        "customers": {"created_at": now},
        "books": {"num_ratings": zero, "num_reviews": zero, "stock": zero},
        "book_orders": {"order_date": now, "status": pending},
        "payments": {"payment_status": pending, "payment_date": now},
        "reviews": {"review_date": now},
    }
    return rows.withColumns({c: v for c, v in defaults.get(name, {}).items() if c not in rows.columns})


def read_store(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def orders_of_month(spark: SparkSession, folder: str, month: dt.date) -> DataFrame:
    """The orders placed in the month that starts at `month`; no other month's files are read."""
    return read_store(spark, folder, "book_orders").filter(F.col(MONTH) == F.lit(month)).drop(MONTH)


def _like_stored(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """The rows with the stored table's columns, order and types; unchanged if there is no such table yet."""
    try:
        stored = read_store(rows.sparkSession, folder, name).drop(MONTH).schema
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return rows
        raise
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in stored])


def append_rows(rows: DataFrame, folder: str, name: str) -> None:
    """Append rows to a table of the store, which is created if it does not exist.

    An existing table keeps its columns: those that `rows` lack are stored as
    NULL, and columns that the table does not have are left out. Files of one
    table thus never differ, so readers see every column of every row.
    """
    path = f"{folder}/{name}.parquet"
    rows = _like_stored(rows, folder, name)
    if name == "book_orders":
        (rows.withColumn(MONTH, F.trunc("order_date", "month"))
         .write.mode("append").partitionBy(MONTH).parquet(path))
    else:
        rows.write.mode("append").parquet(path)


def _with_reason(rows: DataFrame, name: str, spark: SparkSession, folder: str) -> DataFrame:
    """Add `reason`: why the store cannot take a row, NULL if it can."""
    has_parents = F.lit(True)
    checked = rows
    for column, parent in PARENTS.get(name, {}).items():
        known = (read_store(spark, folder, parent).select(F.col(KEYS[parent]).alias(column)).distinct()
                 .withColumn(f"_has_{column}", F.lit(True)))
        checked = checked.join(known, column, "left")
        has_parents &= F.col(f"_has_{column}").isNotNull()
    reason = F.when(~_valid(name), "invalid value").when(~has_parents, "missing parent")
    checked = checked.select(*rows.columns, reason.alias("reason"))
    if name not in UNIQUE:
        return checked
    # Rows of this batch that an earlier load has stored are no duplicates of themselves.
    key, unique = KEYS[name], UNIQUE[name]
    stored = (read_store(spark, folder, name).groupBy(*unique)
              .agg(F.min(key).alias("_low"), F.max(key).alias("_high")))
    checked = checked.join(stored, unique, "left").withColumn(
        "_taken", F.coalesce((F.col("_low") != F.col(key)) | (F.col("_high") != F.col(key)), F.lit(False)))
    first = checked.filter("reason IS NULL AND NOT _taken").groupBy(*unique).agg(F.min(key).alias("_first"))
    duplicate = F.col("_taken") | (F.col(key) > F.col("_first"))
    return (checked.join(first, unique, "left")
            .select(*rows.columns, F.coalesce("reason", F.when(duplicate, "duplicate")).alias("reason")))


def load_store_batch(spark: SparkSession, folder: str, batch: dict[str, DataFrame], load_time: dt.datetime,
                     quarantine: str | None = None) -> DataFrame:
    """Check a batch of new rows per table, append the good ones to the store, quarantine the others.

    Tables are loaded parents first, so a line finds the order it came with.
    Identical rows count once. A row whose primary key is stored already is not
    appended again, so a batch can be loaded again after a failure, with the
    same verdicts. Returns (table_name, row_key, reason) for each row.
    """
    quarantine = quarantine or output_folder(spark, "load_store_batch")
    verdicts = []
    for name, key in KEYS.items():
        if name not in batch:
            continue
        rows = fill_defaults(batch[name], name, load_time).dropDuplicates()
        checked = stage(_with_reason(rows, name, spark, folder), f"load-{name}")
        stored = read_store(spark, folder, name).select(key)
        append_rows(checked.filter("reason IS NULL").drop("reason").join(stored, key, "left_anti").select(*rows.columns),
                    folder, name)
        checked.filter("reason IS NOT NULL").write.mode("errorifexists").parquet(f"{quarantine}/{name}.parquet")
        verdicts.append(checked.select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("row_key"),
                                       "reason"))
    return reduce(DataFrame.unionByName, verdicts)
