"""The store schema's constraints, checked and applied as table jobs.

Parquet enforces no NOT NULL, CHECK, enum, length, key or foreign-key rule,
so each rule becomes a scan: row rules are one narrow pass per table, keys
are grouped counts, and foreign keys are anti joins of distinct child values
against their parents. Deletes cascade as semi/anti joins in dependency order.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import ORDER_STATUSES, PAYMENT_METHODS, PAYMENT_STATUSES
from shelfwise.plans.ordering import ordered_positions
from shelfwise.session import output_folder
from shelfwise.sources.tables import Tables, table_job

# Row rules per table: (rule name, column, kind, argument).
# kinds: not_null; check (a SQL predicate that must hold when its column is set);
# allowed (values); max_length (characters).
ROW_RULES: dict[str, list[tuple[str, str, str, object]]] = {
    "books": [
        ("not_null(title)", "title", "not_null", None),
        ("not_null(price)", "price", "not_null", None),
        ("max_length(title,255)", "title", "max_length", 255),
        ("max_length(series,255)", "series", "max_length", 255),
        ("max_length(isbn,20)", "isbn", "max_length", 20),
        ("max_length(isbn13,20)", "isbn13", "max_length", 20),
        ("max_length(language,50)", "language", "max_length", 50),
    ],
    "authors": [("max_length(author_name,255)", "author_name", "max_length", 255)],
    "categories": [("max_length(category_name,100)", "category_name", "max_length", 100)],
    "customers": [
        ("not_null(first_name)", "first_name", "not_null", None),
        ("not_null(last_name)", "last_name", "not_null", None),
        ("not_null(email)", "email", "not_null", None),
        ("max_length(first_name,100)", "first_name", "max_length", 100),
        ("max_length(last_name,100)", "last_name", "max_length", 100),
        ("max_length(email,255)", "email", "max_length", 255),
        ("max_length(phone,20)", "phone", "max_length", 20),
    ],
    "book_orders": [
        ("not_null(customer_id)", "customer_id", "not_null", None),
        ("allowed(status)", "status", "allowed", ORDER_STATUSES),
    ],
    "order_items": [
        ("not_null(quantity)", "quantity", "not_null", None),
        ("not_null(unit_price)", "unit_price", "not_null", None),
        ("check(quantity > 0)", "quantity", "check", "quantity > 0"),
    ],
    "payments": [
        ("not_null(amount)", "amount", "not_null", None),
        ("allowed(payment_method)", "payment_method", "allowed", PAYMENT_METHODS),
        ("allowed(payment_status)", "payment_status", "allowed", PAYMENT_STATUSES),
    ],
    "reviews": [("check(rating between 1 and 5)", "rating", "check", "rating BETWEEN 1 AND 5")],
}

# Primary and unique keys: (table, key columns).
UNIQUE_KEYS: list[tuple[str, list[str]]] = [
    ("books", ["book_id"]), ("authors", ["author_id"]), ("categories", ["category_id"]),
    ("customers", ["customer_id"]), ("book_orders", ["order_id"]), ("order_items", ["order_item_id"]),
    ("payments", ["payment_id"]), ("reviews", ["review_id"]), ("wishlists", ["wishlist_id"]),
    ("book_authors", ["book_id", "author_id"]), ("book_categories", ["book_id", "category_id"]),
    ("books", ["isbn"]), ("books", ["isbn13"]), ("categories", ["category_name"]),
    ("customers", ["email"]), ("payments", ["order_id"]), ("reviews", ["customer_id", "book_id"]),
    ("wishlists", ["customer_id", "book_id"]),
]

# Foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("book_authors", "book_id", "books", "book_id"),
    ("book_authors", "author_id", "authors", "author_id"),
    ("book_categories", "book_id", "books", "book_id"),
    ("book_categories", "category_id", "categories", "category_id"),
    ("book_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "book_orders", "order_id"),
    ("order_items", "book_id", "books", "book_id"),
    ("payments", "order_id", "book_orders", "order_id"),
    ("reviews", "customer_id", "customers", "customer_id"),
    ("reviews", "book_id", "books", "book_id"),
    ("wishlists", "customer_id", "customers", "customer_id"),
    ("wishlists", "book_id", "books", "book_id"),
]


def _violated(column: str, kind: str, arg: object) -> Column:
    c = F.col(column)
    if kind == "not_null":
        return c.isNull()
    if kind == "check":
        return c.isNotNull() & ~F.expr(str(arg))
    if kind == "allowed":
        return c.isNotNull() & ~c.isin(*arg)
    if kind == "max_length":
        return c.isNotNull() & (F.char_length(c) > F.lit(arg))
    raise ValueError(kind)


def row_rule_violations(df: DataFrame, table: str, rules: list[tuple[str, str, str, object]]) -> DataFrame:
    """(table_name, rule, row_key) for every rule a row breaks; one narrow pass over the table."""
    key = df.columns[0]
    broken = F.array_compact(F.array(*[F.when(_violated(c, kind, arg), F.lit(name)) for name, c, kind, arg in rules]))
    return (df.select(F.col(key).cast("string").alias("row_key"), broken.alias("rules"))
            .filter(F.size("rules") > 0)
            .select(F.lit(table).alias("table_name"), F.explode("rules").alias("rule"), "row_key"))


@table_job
def check_row_rules(t: Tables) -> DataFrame:
    """Rows that break NOT NULL, CHECK, allowed-value or length rules; one row per (table, rule, row key)."""
    parts = [row_rule_violations(t.table(name), name, rules) for name, rules in ROW_RULES.items()]
    return reduce(DataFrame.unionByName, parts).distinct()


@table_job
def check_unique_keys(t: Tables) -> DataFrame:
    """Key values that occur in more than one row; a key containing NULL never collides."""
    parts = []
    for table, cols in UNIQUE_KEYS:
        df = t.table(table).select(*cols).dropna()
        dupes = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        parts.append(dupes.select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_name"),
                                  F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("key_value"), "n"))
    return reduce(DataFrame.unionByName, parts)


@table_job
def check_foreign_keys(t: Tables) -> DataFrame:
    """Distinct non-NULL child values with no parent row, for every foreign key."""
    parts = []
    for child, column, parent, key in FOREIGN_KEYS:
        values = t.table(child).select(F.col(column).alias("orphan_key")).dropna().distinct()
        parents = t.table(parent).select(F.col(key).alias("orphan_key"))
        parts.append(values.join(parents, "orphan_key", "left_anti")
                     .select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                             F.col("orphan_key").cast("bigint").alias("orphan_key")))
    return reduce(DataFrame.unionByName, parts)


def cascade(t: Tables, customer_ids: DataFrame | None = None, book_ids: DataFrame | None = None) -> dict[str, DataFrame]:
    """The tables left after deleting customers and/or books and every dependent row.

    Follows the schema's cascading keys: a customer takes their orders,
    reviews and wishlist rows; an order takes its lines and payments; a book
    takes its links, lines, reviews and wishlist rows. Stock is not restored.
    """
    def drop(df: DataFrame, keys: DataFrame | None, column: str) -> DataFrame:
        if keys is None:
            return df
        return df.join(keys.select(F.col(keys.columns[0]).alias(column)).distinct(), column, "left_anti")

    out = {
        "customers": drop(t.customers, customer_ids, "customer_id"),
        "book_orders": drop(t.book_orders, customer_ids, "customer_id"),
        "reviews": drop(drop(t.reviews, customer_ids, "customer_id"), book_ids, "book_id"),
        "wishlists": drop(drop(t.wishlists, customer_ids, "customer_id"), book_ids, "book_id"),
    }
    removed_orders = None
    if customer_ids is not None:
        removed_orders = (t.book_orders.join(customer_ids.select(F.col(customer_ids.columns[0]).alias("customer_id")),
                                             "customer_id", "left_semi").select("order_id"))
    out["order_items"] = drop(drop(t.order_items, removed_orders, "order_id"), book_ids, "book_id")
    out["payments"] = drop(t.payments, removed_orders, "order_id")
    if book_ids is not None:
        out["books"] = drop(t.books, book_ids, "book_id")
        out["book_authors"] = drop(t.book_authors, book_ids, "book_id")
        out["book_categories"] = drop(t.book_categories, book_ids, "book_id")
    return out


def cascade_delete(t: Tables, customer_ids: DataFrame | None = None, book_ids: DataFrame | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Delete customers and/or books with everything that depends on them.

    Writes a new snapshot of every changed table under `out_dir` (a new
    folder under the checkpoint folder when omitted) and returns, per table,
    rows removed and rows left, counting stored rows (copies each count).
    """
    return _write_remaining(t, cascade(t, customer_ids, book_ids), out_dir or output_folder(t.spark, "cascade_delete"))


def _write_remaining(t: Tables, remaining: dict[str, DataFrame], out: str) -> DataFrame:
    """Write what is left of each table under `out`; per table, the rows removed and left."""
    results = []
    for name, frame in remaining.items():
        frame.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
        left = t.spark.read.parquet(f"{out}/{name}.parquet").agg(F.count(F.lit(1)).alias("rows_left"))
        before = t.table(name).agg(F.count(F.lit(1)).alias("rows_before"))
        results.append(before.crossJoin(left).select(
            F.lit(name).alias("table_name"), (F.col("rows_before") - F.col("rows_left")).alias("rows_removed"),
            "rows_left"))
    return reduce(DataFrame.unionByName, results)


# Tables that lose rows with a deleted author, category or order, by the column that refers to it.
RETIRABLE = {
    "author_id": ["authors", "book_authors"],
    "category_id": ["categories", "book_categories"],
    "order_id": ["book_orders", "order_items", "payments", "order_status_log"],
}


def retire_records(t: Tables, author_ids: DataFrame, category_ids: DataFrame, order_ids: DataFrame,
                   out_dir: str | None = None) -> DataFrame:
    """Delete authors, categories and orders with their links, lines, payments and log entries.

    Books stay, and stock is not restored. An id without a row in its own
    table deletes nothing, so rows that refer to no existing parent stay.
    Writes a new snapshot of the eight tables and returns, per table, the rows
    removed and left (stored copies each count).
    """
    remaining = {}
    for given, (key, names) in zip([author_ids, category_ids, order_ids], RETIRABLE.items()):
        existing = t.table(names[0]).select(key)
        gone = existing.join(given.select(F.col(given.columns[0]).alias(key)), key, "left_semi").distinct()
        remaining |= {name: t.table(name).join(gone, key, "left_anti") for name in names}
    return _write_remaining(t, remaining, out_dir or output_folder(t.spark, "retire_records"))


# Defaults the store schema gives omitted order columns.
ORDER_DEFAULT_STATUS = "Pending"


def apply_defaults(t: Tables, rows: DataFrame, as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Fill omitted columns of new order rows: status 'Pending', order_date = as_of, a new order_id.

    New ids start above the largest existing order_id and are numbered by a
    distributed ordering on the given columns (then `seq` if present), so
    the same input always gets the same ids.
    """
    present = set(rows.columns)
    filled = rows
    if "status" not in present:
        filled = filled.withColumn("status", F.lit(ORDER_DEFAULT_STATUS))
    if "order_date" not in present:
        filled = filled.withColumn("order_date", F.lit(as_of).cast("timestamp_ntz"))
    if "order_id" not in present:
        top = t.book_orders.agg(F.coalesce(F.max("order_id"), F.lit(0)).alias("_top"))
        order = [F.asc(c) for c in sorted(present)]
        numbered = ordered_positions(filled, [], order, position="_n")
        filled = (numbered.crossJoin(F.broadcast(top))
                  .withColumn("order_id", F.col("_top") + F.col("_n")).drop("_top", "_n"))
    return filled.select("order_id", "customer_id", "order_date", "status")
