"""Loading batches into a store, merging accounts and deleting records, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators.customers import merge_customers
from shelfwise.operators.loading import append_rows, load_store_batch, orders_of_month, read_store
from shelfwise.operators.quality import retire_records
from shelfwise.sources.tables import Tables

DEC = dt.datetime(2024, 12, 5)
JAN = dt.datetime(2025, 1, 1)
ORDERS = "order_id long, customer_id long, order_date timestamp_ntz, status string"
ITEMS = "order_item_id long, order_id long, book_id long, quantity int, unit_price decimal(8,2)"
PAYMENTS = ("payment_id long, order_id long, amount decimal(10,2), payment_method string, payment_status string, "
            "payment_date timestamp_ntz")
REVIEWS = "review_id long, customer_id long, book_id long, rating int, review_date timestamp_ntz"


def values(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_batch_loaded_twice_adds_its_rows_once(spark, tmp_path):
    folder = str(tmp_path / "store")
    store = {
        "customers": ([(1,)], "customer_id long"),
        "books": ([(7, "Old", 3, 0, 0)], "book_id long, title string, stock int, num_ratings int, num_reviews int"),
        "book_orders": ([(1, 1, DEC - dt.timedelta(days=10), "Shipped")], ORDERS),
        "order_items": ([], ITEMS),
        "payments": ([(1, 1, None, "UPI", "Completed", DEC)], PAYMENTS),
        "reviews": ([], REVIEWS),
    }
    for name, (rows, schema) in store.items():
        append_rows(spark.createDataFrame(rows, schema), folder, name)
    batch = {
        "books": spark.createDataFrame([(8, "New")], "book_id long, title string"),
        "book_orders": spark.createDataFrame([(2, 1), (2, 1), (3, 9), (4, None)], "order_id long, customer_id long"),
        "order_items": spark.createDataFrame([(1, 2, 8, 1, None), (2, 3, 8, 1, 5), (3, 2, 8, 1, 5)],
                                             ITEMS.replace("decimal(8,2)", "int")),
        "payments": spark.createDataFrame([(5, 2, None, None), (4, 2, None, None), (6, 1, None, "UPI"), (7, 2, None, "IOU")],
                                          "payment_id long, order_id long, amount decimal(10,2), payment_method string"),
        "reviews": spark.createDataFrame([(1, 1, 8, 6), (2, 1, 8, 5), (3, 1, 8, 4)],
                                         "review_id long, customer_id long, book_id long, rating int"),
    }
    batch["order_items"] = batch["order_items"].withColumn("unit_price", batch["order_items"].unit_price.cast("decimal(8,2)"))
    want = sorted([
        ("books", 8, None), ("book_orders", 2, None), ("book_orders", 3, "missing parent"),
        ("book_orders", 4, "missing parent"), ("order_items", 1, "invalid value"), ("order_items", 2, "missing parent"),
        ("order_items", 3, None), ("payments", 4, None), ("payments", 5, "duplicate"), ("payments", 6, "duplicate"),
        ("payments", 7, "invalid value"), ("reviews", 1, "invalid value"), ("reviews", 2, None),
        ("reviews", 3, "duplicate")], key=repr)
    for load in ("first", "second"):
        assert values(load_store_batch(spark, folder, batch, JAN, str(tmp_path / load))) == want
        assert values(read_store(spark, folder, "books")) == [(7, "Old", 3, 0, 0), (8, "New", 0, 0, 0)]
        assert values(orders_of_month(spark, folder, dt.date(2025, 1, 1)).select("order_id", "status")) == [(2, "Pending")]
        assert values(read_store(spark, folder, "payments").select("payment_id")) == [(1,), (4,)]
        assert values(spark.read.parquet(str(tmp_path / load / "reviews.parquet")).select("review_id")) == [(1,), (3,)]


def test_a_batch_without_some_columns_hides_none_of_the_store(spark, tmp_path):
    folder = str(tmp_path / "store")
    append_rows(spark.createDataFrame([(7, "Old", "A tale", 250)], "book_id long, title string, description string, "
                                      "price int").withColumn("price", F.col("price").cast("decimal(8,2)")), folder, "books")
    batch = {"books": spark.createDataFrame([("New", 8, "red")], "title string, book_id int, colour string")}
    load_store_batch(spark, folder, batch, JAN, str(tmp_path / "quarantine"))
    books = read_store(spark, folder, "books")
    assert books.dtypes == [("book_id", "bigint"), ("title", "string"), ("description", "string"), ("price", "decimal(8,2)")]
    assert values(books) == [(7, "Old", "A tale", 250), (8, "New", None, None)]


def test_merged_accounts_keep_their_history(spark, tmp_path):
    customers = spark.createDataFrame(
        [(1, "Ann", "X", " A@x.in", None, DEC), (2, "An", "X", "a@X.in\t", "22", None), (3, "B", "Y", " ", "3", JAN),
         (4, "C", "Z", None, None, None)],
        "customer_id long, first_name string, last_name string, email string, phone string, created_at timestamp_ntz")
    t = Tables(spark, customers=customers,
               book_orders=spark.createDataFrame([(1, 2, DEC, None), (2, 1, DEC, None), (3, 77, DEC, None)], ORDERS),
               reviews=spark.createDataFrame([(1, 2, 7, 5, DEC)], REVIEWS),
               wishlists=spark.createDataFrame([(1, 2, 7, JAN), (2, 1, 7, DEC), (3, 3, 7, DEC), (4, 77, 7, DEC), (5, 77, 7, DEC)],
                                               "wishlist_id long, customer_id long, book_id long, added_at timestamp_ntz"))
    got = merge_customers(t, str(tmp_path))
    assert values(got) == [(1, "a@x.in", "22", DEC, 2, 2, 1, 1), (3, "", "3", JAN, 1, 0, 0, 1), (4, None, None, None, 1, 0, 0, 0)]

    def table(name, *columns):
        return values(spark.read.parquet(f"{tmp_path}/{name}.parquet").select(*columns))

    assert table("customer_map", "customer_id", "merged_into") == [(1, 1), (2, 1), (3, 3), (4, 4)]
    assert table("customers", "customer_id", "first_name") == [(1, "Ann"), (3, "B"), (4, "C")]
    assert table("book_orders", "order_id", "customer_id") == [(1, 1), (2, 1), (3, 77)]
    assert table("wishlists", "wishlist_id", "customer_id") == [(2, 1), (3, 3), (4, 77), (5, 77)]


def test_deleted_orders_take_their_rows_along_but_orphans_stay(spark, tmp_path):
    ids = lambda column, rows: spark.createDataFrame([(r,) for r in rows], f"{column} long")
    t = Tables(spark, authors=ids("author_id", [1, 2]), book_authors=ids("author_id", [1, 1, 3]),
               categories=ids("category_id", [1]), book_categories=ids("category_id", [1]),
               book_orders=ids("order_id", [1, 2]), order_items=ids("order_id", [1, 1, 2, 9, None]),
               payments=ids("order_id", [2]), order_status_log=ids("order_id", [1]))
    got = retire_records(t, ids("author_id", [1, 3]), ids("category_id", []), ids("order_id", [1, 9]), str(tmp_path))
    assert values(got) == sorted([
        ("authors", 1, 1), ("book_authors", 2, 1), ("categories", 0, 1), ("book_categories", 0, 1),
        ("book_orders", 1, 1), ("order_items", 2, 3), ("payments", 0, 1), ("order_status_log", 1, 0)])
    assert values(spark.read.parquet(f"{tmp_path}/order_items.parquet")) == [(2,), (9,), (None,)]
