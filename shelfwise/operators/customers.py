"""Customer accounts: merge the accounts that one person opened under the same email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import strip
from shelfwise.session import output_folder
from shelfwise.sources.tables import Tables, table_job


@table_job
def merge_customers(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Merge accounts with the same email (white space and case aside) into the one with the smallest id.

    Writes the merged `customers`, the `book_orders`, `reviews` and
    `wishlists` under the ids that stay, and `customer_map` from every old id
    to the one that stays. A wishlist keeps a customer's first wish for a book.
    Accounts without an email stay alone, and rows of unknown customers stay
    as they are. Returns one row per remaining account with its activity.
    """
    out = out_dir or output_folder(t.spark, "merge_customers")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
        return t.spark.read.parquet(f"{out}/{name}.parquet")

    email = F.lower(strip("email"))
    has_email = F.coalesce(email != "", F.lit(False))
    accounts = t.customers.withColumns({"email": email, "_alone": F.when(~has_email, F.col("customer_id"))})
    first = F.min_by(F.struct("first_name", "last_name"), "customer_id")
    merged = accounts.groupBy("email", "_alone").agg(
        F.min("customer_id").alias("_stays"), first.alias("_name"),
        F.min(F.when(F.col("phone").isNotNull(), F.struct("customer_id", "phone")))["phone"].alias("phone"),
        F.min("created_at").alias("created_at"), F.count(F.lit(1)).alias("accounts"))
    same_account = F.col("a.email").eqNullSafe(F.col("m.email")) & F.col("a._alone").eqNullSafe(F.col("m._alone"))
    moves = written(accounts.alias("a").join(merged.alias("m"), same_account)
                    .select("a.customer_id", F.col("_stays").alias("merged_into")).distinct(), "customer_map")
    customers = merged.select(F.col("_stays").alias("customer_id"), "_name.first_name", "_name.last_name", "email",
                              "phone", "created_at", "accounts")
    written(customers.select(*t.customers.columns), "customers")

    def moved(name: str) -> DataFrame:
        table = t.table(name)
        stays = F.coalesce("merged_into", "customer_id").alias("customer_id")
        return (table.join(moves, "customer_id", "left")
                .select(*[stays if c == "customer_id" else c for c in table.columns],
                        F.col("merged_into").isNotNull().alias("_known")))

    wishes = moved("wishlists")
    first_wish = (wishes.filter("_known").groupBy("customer_id", "book_id")
                  .agg(F.min(F.struct("added_at", "wishlist_id")).alias("_w"))
                  .select("_w.wishlist_id", "customer_id", "book_id", "_w.added_at"))
    tables = {
        "book_orders": moved("book_orders").drop("_known"),
        "reviews": moved("reviews").drop("_known"),
        "wishlists": first_wish.unionByName(wishes.filter("NOT _known").drop("_known")),
    }
    result = customers.select("customer_id", "email", "phone", "created_at", "accounts")
    for (name, table), key, column in zip(tables.items(), ["order_id", "review_id", "book_id"],
                                          ["orders", "reviews", "wishlist_items"]):
        per_customer = (written(table, name).select("customer_id", key).distinct()
                        .groupBy("customer_id").agg(F.count(key).alias(column)))
        result = (result.join(per_customer, "customer_id", "left")
                  .withColumn(column, F.coalesce(column, F.lit(0)).cast("bigint")))
    return result
