"""Book ratings kept current as reviews stream in.

A repeated review row is dropped by streaming de-duplication on review_id,
whose state never expires, so it counts once even across batches. The
running sum and count per book are a streaming aggregate in update mode;
each micro-batch writes only the books it changed to the ratings table.
Nothing is dropped for lateness: there is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.columns import half_up_div
from shelfwise.streaming.batches import ensure_table, latest, read_table, write_batch

RATINGS_SCHEMA = "book_id bigint, rating_sum bigint, num_reviews bigint, avg_rating decimal(3,2)"


def rating_updates(reviews: DataFrame) -> DataFrame:
    """Running (sum, count, mean) of ratings per book over distinct review rows."""
    return (reviews.dropDuplicates(["review_id"])
            .groupBy("book_id")
            .agg(F.sum("rating").cast("bigint").alias("rating_sum"), F.count(F.lit(1)).alias("num_reviews"))
            .withColumn("avg_rating", half_up_div("rating_sum", "num_reviews", precision=3)))


def start_rating_stream(reviews: DataFrame, table: str, checkpoint: str,
                        trigger: dict[str, object] | None = None) -> StreamingQuery:
    """Start keeping `table` current from a streaming DataFrame of reviews."""
    spark = reviews.sparkSession
    ensure_table(spark, table, RATINGS_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("book_id", "rating_sum", "num_reviews", "avg_rating"), table, batch_id)

    writer = (rating_updates(reviews).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The ratings table as of the last finished batch: (book_id, avg_rating, num_reviews)."""
    return latest(read_table(spark, table), ["book_id"], ["avg_rating", "num_reviews"])
