"""Reading raw catalog exports: headed, quoted CSV whose fields may span lines.

The schema is declared (every field is text) and never inferred. Quoted
fields keep commas, doubled quotes and line breaks. A multi-line CSV file
cannot be split, so a large export should arrive as many files; each file is
then read by its own task. `seq` numbers records by file name, then position
in the file, starting at 0, with a distributed ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.plans.ordering import ordered_positions

# The fifteen text columns of a catalog export, in file order.
CATALOG_FIELDS = ["bookId", "title", "author", "genres", "description", "isbn", "isbn13", "language", "series",
                  "publish_date", "first_publish_date", "num_pages", "num_ratings", "num_reviews", "avg_rating"]
CATALOG_SCHEMA = StructType([StructField(c, StringType(), True) for c in CATALOG_FIELDS])


def csv_reader(spark: SparkSession):
    return (spark.read.schema(CATALOG_SCHEMA).option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def read_catalog_csv(spark: SparkSession, paths: str | Sequence[str], limit: int | None = None) -> DataFrame:
    """Catalog export files as string rows with a stable `seq`; an empty field reads as NULL.

    `limit` keeps only the first `limit` records in seq order (none by default).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = csv_reader(spark).csv(paths)
    tagged = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in CATALOG_FIELDS],
                        F.col("_metadata.file_name").alias("_file"),
                        F.monotonically_increasing_id().alias("_in_file"))
    numbered = ordered_positions(tagged, [], [F.asc("_file"), F.asc("_in_file")], position="_pos")
    out = numbered.select((F.col("_pos") - 1).alias("seq"), *CATALOG_FIELDS)
    if limit is not None:
        out = out.filter(F.col("seq") < limit)
    return out


def write_catalog_csv(rows: DataFrame, path: str, max_records_per_file: int = 10000) -> None:
    """Write catalog rows in `seq` order as headed, fully quoted CSV files of bounded size.

    Output files sort by name in record order: range partitions are numbered
    in order and each task numbers its files in order.
    """
    (rows.orderBy("seq").select(*CATALOG_FIELDS)
     .write.mode("errorifexists").option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("maxRecordsPerFile", max_records_per_file).csv(path))
