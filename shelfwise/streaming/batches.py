"""Tables written one micro-batch at a time, safe to replay.

Each micro-batch writes its rows to `<table>/batch_id=<n>`, overwriting that
folder only. A batch that is replayed after a restart therefore replaces its
own earlier output instead of adding to it, and readers see the table as the
union of batch folders (Spark discovers `batch_id` as a partition column).
State a batch needs from earlier batches is read with `batch_id < n`, so a
replay sees exactly what the first attempt saw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def ensure_table(spark: SparkSession, path: str, schema: StructType | str) -> None:
    """Create the table with an empty seed batch (-1) unless it already exists."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch_id=-1")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_table(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """All batches of a table, or only those before batch `before`."""
    df = spark.read.parquet(path)
    return df if before is None else df.filter(F.col("batch_id") < before)


def latest(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The newest row per key: the one written by the highest batch (then the last `seq` if present)."""
    order = [F.col("batch_id")] + ([F.col("seq")] if "seq" in df.columns else [])
    newest = F.max_by(F.struct(*columns), F.struct(*order))
    return df.groupBy(*keys).agg(newest.alias("_n")).select(*keys, *[F.col(f"_n.{c}").alias(c) for c in columns])
