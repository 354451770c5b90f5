"""Helpers for tables of embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """id and vector of the rows whose vector is not null or zero and has only finite components."""
    vector = F.col("vector")
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
            .filter(vector.isNotNull() & ~broken & F.exists(vector, lambda x: x != 0)))
