"""Headed CSV exports of job results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV with quoted fields and no index column.

    Text is written as it is: Spark's CSV writer trims leading and trailing
    blanks unless told not to, which would merge values such as 'Pending'
    and 'Pending ' that the store keeps apart.
    """
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
