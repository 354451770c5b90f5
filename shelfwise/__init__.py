"""shelfwise: retail analytics for a book store, written as Spark DataFrame jobs.

Tables are read from Parquet into a `Tables` bundle; every report, check and
change job is a function of that bundle that returns a lazy DataFrame, so
Catalyst sees the whole plan (pruning, pushdown, join choice) before anything
runs.
"""

from shelfwise.sources.tables import Tables, load_tables, table_job

__all__ = ["Tables", "load_tables", "table_job"]
