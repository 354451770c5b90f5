"""Readers and writers: Parquet table bundles, raw catalog CSV, JDBC and snapshot sinks."""
