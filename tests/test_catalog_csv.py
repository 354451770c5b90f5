"""Catalog CSV export files round-trip exactly, including awkward text."""

import tempfile

from pyspark.sql import functions as F

from shelfwise.sources.catalog_csv import CATALOG_FIELDS, read_catalog_csv, write_catalog_csv


def test_round_trip_keeps_quotes_commas_and_line_breaks(spark):
    # Made-up rows for the test: quotes, commas, line breaks and padding inside fields.
    texts = ['plain', 'has, comma', 'has "quotes"', 'two\nlines', '  padded\t', 'last, "all"\nof them']
    rows = [(i, *[f"{t}-{c}" if c != "bookId" else str(i) for c in CATALOG_FIELDS]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "seq long, " + ", ".join(f"{c} string" for c in CATALOG_FIELDS))
    folder = tempfile.mkdtemp(prefix="catalog-csv-") + "/export"
    write_catalog_csv(df, folder, max_records_per_file=2)
    back = read_catalog_csv(spark, f"{folder}/*.csv")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_seq_follows_files_then_position_and_limit(spark):
    rows = [(i, *[str(i)] * len(CATALOG_FIELDS)) for i in range(25)]
    df = spark.createDataFrame(rows, "seq long, " + ", ".join(f"{c} string" for c in CATALOG_FIELDS))
    folder = tempfile.mkdtemp(prefix="catalog-csv-") + "/export"
    write_catalog_csv(df, folder, max_records_per_file=4)
    back = read_catalog_csv(spark, f"{folder}/*.csv")
    assert [r.seq for r in back.orderBy("seq").collect()] == list(range(25))
    assert all(r.seq == int(r.bookId) for r in back.collect())
    first = read_catalog_csv(spark, f"{folder}/*.csv", limit=7)
    assert sorted(int(r.bookId) for r in first.select("bookId").collect()) == list(range(7))


def test_empty_field_reads_as_null(spark):
    rows = [(0, *([""] + ["x"] * (len(CATALOG_FIELDS) - 1)))]
    df = spark.createDataFrame(rows, "seq long, " + ", ".join(f"{c} string" for c in CATALOG_FIELDS))
    folder = tempfile.mkdtemp(prefix="catalog-csv-") + "/export"
    write_catalog_csv(df, folder)
    back = read_catalog_csv(spark, f"{folder}/*.csv")
    assert back.filter(F.col("bookId").isNull()).count() == 1
