"""Whole jobs write what their single steps compute.

The catalog load, the KPI job and the cleaning job each write several
outputs; every written output is read back and compared with the step that
produces it on its own (those steps are checked against SQL elsewhere).
"""

import os
import tempfile

import pytest

from shelfwise.operators import catalog, cleaning, kpis
from shelfwise.sources.tables import Tables
from testkit import DATA_DIR, rows_of_spark, same_rows


def fresh_folder(prefix):
    return tempfile.mkdtemp(prefix=prefix) + "/out"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_load_writes_the_single_steps(spark, folder):
    root = os.path.join(DATA_DIR, folder)
    out = fresh_folder("catalog-load-")
    counts = {r["table_name"]: r["rows"] for r in catalog.catalog_load(spark, root, out_dir=out).collect()}
    read = lambda name: spark.read.parquet(f"{out}/{name}.parquet")
    authors, categories = read("authors"), read("categories")
    assert same_rows(rows_of_spark(authors), rows_of_spark(catalog.catalog_author_dim(spark, root)))
    assert same_rows(rows_of_spark(categories), rows_of_spark(catalog.catalog_category_dim(spark, root)))
    assert same_rows(rows_of_spark(read("quarantine")), rows_of_spark(catalog.catalog_rejects(spark, root)))
    named_authors = read("book_authors").join(authors, "author_id").select("book_id", "author_name")
    assert same_rows(rows_of_spark(named_authors), rows_of_spark(catalog.catalog_book_authors(spark, root)))
    named_genres = read("book_categories").join(categories, "category_id").select("book_id", "category_name")
    assert same_rows(rows_of_spark(named_genres), rows_of_spark(catalog.catalog_book_categories(spark, root)))
    raw = spark.read.parquet(f"{root}/catalog_rows.parquet").count()
    assert counts["books"] + counts["quarantine"] == raw
    for name, rows in counts.items():
        assert read(name).count() == rows


def test_kpi_summary_exports_thirteen_kpis_and_every_chart(spark, sf001):
    out = fresh_folder("kpi-summary-")
    got = {r["kpi"]: r["value"] for r in kpis.kpi_summary(spark, sf001, out_dir=out).collect()}
    assert list(got) == kpis.KPI_NAMES
    parts = {}
    for part in (kpis.kpi_health, kpis.kpi_customers, kpis.kpi_revenue, kpis.kpi_catalog):
        parts.update(part(spark, sf001).first().asDict())
    for name in kpis.KPI_NAMES:
        assert got[name] == pytest.approx(float(parts[name]), rel=1e-12), name
    with open(next(p for p in (os.path.join(out, "kpi_summary", f) for f in os.listdir(f"{out}/kpi_summary"))
                   if p.endswith(".csv"))) as fh:
        assert fh.readline().strip() == "kpi,value"
    for name, frame in kpis.chart_data(Tables(spark, sf001)).items():
        written = spark.read.schema(frame.schema).option("header", True).csv(f"{out}/charts/{name}")
        assert same_rows(rows_of_spark(written), rows_of_spark(frame)), name


def test_sales_and_rejects_are_written_when_run_alone(spark, odd_dir):
    out = fresh_folder("single-jobs-")
    sales = cleaning.clean_sales(spark, odd_dir, out_dir=out)
    written = spark.read.schema(sales.schema).option("header", True).csv(f"{out}/sales_cleaned")
    assert written.count() == sales.count() > 0
    rejects = catalog.catalog_rejects(spark, odd_dir, out_dir=out)
    quarantined, books = spark.read.parquet(f"{out}/quarantine.parquet"), spark.read.parquet(f"{out}/books.parquet")
    assert same_rows(rows_of_spark(quarantined), rows_of_spark(rejects))
    assert books.columns == catalog.BOOK_TABLE_COLUMNS
    assert books.count() + quarantined.count() == spark.read.parquet(f"{odd_dir}/catalog_rows.parquet").count()
