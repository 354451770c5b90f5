"""Loading the raw catalog export into the store's five catalog tables.

The export (`catalog_rows`, or CSV files read by `sources.catalog_csv`) is
all text. One narrow pass parses every row; rows that cannot be loaded are
quarantined with a reason; the author and genre dimensions come from
distinct names with stable ids; links join loaded books to those ids.

Admission follows file order: a book whose id or ISBN was already taken by
an earlier loaded row is rejected, and a rejected row blocks nothing. That
rule is decided with `plans.admission.first_come_unique`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import (
    author_list, clean_text, genre_list, parse_decimal, parse_int, with_parsed_date, with_stripped,
)
from shelfwise.plans.admission import conflicting_keys, first_come_unique
from shelfwise.plans.ordering import ordered_positions
from shelfwise.session import output_folder
from shelfwise.sources.tables import Tables, table_job

# Default language of a book whose language is missing.
DEFAULT_LANGUAGE = "English"

# List price: 299 plus 40 per rating point (when rated) plus one per ten pages
# (at most 300; 100 when the page count is unknown).
BASE_PRICE = 299
PRICE_PER_RATING_POINT = 40
PAGES_PER_PRICE_UNIT = 10
MAX_PAGE_PRICE = 300
UNKNOWN_PAGES_PRICE = 100

# Opening stock by ratings count: none gives 5; below 1,000 gives 10; below
# 10,000 gives 25; below 100,000 gives 50; else 100.
STOCK_NO_RATINGS = 5
STOCK_STEPS = [(1000, 10), (10000, 25), (100000, 50)]
STOCK_TOP = 100


RAW_FIELDS = ["bookId", "title", "author", "genres", "description", "isbn", "isbn13", "language", "series",
              "publish_date", "first_publish_date", "num_pages", "num_ratings", "num_reviews", "avg_rating"]


def raw_rows(t: Tables) -> DataFrame:
    return t.catalog_rows


def stripped(raw: DataFrame) -> DataFrame:
    """The raw rows with a stripped copy `_s_<field>` of each field the rules read."""
    return with_stripped(raw, ["bookId", "title", "description", "isbn", "isbn13", "language", "series",
                               "num_pages", "num_ratings", "num_reviews", "avg_rating"])


def coerced_numbers() -> dict[str, F.Column]:
    """Language and numeric fields with the loader's defaults, over `stripped` rows."""
    lang = F.col("language")
    pages = parse_int("_s_num_pages", is_stripped=True)
    rating = parse_decimal("_s_avg_rating", "decimal(3,2)", is_stripped=True)
    return {
        "language": F.when(lang.isNull() | lang.isin("", "null"), F.lit(DEFAULT_LANGUAGE)).otherwise(F.col("_s_language")),
        "num_pages": F.when(pages > 0, pages),
        "num_ratings": F.coalesce(parse_int("_s_num_ratings", "bigint", True), F.lit(0).cast("bigint")),
        "num_reviews": F.coalesce(parse_int("_s_num_reviews", "bigint", True), F.lit(0).cast("bigint")),
        "avg_rating": F.when(rating >= 0, rating),
    }


def derived_price() -> F.Column:
    """List price from the raw rating and page count, rounded half-up to cents, over `stripped` rows."""
    rating = parse_decimal("_s_avg_rating", is_stripped=True)
    pages = parse_int("_s_num_pages", "bigint", True)
    r = F.when(rating > 0, rating * PRICE_PER_RATING_POINT).otherwise(F.lit(0))
    p = F.when(pages > 0, F.least(pages.cast("decimal(20,0)") / PAGES_PER_PRICE_UNIT, F.lit(MAX_PAGE_PRICE)))
    p = p.otherwise(F.lit(UNKNOWN_PAGES_PRICE))
    return F.round(F.lit(BASE_PRICE) + r + p, 2).cast("decimal(8,2)")


def derived_stock() -> F.Column:
    """Opening stock from the raw ratings count, over `stripped` rows."""
    n = F.coalesce(parse_int("_s_num_ratings", "bigint", True), F.lit(0))
    expr = F.when(n == 0, F.lit(STOCK_NO_RATINGS))
    for bound, stock in STOCK_STEPS:
        expr = expr.when(n < bound, F.lit(stock))
    return expr.otherwise(F.lit(STOCK_TOP)).cast("int")


def _clean(c: str) -> F.Column:
    return clean_text(c, f"_s_{c}")


def parse_catalog(raw: DataFrame) -> DataFrame:
    """Every raw row parsed: cleaned text, typed numbers, dates, derived price and stock, name lists."""
    nums = coerced_numbers()
    dated = with_parsed_date(stripped(raw), "publish_date", "_publish", "_bad_publish")
    dated = with_parsed_date(dated, "first_publish_date", "_first_publish", "_bad_first")
    return dated.select(
        "seq",
        _clean("bookId").alias("book_key"),
        parse_int("_s_bookId", "bigint", True).alias("book_id"),
        _clean("title").alias("title"),
        _clean("description").alias("description"),
        _clean("isbn").alias("isbn"),
        _clean("isbn13").alias("isbn13"),
        _clean("series").alias("series"),
        nums["language"].alias("language"),
        nums["num_pages"].alias("num_pages"),
        nums["num_ratings"].alias("num_ratings"),
        nums["num_reviews"].alias("num_reviews"),
        nums["avg_rating"].alias("avg_rating"),
        F.col("_publish").alias("publish_date"),
        F.col("_first_publish").alias("first_publish_date"),
        (F.col("_bad_publish") | F.col("_bad_first")).alias("invalid_date"),
        derived_price().alias("price"),
        derived_stock().alias("stock"),
        author_list("author").alias("authors"),
        genre_list("genres").alias("genres"),
    )


@table_job
def catalog_clean_text(t: Tables) -> DataFrame:
    """The free-text fields of every raw row, cleaned."""
    r = stripped(raw_rows(t))
    return r.select("seq", *[_clean(c).alias(n) for c, n in [
        ("bookId", "book_id"), ("title", "title"), ("description", "description"), ("isbn", "isbn"),
        ("isbn13", "isbn13"), ("series", "series")]])


@table_job
def catalog_split_authors(t: Tables) -> DataFrame:
    """Up to three ordered author names per raw row: (seq, pos, author_name)."""
    return (raw_rows(t).select("seq", F.posexplode(author_list("author")).alias("p", "author_name"))
            .select("seq", (F.col("p") + 1).cast("int").alias("pos"), "author_name"))


@table_job
def catalog_repair_genres(t: Tables) -> DataFrame:
    """Up to five distinct repaired genres per raw row: (seq, pos, category_name)."""
    return (raw_rows(t).select("seq", F.posexplode(genre_list("genres")).alias("p", "category_name"))
            .select("seq", (F.col("p") + 1).cast("int").alias("pos"), "category_name"))


@table_job
def catalog_parse_dates(t: Tables) -> DataFrame:
    """Both free-form date fields of every raw row as dates."""
    dated = with_parsed_date(raw_rows(t), "publish_date", "_publish")
    dated = with_parsed_date(dated, "first_publish_date", "_first_publish")
    return dated.select("seq", F.col("_publish").alias("publish_date"),
                        F.col("_first_publish").alias("first_publish_date"))


@table_job
def catalog_coerce_numbers(t: Tables) -> DataFrame:
    """Language and numeric fields of every raw row, typed with the loader's defaults."""
    r = stripped(raw_rows(t))
    nums = coerced_numbers()
    return r.select("seq", *[nums[c].alias(c) for c in
                             ["language", "num_pages", "num_ratings", "num_reviews", "avg_rating"]])


@table_job
def catalog_derive_price(t: Tables) -> DataFrame:
    """List price of every raw row."""
    return stripped(raw_rows(t)).select("seq", derived_price().alias("price"))


@table_job
def catalog_derive_stock(t: Tables) -> DataFrame:
    """Opening stock of every raw row."""
    return stripped(raw_rows(t)).select("seq", derived_stock().alias("stock"))


def number_names(names: DataFrame, name_col: str, id_col: str, start: F.Column | None = None) -> DataFrame:
    """Stable ids for distinct names: their position in binary name order, after `start`."""
    numbered = ordered_positions(names, [], [F.asc(name_col)], position="_pos")
    ident = F.col("_pos") if start is None else F.col("_pos") + start
    return numbered.select(ident.cast("bigint").alias(id_col), name_col)


def author_dimension(parsed: DataFrame) -> DataFrame:
    names = parsed.select(F.explode("authors").alias("author_name")).distinct()
    return number_names(names, "author_name", "author_id")


@table_job
def catalog_author_dim(t: Tables) -> DataFrame:
    """Distinct author names of every raw row (rejected rows included) with stable ids."""
    return author_dimension(parse_catalog(raw_rows(t)))


def category_dimension(parsed: DataFrame, existing: DataFrame) -> DataFrame:
    names = parsed.select(F.explode("genres").alias("category_name")).distinct()
    new = names.join(existing.select("category_name"), "category_name", "left_anti")
    top = existing.agg(F.coalesce(F.max("category_id"), F.lit(0)).alias("_top"))
    numbered = ordered_positions(new, [], [F.asc("category_name")], position="_pos").crossJoin(F.broadcast(top))
    added = numbered.select((F.col("_top") + F.col("_pos")).cast("bigint").alias("category_id"), "category_name")
    return existing.select("category_id", "category_name").unionByName(added)


@table_job
def catalog_category_dim(t: Tables) -> DataFrame:
    """The genre dimension extended with new genres; existing names keep their ids."""
    return category_dimension(parse_catalog(raw_rows(t)), t.categories)


def with_rejections(parsed: DataFrame) -> DataFrame:
    """Parsed rows with `reason`: NULL for loaded rows, else why the row was quarantined.

    Reasons, first match wins: missing_key, bad_id, invalid_date, then, in
    file order, duplicate_id and duplicate_isbn against earlier loaded rows.
    """
    stateless = (F.when(F.col("book_key").isNull() | F.col("title").isNull(), F.lit("missing_key"))
                 .when(F.col("book_id").isNull(), F.lit("bad_id"))
                 .when(F.col("invalid_date"), F.lit("invalid_date")))
    # Materialized once: every later branch reads the parsed rows instead of re-running the parse.
    staged = parsed.withColumn("reason", stateless).checkpoint(eager=True)
    contenders = staged.filter(F.col("reason").isNull()).select("seq", "book_id", "isbn", "isbn13")
    keys = ["book_id", "isbn", "isbn13"]
    verdict = first_come_unique(contenders, "seq", keys)
    clashes = (conflicting_keys(contenders, "seq", keys, verdict)
               .groupBy("seq").agg(F.max(F.col("key_name") == "book_id").alias("id_clash")))
    dup_reason = F.when(F.col("id_clash"), F.lit("duplicate_id")).otherwise(F.lit("duplicate_isbn"))
    decided = (verdict.filter(~F.col("accepted")).join(clashes, "seq", "left")
               .select("seq", dup_reason.alias("dup_reason")))
    return (staged.join(decided, "seq", "left")
            .withColumn("reason", F.coalesce("reason", "dup_reason")).drop("dup_reason"))


BOOK_TABLE_COLUMNS = ["book_id", "title", "description", "isbn", "isbn13", "language", "num_pages",
                      "publish_date", "first_publish_date", "series", "avg_rating", "num_ratings",
                      "num_reviews", "price", "stock"]


def book_table(checked: DataFrame) -> DataFrame:
    """The books table of the rows that `with_rejections` lets through."""
    return (checked.filter(F.col("reason").isNull())
            .select(*[F.col(c).try_cast("int").alias(c) if c in ("num_ratings", "num_reviews") else c
                      for c in BOOK_TABLE_COLUMNS]))


def quarantine(checked: DataFrame) -> DataFrame:
    return (checked.filter(F.col("reason").isNotNull())
            .select("seq", F.col("book_key").alias("book_id"), "reason"))


@table_job
def catalog_rejects(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Raw rows that cannot be loaded, with the reason, in file order.

    Writes them to `out_dir`/quarantine.parquet and the accepted rows to
    `out_dir`/books.parquet.
    """
    out = out_dir or output_folder(t.spark, "catalog_rejects")
    checked = with_rejections(parse_catalog(raw_rows(t)))
    book_table(checked).write.mode("errorifexists").parquet(f"{out}/books.parquet")
    quarantine(checked).write.mode("errorifexists").parquet(f"{out}/quarantine.parquet")
    return t.spark.read.parquet(f"{out}/quarantine.parquet").orderBy("seq")


def loaded_rows(t: Tables, names: str) -> DataFrame:
    """(book_id, `names`) of loaded rows; only these and the columns that decide loading are kept in between."""
    parsed = parse_catalog(raw_rows(t)).select("seq", "book_key", "title", "book_id", "isbn", "isbn13",
                                               "invalid_date", names)
    return with_rejections(parsed).filter(F.col("reason").isNull()).select("book_id", names)


@table_job
def catalog_book_authors(t: Tables) -> DataFrame:
    """Distinct (book_id, author_name) links of loaded rows."""
    return (loaded_rows(t, "authors").select("book_id", F.explode("authors").alias("author_name")).distinct())


@table_job
def catalog_book_categories(t: Tables) -> DataFrame:
    """Distinct (book_id, category_name) links of loaded rows."""
    return (loaded_rows(t, "genres").select("book_id", F.explode("genres").alias("category_name")).distinct())


@table_job
def popular_pool(t: Tables, n: int = 100) -> DataFrame:
    """The n most-rated books, the pool simulated orders draw from."""
    return (t.books.orderBy(F.col("num_ratings").desc_nulls_last(), "book_id").limit(n)
            .select("book_id", "price"))


def load_catalog(raw: DataFrame, existing_categories: DataFrame, out_dir: str) -> DataFrame:
    """Parse `raw`, quarantine bad rows and write authors, categories, books and both link tables.

    The parse is checkpointed once and feeds every output. Returns one row
    per written table with the rows read back from it.
    """
    parsed = with_rejections(parse_catalog(raw))
    loaded = parsed.filter(F.col("reason").isNull())
    authors = author_dimension(parsed)
    categories = category_dimension(parsed, existing_categories)
    book_authors = (loaded.select("book_id", F.explode("authors").alias("author_name"))
                    .join(authors, "author_name").select("book_id", "author_id").distinct())
    book_categories = (loaded.select("book_id", F.explode("genres").alias("category_name"))
                       .join(categories, "category_name").select("book_id", "category_id").distinct())
    outputs = {"authors": authors, "categories": categories, "books": book_table(parsed),
               "book_authors": book_authors, "book_categories": book_categories, "quarantine": quarantine(parsed)}
    spark = raw.sparkSession
    for name, frame in outputs.items():
        frame.write.mode("errorifexists").parquet(f"{out_dir}/{name}.parquet")
    counts = [spark.read.parquet(f"{out_dir}/{name}.parquet").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in outputs]
    return reduce(DataFrame.unionByName, counts)


@table_job
def catalog_load(t: Tables, out_dir: str | None = None) -> DataFrame:
    """The whole catalog load from the raw export into the five catalog tables plus quarantine."""
    return load_catalog(raw_rows(t), t.categories, out_dir or output_folder(t.spark, "catalog_load"))
