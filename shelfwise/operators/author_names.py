"""Author names that are probably one person spelled differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import author_list
from shelfwise.sources.tables import Tables, table_job


def comparable_name(name: str | Column) -> Column:
    """A name without case, punctuation and a note in brackets, such as '(Illustrator)'; accents stay."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(name, r"(?s)\(.*", "")), r"[^\p{L}\p{Nd}]+", " "))


def one_edit_apart(texts: DataFrame, column: str) -> DataFrame:
    """All pairs of distinct texts that one inserted, removed or replaced character makes equal: (left, right).

    Two such texts have a text in common that is either of them, or either of
    them without one character. So each text is joined on the hashes of these,
    and the pairs found are checked. Only texts that differ from a common one
    by one character meet, which keeps the groups small however many texts
    there are.
    """
    c = F.col(column)
    without_one = F.transform(F.sequence(F.lit(1), F.char_length(c)),
                              lambda i: F.xxhash64(F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.char_length(c)))))
    keys = texts.filter(c != "").select(
        c.alias("text"), F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(c)), without_one))).alias("key"))
    left, right = keys.withColumnRenamed("text", "left"), keys.withColumnRenamed("text", "right")
    return (left.join(right, "key").filter((F.col("left") < F.col("right")) & (F.levenshtein("left", "right", 1) == 1))
            .select("left", "right").distinct())


@table_job
def match_author_names(t: Tables) -> DataFrame:
    """Pairs of author names, of the store or the raw export, that are equal or one edit apart once cleaned.

    Names are compared without case, punctuation and notes in brackets. A name
    of which nothing remains matches none. Each pair comes once, the smaller
    name first.
    """
    exported = t.catalog_rows.select(F.explode(author_list("author")).alias("author_name"))
    names = (t.authors.select("author_name").union(exported).filter("author_name IS NOT NULL").distinct()
             .withColumn("cleaned", comparable_name("author_name")).filter("cleaned <> ''"))
    cleaned = names.select("cleaned").distinct()
    same = cleaned.select(F.col("cleaned").alias("left"), F.col("cleaned").alias("right"), F.lit(0).alias("edits"))
    pairs = same.union(one_edit_apart(cleaned, "cleaned").withColumn("edits", F.lit(1)))
    a = names.select(F.col("author_name").alias("a"), F.col("cleaned").alias("left"))
    b = names.select(F.col("author_name").alias("b"), F.col("cleaned").alias("right"))
    # Names that are equal once cleaned meet in both orders, others in one.
    return (pairs.join(a, "left").join(b, "right").filter((F.col("edits") == 1) | (F.col("a") < F.col("b")))
            .select(F.least("a", "b").alias("author_name"), F.greatest("a", "b").alias("other_name"), "edits"))
