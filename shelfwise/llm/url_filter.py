"""Allows or blocks web addresses by rules and, where none fits, by how the address looks."""

from __future__ import annotations

import string

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.labelled_urls import UNWANTED_SITES, WANTED_SITES, addresses

#: Hash slots for character n-grams.
SLOTS = 1 << 14
GRAM_LENGTHS = (3, 4, 5)


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; empty without `://`."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def grams(host: Column, path: Column) -> Column:
    """The character n-grams of host and path.

    The two are marked, so that a word can mean one thing in a host and another
    in a path.
    """
    marked = []
    for part, name in ((host, "host:"), (path, "path:")):
        part = F.concat(F.lit("^"), part, F.lit("$"))
        for n in GRAM_LENGTHS:
            starts = F.sequence(F.lit(1), F.greatest(F.length(part) - n + 1, F.lit(1)))
            marked.append(F.transform(starts, lambda at: F.concat(F.lit(name), F.substring(part, at, F.lit(n)))))
    return F.concat(*marked)


def train(spark: SparkSession, unwanted: list[str], wanted: list[str]) -> PipelineModel:
    """A logistic regression on hashed n-grams that tells unwanted from wanted addresses."""
    rows = [(url, 1.0) for url in unwanted] + [(url, 0.0) for url in wanted]
    table = spark.createDataFrame(rows, "url string, label double").coalesce(1).select(
        "label", grams(host_of(F.col("url")), path_of(F.col("url"))).alias("grams"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=SLOTS, binary=True),
        LogisticRegression(regParam=0.01, standardization=False),
    ]).fit(table)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null.

    A rule is a host and the beginning of a path; it fits that host and all its
    subdomains.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda pair: len(pair[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], unwanted: list[str] | None = None,
               wanted: list[str] | None = None) -> DataFrame:
    """A verdict, allow or block, for the url of every page.

    Needs page_id and url; other columns are ignored. The longest of `rules`,
    pairs like ("block", "example.com/ads/"), decides. Where none fits, a
    logistic regression on hashed character n-grams of host and path does,
    trained from the labelled addresses. A null url or one without `://` has an
    empty host and path and is judged by the regression like any other.
    Repeated rows are returned as often as they occur. An empty table gives an
    empty result.

    Returns page_id, host, path, rule (null where none fits), verdict and score
    (the regression's probability that the address is unwanted).
    """
    model = train(pages.sparkSession, unwanted or addresses(UNWANTED_SITES), wanted or addresses(WANTED_SITES))
    judged = model.transform(
        pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .select("*", grams(F.col("host"), F.col("path")).alias("grams"),
                matching_rule(F.col("host"), F.col("path"), rules).alias("found")))
    by_looks = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "found.rule",
                         F.coalesce("found.verdict", by_looks).alias("verdict"),
                         vector_to_array("probability")[1].alias("score"))
