"""The jobs of this package over a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    bpe, graph_search, language_model, lexical_search, licences, packing, quality, repeats, simhash, url_filter,
    vector_links,
)

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into training sequences of 1,024, one row per piece."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), packing.default_tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode_documents(_table(spark, folder, "documents"), packing.default_tokenizer_file())
    return encoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of documents within 2 bits of each other."""
    return simhash.link_documents(_table(spark, folder, "documents"), shingle=3, distance=2)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once in the corpus."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every one whose vec_id is divisible by 20."""
    table = _table(spark, folder, "embeddings")
    return graph_search.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), count=20)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.95 or more, and the groups they form."""
    return vector_links.link_vectors(_table(spark, folder, "embeddings"), cosine=0.95)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the word trigrams of all other documents predict each document."""
    return language_model.score_documents(_table(spark, folder, "documents"), order=3)


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that match a licence notice or text."""
    return licences.find_licences(_table(spark, folder, "documents"), least=0.8)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good text, and whether it is kept."""
    scored = quality.with_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "quality_score",
                         (F.coalesce("quality_score", F.lit(1.0)) >= quality.KEEP_FROM).alias("kept"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block the url of every page."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, to see which tests the corpus gives away."""
    return lexical_search.search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), count=20)
