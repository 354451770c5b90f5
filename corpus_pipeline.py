"""Turns a table of raw documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.packing import default_tokenizer_file, pack_documents
from shelfwise.llm.quality import KEEP_FROM, with_quality
from shelfwise.llm.repeats import remove_repeated_passages
from shelfwise.llm.simhash import drop_near_duplicates
from shelfwise.session import stage


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, trained from the labels table, rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = with_quality(docs, labels, "_quality")
    return scored.filter(F.coalesce("_quality", F.lit(1.0)) >= KEEP_FROM).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints link within 2 bits."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every passage of 50 words or more that still occurs more than once.

    Texts that end up empty stay, so that every document can be accounted for.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    kept = remove_repeated_passages(docs, words=50, carry=others)
    return (kept.withColumn("text", F.col("kept").cast("string"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 1,024."""
    return pack_documents(docs, default_tokenizer_file(), capacity=1024)


STAGES = [
    ("quality filter", quality_filter),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
