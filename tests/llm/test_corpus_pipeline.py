"""The corpus pipeline, whole and stage by stage, on a small corpus made up here."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Sentences are good text, lists of cells are bad; 0 to 9 are copies, 10 to 19 share a passage of 60 short words."""
    random.seed(11)
    word = lambda: "".join(random.choice("abcdefgh") for _ in range(random.randint(2, 7)))
    prose = lambda n: " ".join(" ".join(word() for _ in range(8)).capitalize() + "." for _ in range(n))
    copied, passage = prose(20), " ".join(word()[:3] for _ in range(60))
    texts = [copied] * 10 + [f"{prose(12)} {passage} {prose(9)}" for _ in range(10)]
    texts += [prose(random.randint(5, 30)) if i % 3 else " | ".join(word() for _ in range(80)) for i in range(300)]
    rows = [(i, text, "en", "a", len(text)) for i, text in enumerate(texts)]
    rows += [(900, None, None, None, None), (901, "", "en", "a", 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 20 or (i - 20) % 3 > 0), 0) for i in range(220)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, dict(enumerate(texts)), passage


def test_each_stage_does_its_work(spark, corpus):
    folder, texts, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.quality_filter(spark, docs, folder)
    assert good.columns == docs.columns
    ids = {r.doc_id for r in good.collect()}
    bad = {i for i in texts if i >= 20 and (i - 20) % 3 == 0}
    assert len(ids & bad) < 0.05 * len(bad) and len((texts.keys() - bad) - ids) < 0.05 * len(texts)

    single = corpus_pipeline.near_duplicates(spark, docs, folder)
    ids = {r.doc_id for r in single.collect()}
    assert single.columns == docs.columns and ids & set(range(10)) == {0} and set(range(10, 320)) <= ids

    clean = corpus_pipeline.repeated_passages(spark, docs.filter("doc_id >= 10"), folder)
    assert clean.columns == docs.columns
    for r in clean.filter("doc_id < 900").collect():
        assert r.text == texts[r.doc_id].replace(passage + " ", "") and r.n_chars == len(r.text)
    assert clean.filter("doc_id = 900").first().text == ""


def test_the_whole_pipeline_packs_what_is_left(spark, corpus):
    folder, texts, _ = corpus
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert pieces.groupby("sequence_id").length.sum().max() <= 1024
    assert {0, 10, 19} <= set(pieces.doc_id) and not set(range(1, 10)) & set(pieces.doc_id)
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()


def test_an_empty_corpus_gives_an_empty_result(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
