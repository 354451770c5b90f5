"""Vector search, vector links, components and the URL filter on small tables with odd rows."""

import numpy as np
import pytest

from shelfwise.llm import graph_search, url_filter, vector_links
from shelfwise.plans import components

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 16))
    rows = np.concatenate([centres[rng.integers(0, 60, 700)] + 0.08 * rng.standard_normal((700, 16)),
                           rng.standard_normal((300, 16)), np.tile(centres[:1], (200, 1))])
    return rows.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, row.tolist(), 1, None) for i, row in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    return spark.createDataFrame(rows + [(5000 + i, row, None, None) for i, row in enumerate(odd)], SCHEMA)


def test_search_finds_nearly_all_nearest(table, vectors):
    found = graph_search.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), 20, shard_rows=400,
                                            query_rows=25).toPandas()
    exact = vectors.astype(float)
    hits = []
    for query, rows in found[found.query_id < 5000].groupby("query_id"):
        scores = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != query][:20]
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 21)) and query not in set(rows.vec_id)
        assert np.allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        hits.append(len(set(order) & set(rows.vec_id)) / 20)
    assert len(hits) == 60 and np.mean(hits) > 0.9
    assert graph_search.nearest_neighbours(table.limit(0), table, 3).count() == 0


def test_search_of_repeated_rows_and_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.9, 0.1]), (2, [0.9, 0.1]), (2, [3.0, 0.0]), (3, [2.0, 0.0]), (4, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = graph_search.nearest_neighbours(table, table.filter("vec_id = 1 OR vec_id = 4"), 5)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 3.0), (1, 2, 3, 2.0)]


def test_links_are_those_of_all_pairs(table, vectors):
    rows = vector_links.link_vectors(table).toPandas().set_index("vec_id")
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = units @ units.T >= 0.95
    assert rows.n_links[:5000].reindex(range(len(vectors))).tolist() == (close.sum(axis=1) - 1).tolist()
    group = np.arange(len(vectors))
    for _ in range(20):
        group = np.array([group[near].min() for near in close])
    assert rows.component_id.reindex(range(len(vectors))).tolist() == group.tolist()
    assert (rows.kept == (rows.index == rows.component_id)).all()
    assert len(rows) == len(vectors) + 7
    assert vector_links.link_vectors(table.limit(0)).count() == 0


def test_links_in_a_crowded_topic(spark, monkeypatch):
    """All vectors have a cosine of about 0.88 with each other; 500 pairs have one just above 0.95."""
    monkeypatch.setattr(vector_links, "SHARE", 300)
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    topic = unit(rng.standard_normal(64))
    rows = unit(0.88 ** 0.5 * topic + 0.12 ** 0.5 * unit(rng.standard_normal((8000, 64))))
    across = rng.standard_normal((500, 64))
    across -= (across * rows[:500]).sum(axis=1, keepdims=True) * rows[:500]
    rows = np.concatenate([rows, 0.9501 * rows[:500] + (1 - 0.9501 ** 2) ** 0.5 * unit(across)])
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    links = vector_links.link_vectors(table).toPandas().set_index("vec_id").n_links
    close = (rows @ rows.T >= 0.95).sum(axis=1) - 1
    assert close.sum() >= 1000 and (links.reindex(range(len(rows))) <= close).all()
    assert links.sum() >= 0.995 * close.sum()


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 180)]
    edges = spark.createDataFrame(chain + star + [(7, 7), (None, 3), (3, 2)], "a long, b long")
    found = dict(map(tuple, components.connected_components(edges, "a", "b").collect()))
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 180)}


def test_url_verdicts(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = {
        "http://A.Example.com/en/1?x=/y": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/#top": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.example.com": ("a.example.com", "", None, None),
        "http://online-casino.example.org/en/1": ("online-casino.example.org", "/en/1", None, "block"),
        "http://village-library.example.org/en/1": ("village-library.example.org", "/en/1", None, "allow"),
        "no address": ("", "", None, None), None: ("", "", None, None),
        "x://h?a://b/c": ("h", "", None, None),
    }
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(urls)],
                                  "page_id long, url string, features string")
    for r in url_filter.judge_urls(pages, rules).collect():
        host, path, rule, verdict = list(urls.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
