"""URL rules and vector search against brute force. Addresses and vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from finpanel.llm import url_filter, vector_search


def test_longest_site_rule_wins(spark):
    want = {
        "https://www.Example.com/en/1?q=/x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://blog.example.com/en/a#b": ("blog.example.com", "/en/a", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://a.net/es/?": ("a.net", "/es/", "net/es/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://spam-farm.example.org/x": ("spam-farm.example.org", "/x", "spam", "block"),
        "http://example.com": ("example.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "own") for u in want] * 2, "url string, host string")
    rows = url_filter.judge_urls(pages, url_filter.SITE_RULES + url_filter.SPAM_RULES).collect()
    assert len(rows) == 2 * len(want)
    assert {r.url: (r.host, r.path, r.rule.name, r.verdict) for r in rows} == want
    assert url_filter.judge_urls(pages.limit(0), url_filter.SITE_RULES).count() == 0


def test_nearest_vectors_reach_nine_tenths_of_the_true_ones(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32)
    vectors[100:400] = vectors[7]  # one vector with many copies
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 32), (9002, [float("nan")] * 32), (9003, [None] * 32), (9004, [1.0]), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, table.where("vec_id % 100 = 0"), 10).toPandas()
    exact, hits = vectors.astype(np.float64), 0
    for query in range(0, 3000, 100):
        score = (exact * exact[query]).sum(axis=1)
        score[query] = -np.inf
        own = found[found.query_id == query].sort_values("rank")
        assert np.allclose(own.score, score[own.vec_id]) and own["rank"].tolist() == list(range(1, 11))
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(3000), -score))[:10]))
    assert hits >= 0.9 * 30 * 10
    assert vector_search.nearest_vectors(table.limit(0), table.limit(0)).count() == 0
