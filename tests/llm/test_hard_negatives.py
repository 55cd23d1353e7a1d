"""Hard negatives against a comparison with all rows. Vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from finpanel.llm import hard_negatives as hn

FIELDS = "vec_id long, embedding array<float>, label int, score string, id string"  # the last two clash with own columns


def by_all_pairs(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    """anchor, positive, rank, negative and both scores, from all scores of each anchor."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    found = set()
    for k in np.flatnonzero(np.isin(ids, list(anchors))):
        score = whole @ whole[k]
        order = np.lexsort((ids, -score))
        others = order[labels[order] != labels[k]]
        for p in order[(labels[order] == labels[k]) & (order != k)][:5]:
            hard = others[(80 * score[p] <= 100 * score[others]) & (score[others] <= score[p])][:5]
            found |= {(int(ids[k]), int(ids[p]), n + 1, int(ids[h]), int(score[p]), int(score[h])) for n, h in enumerate(hard)}
    return found


@pytest.fixture
def vectors() -> list[tuple]:
    """Clusters of close vectors with mixed labels, lengths from 0 to 5, ties and copies."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    values = centres[rng.integers(12, size=1500)] + rng.normal(0, 0.3, size=(1500, 16))
    values *= (rng.exponential(1, 1500) / np.linalg.norm(values, axis=1))[:, None]
    values[100:300] = values[50]
    values[7] = values[13] = 0
    return [(k, v.astype(np.float32).tolist(), int(rng.integers(4)), "own", "own") for k, v in enumerate(values)]


@pytest.mark.parametrize("bucket,block", [(2_000, 20_000), (64, 400)])
def test_same_as_all_pairs(spark, monkeypatch, vectors, bucket, block):
    monkeypatch.setattr(hn, "BUCKET_VECTORS", bucket)
    monkeypatch.setattr(hn, "BLOCK_VECTORS", block)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 20)
    nan = float("nan")
    odd = [(9000, None, 1), (9005, [nan] * 16, 1), (9010, [None] * 16, 1), (9015, [1.0], 1), (None, [1.0] * 16, 1), (9020, [1.0] * 16, None)]
    table = spark.createDataFrame(vectors + [(*r, "own", "own") for r in odd] + vectors[:5], FIELDS).repartition(4)
    got = [tuple(r) for r in hn.hard_negatives(table, table.where("vec_id % 25 = 0 OR vec_id = 7")).collect()]
    want = by_all_pairs(vectors, {*range(0, 1500, 25), 7})
    assert len(got) == len(want) and set(got) == want and len(want) > 200


def test_ranges_leave_out_most_but_no_fitting_vector(vectors):
    values = np.array([r[1] for r in vectors])
    buckets, looked_at, fitting = hn.length_buckets(values), 0, 0
    for anchor in values[50:90]:
        length = np.sqrt(anchor @ anchor)
        for bucket in buckets:
            near = bucket.candidates(anchor, length, 0.9 * length * bucket.longest)
            fits = np.flatnonzero(bucket.vectors @ anchor >= 0.9 * length * bucket.longest)
            assert set(fits) <= set(near)
            looked_at, fitting = looked_at + len(near), fitting + len(fits)
    assert 0 < fitting <= looked_at < 0.5 * 40 * len(values)


def test_nothing_to_find(spark, vectors):
    table = spark.createDataFrame(vectors, FIELDS)
    assert hn.hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert hn.hard_negatives(table, table.limit(0)).count() == 0
    assert hn.hard_negatives(table.where("label = 1"), table.where("label = 1 AND vec_id < 100")).count() == 0
