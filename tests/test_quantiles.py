"""Exact quantiles and ranks against Spark's `percentile` and counts of smaller values."""

from __future__ import annotations

import bisect
import math
import random

import pytest
from pyspark.sql import functions as F

from finpanel.operators import ranks
from finpanel.operators.quantiles import exact_quantiles
from finpanel.operators.ranks import ranked_values

INF = float("inf")


def brute(df, keys, probs):
    return df.where(F.col("v").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("_q")
    ).select(*keys, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


def as_dict(df, keys):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[tuple(d.pop(k) for k in keys)] = d
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def made_up_rows(seed=3):
    """Made-up values: a hot group with heavy ties, infinities, NULLs, tiny groups, NULL keys."""
    rnd = random.Random(seed)
    rows = []
    for i in range(20_000):
        rows.append(("hot", None, float(rnd.choice([0, 0, 0, 1, 2])) if i % 3 else rnd.gauss(0, 1)))
    for i in range(3_000):
        rows.append(("wide", "x", rnd.lognormvariate(0, 3) * rnd.choice([-1, 1])))
    rows += [("inf", "y", v) for v in [1.0, 2.0, INF]]
    rows += [("infs", "y", v) for v in [-INF, INF]]
    rows += [("posinf", "y", v) for v in [INF, INF, 5.0]]
    rows += [("one", "z", 7.5), ("pair", "z", 1.0), ("pair", "z", 4.0)]
    rows += [("nulls", "z", None), ("nulls", "z", None), ("mixed", "z", None), ("mixed", "z", 3.0)]
    rows += [(None, None, 2.0), (None, None, 6.0)]
    return rows


@pytest.fixture(params=["1k", "64m"])
def partition_bytes(spark, request):
    """Partition sizes that spread the hot group over many tasks, or keep all groups in one."""
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.unset(name)


def test_matches_percentile(spark, partition_bytes):
    df = spark.createDataFrame(made_up_rows(), "g STRING, h STRING, v DOUBLE").repartition(7)
    probs = [0.1, 0.5, 0.9, 0.0, 1.0, 0.37]
    got = as_dict(exact_quantiles(df, ["g", "h"], "v", probs), ["g", "h"])
    want = as_dict(brute(df, ["g", "h"], probs), ["g", "h"])
    assert got.pop(("nulls", "z")) == {"n": 0, **{f"q{i}": None for i in range(len(probs))}}
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key]
        assert g["n"] == w["n"], key
        for i in range(len(probs)):
            assert close(g[f"q{i}"], w[f"q{i}"]), (key, probs[i], g[f"q{i}"], w[f"q{i}"])


def test_no_keys_is_one_group(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 102)], "v DOUBLE")
    got = exact_quantiles(df, [], "v", [0.5, 0.25])
    assert got.columns == ["n", "q0", "q1"]
    row = got.first()
    assert row["n"] == 101 and row["q0"] == 51.0 and row["q1"] == 26.0


def test_ranks_count_smaller_rows(spark, partition_bytes):
    df = spark.createDataFrame(made_up_rows(), "g STRING, h STRING, v DOUBLE").where("v IS NOT NULL")
    counted = df.groupBy("g", "h", "v").agg(F.count("v").alias("n"))
    ranked = ranked_values(counted, ["g", "h"], "v", "n").collect()
    groups = {}
    for g, h, v in made_up_rows():
        if v is not None:
            groups.setdefault((g, h), []).append(v)
    assert len(ranked) == counted.count()
    places = {key: {v: k for k, v in reversed(list(enumerate(sorted(vs))))} for key, vs in groups.items()}
    for r in ranked:
        assert (r.smaller, r.total) == (places[r.g, r.h][r.v], len(groups[r.g, r.h]))


def test_bounds_part_equal_shares_and_few_values_are_ranked(spark, monkeypatch):
    draw = random.Random(3)
    # Values made up for the test: many different ones, few equal ones, and a single one.
    rows = [("many", draw.choice([-1, 1]) * draw.lognormvariate(0, 1)) for _ in range(5000)]
    rows += [("few", draw.choice([0.0, -0.0, 1.0, -INF, INF, 5e-324, None])) for _ in range(200)] + [("one", 7.0), ("none", None)]
    ranked = []

    def counting(values, *args):
        ranked.append(values.count())
        return ranked_values(values, *args)

    monkeypatch.setattr(ranks, "ranked_values", counting)
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE").repartition(5)
    bounds = {r.g: r[1:] for r in ranks.class_bounds(df, ["g"], "v", 5).collect()}
    groups = {g: sorted(v for h, v in rows if h == g and v is not None) for g in ("many", "few", "one")}
    assert bounds.keys() == groups.keys() and sum(ranked) < 500
    for g, values in groups.items():
        for v in values:
            assert 1 + sum(v > b for b in bounds[g]) == 1 + 5 * bisect.bisect_left(values, v) // len(values)
