"""Size-class medians and winsorized means against a brute-force pandas computation."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from finpanel.operators.aggregation import size_class_panel, winsorized_mean_panel

INF = float("inf")
SCHEMA = "fyear INT, ff49 INT, ff49_abbr STRING, ff49_desc STRING, mcap DOUBLE, a DOUBLE, b DOUBLE"


def made_up_firms(seed=11):
    """Made-up firm rows: ties in size, NULL and infinite sizes and ratios, an unclassified row, a year outside."""
    rnd = random.Random(seed)
    rows = []
    for year in (2020, 2021):
        for i in range(400):
            ind = rnd.choice([1, 1, 1, 2, 3])
            size = rnd.choice([None, INF, 5.0, 5.0]) if i % 37 == 0 else round(rnd.lognormvariate(3, 2), 1)
            a = rnd.choice([None, INF, -INF]) if i % 29 == 0 else rnd.gauss(0, 1)
            b = float(rnd.choice([0, 0, 1, 2])) if i % 5 else rnd.lognormvariate(0, 3)
            rows.append((year, ind, f"I{ind}", f"Industry {ind}", size, a, b))
    rows.append((2020, None, None, None, 10.0, 1.0, 1.0))
    rows.append((2019, 1, "I1", "Industry 1", 10.0, 1.0, 1.0))
    rows.append((2021, 4, "I4", "Industry 4", 3.0, None, INF))
    return rows


def _finite(x):
    return x is not None and not (isinstance(x, float) and (math.isnan(x) or math.isinf(x)))


def _clean(v):
    return None if v is None or not math.isfinite(v) else v


def _rows_of(df, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def _median(values):
    vals = sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))
    if not vals:
        return None
    with np.errstate(invalid="ignore"):
        return float(np.quantile(np.array(vals), 0.5))


def test_size_classes_match_brute_force(spark):
    rows = made_up_firms()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = _rows_of(size_class_panel(df, 2020, 2025, ratios=["a", "b"]), ["fyear", "size_class", "ff49"])

    pdf = pd.DataFrame(rows, columns=["fyear", "ff49", "ff49_abbr", "ff49_desc", "mcap", "a", "b"])
    pdf = pdf[pdf.ff49.notna() & pdf.fyear.between(2020, 2025) & pdf.mcap.map(_finite)]
    want = {}
    for year, ydf in pdf.groupby("fyear"):
        b1, b2 = np.quantile(ydf.mcap.to_numpy(), [1 / 3, 2 / 3])
        cls = 1 + (ydf.mcap > b1).astype(int) + (ydf.mcap > b2).astype(int)
        for (c, ind), g in ydf.assign(size_class=cls).groupby(["size_class", "ff49"]):
            want[(year, c, int(ind))] = {
                "n_firms": len(g),
                "a": _clean(_median(g.a.tolist())),
                "b": _clean(_median(g.b.tolist())),
            }
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key]
        assert g["n_firms"] == w["n_firms"], key
        assert _close(g["a"], w["a"]) and _close(g["b"], w["b"]), (key, g, w)
    assert sum(w["n_firms"] for w in want.values()) == len(pdf)


def test_winsorized_means_match_brute_force(spark):
    rows = made_up_firms()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = _rows_of(winsorized_mean_panel(df, 2020, 2025, 0.05, 0.95, ratios=["a", "b"]), ["fyear", "ff49"])

    pdf = pd.DataFrame(rows, columns=["fyear", "ff49", "ff49_abbr", "ff49_desc", "mcap", "a", "b"])
    pdf = pdf[pdf.ff49.notna() & pdf.fyear.between(2020, 2025)].copy()
    for r in ("a", "b"):
        for year, ydf in pdf.groupby("fyear"):
            finite = [v for v in ydf[r] if _finite(v)]
            if not finite:
                continue
            lo, hi = np.quantile(np.array(finite), [0.05, 0.95])
            pdf.loc[ydf.index, r] = ydf[r].clip(lower=lo, upper=hi)
    want = {}
    for (year, ind), g in pdf.groupby(["fyear", "ff49"]):
        want[(year, int(ind))] = {r: _clean(g[r].mean()) if g[r].notna().any() else None for r in ("a", "b")}
    assert got.keys() == want.keys()
    for key, w in want.items():
        assert _close(got[key]["a"], w["a"]) and _close(got[key]["b"], w["b"]), (key, got[key], w)


def test_parameters_are_checked(spark):
    df = spark.createDataFrame(made_up_firms()[:5], SCHEMA)
    with pytest.raises(ValueError):
        size_class_panel(df, 2020, 2025, classes=1)
    with pytest.raises(ValueError):
        winsorized_mean_panel(df, 2020, 2025, 0.9, 0.1)
