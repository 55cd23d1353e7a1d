"""Panel reports against brute-force pandas computations over the firm panel, and long-format round trips."""

from __future__ import annotations

import math
import os

import pytest

from finpanel.constants import INDUSTRY_KEY_COLUMNS, RATIO_NAMES
from finpanel.plans import jobs

BEG, END = 2020, 2025


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def firm_pdf(spark, folder):
    return jobs.firm_ratio_panel(spark, folder).toPandas()


def _industry_pdf(firm_pdf):
    return firm_pdf[firm_pdf.ff49.notna() & firm_pdf.fyear.between(BEG, END)]


def _values(series):
    return sorted(float(v) for v in series if v is not None and not (isinstance(v, float) and math.isnan(v)))


def _percentile(vals, p):
    """Linear interpolation at position p(n-1), as Spark's percentile; NULL when there are no values."""
    if not vals:
        return None
    pos = p * (len(vals) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi or vals[lo] == vals[hi]:
        return vals[lo]
    return (hi - pos) * vals[lo] + (pos - lo) * vals[hi]


def _finite(v):
    return v if v is not None and math.isfinite(v) else None


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def _key(row, cols):
    return tuple(None if (isinstance(row[c], float) and math.isnan(row[c])) else row[c] for c in cols)


def test_industry_year_counts(spark, folder, firm_pdf):
    got = {(r.fyear, r.ff49, r.ff49_abbr, r.ff49_desc): (r.n_rows, r.n_firms)
           for r in jobs.industry_year_firm_counts(spark, folder).collect()}
    rows = _industry_pdf(firm_pdf)
    want = {(int(k[0]), int(k[1]), k[2], k[3]): (len(g), g.gvkey.nunique())
            for k, g in rows.groupby(INDUSTRY_KEY_COLUMNS)}
    assert got == want


def test_nonfinite_counts(spark, folder, firm_pdf):
    got = {r.ratio: (r.n_null, r.n_pos_inf, r.n_neg_inf, r.n_finite)
           for r in jobs.nonfinite_ratio_counts(spark, folder).collect()}
    want = {}
    for r in RATIO_NAMES:
        col = firm_pdf[r]
        want[r] = (int(col.isna().sum()), int((col == math.inf).sum()), int((col == -math.inf).sum()),
                   int(col.map(lambda v: v is not None and math.isfinite(v)).sum()))
    assert got == want


def test_industry_quantiles(spark, folder, firm_pdf):
    got = {(r.fyear, r.ff49, r.ff49_abbr, r.ff49_desc, r.ratio): r
           for r in jobs.industry_ratio_quantiles(spark, folder).collect()}
    rows = _industry_pdf(firm_pdf)
    want_keys = set()
    for k, g in rows.groupby(INDUSTRY_KEY_COLUMNS):
        for r in RATIO_NAMES:
            key = (int(k[0]), int(k[1]), k[2], k[3], r)
            want_keys.add(key)
            vals = _values(g[r])
            row = got[key]
            assert row.n == len(vals), key
            for p, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
                assert _close(row[name], _finite(_percentile(vals, p))), (key, name, row[name])
    assert set(got) == want_keys


def test_approx_medians_are_within_rank_bound(spark, folder, firm_pdf):
    accuracy = 10_000
    got = {(r.fyear, r.ff49, r.ff49_abbr, r.ff49_desc): r.asDict()
           for r in jobs.approx_industry_median_panel(spark, folder).collect()}
    rows = _industry_pdf(firm_pdf)
    for k, g in rows.groupby(INDUSTRY_KEY_COLUMNS):
        approx = got[(int(k[0]), int(k[1]), k[2], k[3])]
        for r in RATIO_NAMES:
            vals = _values(g[r])
            v = approx[r]
            if v is None:
                # No values, or the sketch picked an infinity (cleaned to NULL).
                assert not vals or any(math.isinf(x) for x in vals), (k, r)
                continue
            n = len(vals)
            assert v in vals, (k, r, v)
            at_or_below = sum(1 for x in vals if x <= v)
            below = sum(1 for x in vals if x < v)
            slack = n / accuracy + 1
            assert at_or_below >= 0.5 * n - slack and below <= 0.5 * n + slack, (k, r, v)


def test_industry_panel_long_round_trip(spark, folder):
    long = jobs.industry_panel_long(spark, folder).toPandas()
    wide = jobs.industry_median_panel(spark, folder).toPandas()
    assert len(long) == len(wide) * len(RATIO_NAMES)
    back = long.pivot_table(index=INDUSTRY_KEY_COLUMNS, columns="ratio", values="value", aggfunc="first",
                            dropna=False)
    for _, row in wide.iterrows():
        key = tuple(row[c] for c in INDUSTRY_KEY_COLUMNS)
        for r in RATIO_NAMES:
            a = row[r]
            b = back.loc[key, r] if r in back.columns else None
            a = None if a is None or (isinstance(a, float) and math.isnan(a)) else a
            b = None if b is None or (isinstance(b, float) and math.isnan(b)) else b
            assert _close(a, b), (key, r)


def test_firm_panel_long_round_trip(spark, folder, firm_pdf):
    long = jobs.firm_panel_long(spark, folder).toPandas()
    assert len(long) == len(firm_pdf) * len(RATIO_NAMES)
    values = {}
    for row in long.itertuples(index=False):
        values[(row.gvkey, row.datadate, row.ratio)] = row.value
    for row in firm_pdf.itertuples(index=False):
        for r in RATIO_NAMES:
            a = getattr(row, r)
            b = values[(row.gvkey, row.datadate, r)]
            a = None if a is None or (isinstance(a, float) and math.isnan(a)) else a
            b = None if b is None or (isinstance(b, float) and math.isnan(b)) else b
            assert _close(a, b), (row.gvkey, row.datadate, r)


def test_ratio_profile(spark, folder):
    ind = jobs.industry_median_panel(spark, folder).toPandas()
    got = [r.asDict() for r in jobs.ratio_profile_report(spark, folder).collect()]
    assert [g["ratio"] for g in got] == RATIO_NAMES
    for g in got:
        vals = _values(ind[g["ratio"]])
        assert g["n_ind"] == len(vals)
        for p, name in ((0.5, "median"), (0.1, "p10"), (0.9, "p90")):
            assert _close(g[name], _percentile(vals, p)), (g["ratio"], name)


def test_panel_shape_and_summary(spark, folder, firm_pdf):
    ind = jobs.industry_median_panel(spark, folder).toPandas()
    shape = jobs.panel_shape_report(spark, folder).collect()
    assert len(shape) == 1
    s = shape[0]
    assert (s.firm_rows, s.firms, s.min_fyear, s.max_fyear) == (
        len(firm_pdf), firm_pdf.gvkey.nunique(dropna=False), firm_pdf.fyear.min(), firm_pdf.fyear.max())
    assert (s.industry_rows, s.industries) == (len(ind), ind.ff49.nunique(dropna=False))
    summary = {r.panel: (r.n_rows, r.n_entities, r.n_years) for r in jobs.panel_build_run_summary(spark, folder).collect()}
    assert summary == {
        "firm": (len(firm_pdf), firm_pdf.gvkey.nunique(dropna=False), firm_pdf.fyear.nunique(dropna=False)),
        "industry": (len(ind), ind.ff49.nunique(dropna=False), ind.fyear.nunique(dropna=False)),
    }


def test_distinct_firms_exact_for_small_groups(spark, folder, firm_pdf):
    got = {(r.fyear, r.ff49, r.ff49_abbr, r.ff49_desc): r.firms_est
           for r in jobs.approx_distinct_firms_by_industry_year(spark, folder).collect()}
    want = {(int(k[0]), int(k[1]), k[2], k[3]): float(g.gvkey.nunique())
            for k, g in _industry_pdf(firm_pdf).groupby(INDUSTRY_KEY_COLUMNS)}
    assert got == want
