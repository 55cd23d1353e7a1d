"""Monthly panel, factors, portfolios, exposures and forecasts against DuckDB SQL, numpy and plain loops."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from finpanel.constants import RATIO_NAMES
from finpanel.operators import monthly, regression, returns
from finpanel.operators.matching import control_firms
from finpanel.plans import comparison, return_jobs
from finpanel.plans import return_reference_sql as ref

TABLES = ["fundamentals", "security_month", "link_history", "pension", "dividends", "taxonomy_lines",
          "published_ratios"]
CASES = {
    "monthly_ratio_panel": (return_jobs.monthly_ratio_panel, ref.MONTHLY_RATIO_PANEL_SQL),
    "size_value_factors": (return_jobs.size_value_factors, ref.SIZE_VALUE_FACTORS_SQL),
    "ratio_portfolio_returns": (return_jobs.ratio_portfolio_returns, ref.RATIO_PORTFOLIO_RETURNS_SQL),
    "published_ratio_agreement": (return_jobs.published_ratio_agreement, ref.PUBLISHED_RATIO_AGREEMENT_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_same(got: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    """Equal rows, whatever their order; doubles to 1e-9."""
    assert list(got.columns) == list(want.columns)
    frames = []
    for df in (got, want):
        df = df.copy()
        for c in df.columns:
            if df[c].dtype == object or "date" in str(df[c].dtype):
                df[c] = df[c].map(lambda v: "" if pd.isna(v) else str(v)[:10])
            else:
                df[c] = df[c].astype(float)
        frames.append(df.sort_values(keys).reset_index(drop=True))
    pd.testing.assert_frame_equal(*frames, rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    want = duck.sql(sql).df()
    keys = [c for c in ("permno", "month", "ratio", "portfolio") if c in want.columns]
    assert_same(job(spark, folder).toPandas(), want, keys)


def test_industry_exposures_match_numpy(spark, folder, duck):
    rows = duck.sql(ref.INDUSTRY_RETURNS_SQL).df()
    factors = duck.sql(ref.SIZE_VALUE_FACTORS_SQL).df()
    got = {r.ff49: r for r in return_jobs.industry_cost_of_equity(spark, folder).collect()}
    assert set(got) == set(rows.ff49)
    for industry, own in rows.groupby("ff49"):
        own, r = own.dropna(), got[industry]
        assert r.n_months == len(own)
        x = np.column_stack([np.ones(len(own)), own[["mkt", "smb", "hml"]]])
        if len(own) < 4 or np.linalg.matrix_rank(x) < 4:
            assert r.alpha is r.b_mkt is r.b_smb is r.b_hml is r.exp_ret is None
            continue
        fit = np.linalg.lstsq(x, own.ret.to_numpy(), rcond=None)[0]
        assert np.allclose([r.alpha, r.b_mkt, r.b_smb, r.b_hml], fit, atol=1e-8)
        assert np.isclose(r.exp_ret, fit[1:] @ factors[["mkt", "smb", "hml"]].mean().to_numpy(), atol=1e-8)


def test_undetermined_coefficients_are_null(spark):
    rng = np.random.default_rng(1)
    rows = []
    for group, n in (("few", 3), ("enough", 4), ("many", 500)):
        rows += [(group, *map(float, rng.normal(size=3))) for _ in range(n)]
    rows += [("twice", float(x), float(2 * x), float(x + 1)) for x in rng.normal(size=50)]
    rows += [("constant", 3.0, float(x), float(x)) for x in rng.normal(size=50)]
    rows += [("gaps", None, 1.0, 1.0), ("gaps", 1.0, None, 1.0), ("many", 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "g STRING, a DOUBLE, b DOUBLE, y DOUBLE").repartition(3)
    fitted = df.groupBy("g").agg(*[c.alias(n) for n, c in regression.moments("y", ["a", "b"]).items()])
    got = {r.g: r for r in regression.solved(fitted, 2).collect()}
    assert {g: r.n_fit for g, r in got.items()} == {"few": 3, "enough": 4, "many": 500, "twice": 50, "constant": 50, "gaps": 0}
    for g in ("twice", "constant", "gaps"):
        assert got[g].b0 is got[g].b1 is got[g].constant is None
    for g in ("few", "enough", "many"):
        own = np.array([r[1:] for r in rows if r[0] == g and None not in r])
        x = np.column_stack([np.ones(len(own)), own[:, :2]])
        fit = np.linalg.lstsq(x, own[:, 2], rcond=None)[0]
        assert np.allclose([got[g].constant, got[g].b0, got[g].b1], fit)
        assert np.isclose(got[g].residual, ((own[:, 2] - x @ fit) ** 2).mean(), atol=1e-12)


def made_up_months(spark, months):
    """Made-up monthly rows: (permno, month, ret, mcap, ratio value)."""
    return spark.createDataFrame(months, "permno LONG, month STRING, ret DOUBLE, mcap DOUBLE, bm DOUBLE").selectExpr(
        "permno", "date(month) AS month", "ret", "mcap", "bm")


def test_portfolios_share_equal_values_and_skip_gaps(spark):
    months = [(k, "2024-01-31", 0.0, 10.0 * k, v) for k, v in enumerate([1.0, 1.0, 1.0, 2.0, float("inf"), None], 1)]
    months += [(k, "2024-02-29", 0.1 * k, 1.0, 0.0) for k in (1, 2, 4, 5, 6)]
    months += [(3, "2024-03-31", 0.5, 1.0, 0.0)]  # its January value says nothing of March
    got = {(str(r.month), r.portfolio): r for r in returns.ratio_portfolios(made_up_months(spark, months), ["bm"]).collect()}
    assert {k: r.n_stocks for k, r in got.items()} == {("2024-02-29", 1): 2, ("2024-02-29", 4): 1, ("2024-02-29", 5): 1}
    first = got["2024-02-29", 1]
    assert np.isclose(first.ew_ret, 0.15) and np.isclose(first.vw_ret, (0.1 * 10 + 0.2 * 20) / 30)


def test_month_before_needs_a_row_there(spark):
    months = made_up_months(spark, [(1, "2023-12-31", 0.1, 5.0, 1.0), (1, "2024-01-31", 0.2, -6.0, 1.0), (1, "2024-03-31", 0.3, 7.0, 1.0)])
    got = {str(r.month): r.earlier for r in monthly.with_month_before(months, earlier="mcap").collect()}
    assert got == {"2023-12-31": None, "2024-01-31": 5.0, "2024-03-31": None}


FIRM_COLUMNS = "gvkey STRING, datadate DATE, permno LONG, fyear INT, sich DOUBLE, siccd DOUBLE, ff49 INT, " + ", ".join(
    f"{r} DOUBLE" for r in RATIO_NAMES)


def made_up_firm_rows(spark, rows):
    """A firm panel of made-up rows, given as dicts; what they lack is missing."""
    names = [c.split()[0] for c in FIRM_COLUMNS.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FIRM_COLUMNS)


def made_up_companies(seed=5, companies=150, industry=None):
    """Made-up company-years with ties in size and book-to-market, second reports and unusable values."""
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(companies):
        for year in (2021, 2022):
            for month in (6, 12)[: 1 + (k % 9 == 0)]:
                rows.append({
                    "gvkey": f"{k:06d}", "datadate": pd.Timestamp(year, month, 30).date(), "fyear": year,
                    "ff49": industry or int(rng.integers(1, 4)),
                    "mcap": float(rng.choice([-1, 1]) * np.round(np.exp(rng.normal(3, 1.5)), 1)),
                    "bm": float(np.round(rng.exponential(), 2)), "roa": float(rng.normal())})
    for r, (column, value) in zip(rows[::17], [("bm", None), ("mcap", 0.0), ("mcap", None), ("ff49", None), ("bm", float("inf"))]):
        r[column] = value
    return rows


@pytest.mark.parametrize("industry", [None, 7])
def test_control_companies_match_all_pairs(spark, industry):
    rows = made_up_companies(industry=industry)
    got = {(r.gvkey, r.datadate): r for r in control_firms(made_up_firm_rows(spark, rows), 2020, 2025).collect()}
    usable = [r for r in rows if r["ff49"] and r["mcap"] and r["bm"] is not None and np.isfinite(r["bm"])]
    assert len(got) == len(usable)
    for a in usable:
        size = abs(a["mcap"])
        found = [(abs(b["bm"] - a["bm"]), b["gvkey"], b["datadate"], abs(b["mcap"]) / size, b["bm"] - a["bm"]) for b in usable
                 if b["gvkey"] != a["gvkey"] and (b["fyear"], b["ff49"]) == (a["fyear"], a["ff49"])
                 and 0.7 * size <= abs(b["mcap"]) <= 1.3 * size]
        r = got[a["gvkey"], a["datadate"]]
        assert (r.control_gvkey, r.control_datadate, r.size_ratio, r.bm_diff) == (min(found)[1:] if found else (None,) * 4)
    assert control_firms(made_up_firm_rows(spark, []), 2020, 2025).count() == 0


def test_long_runs_are_cut_into_bounded_ones(spark, monkeypatch):
    monkeypatch.setattr("finpanel.operators.matching.TOP_LEVEL", 2)
    test_control_companies_match_all_pairs(spark, 7)


def test_revisions_of_panels(spark):
    day = pd.Timestamp(2023, 12, 31).date()
    old = [{"gvkey": g, "datadate": day, "fyear": 2023, "permno": 1, "roa": v, "bm": 2.0} for g, v in
           [("a", 1.0), ("b", None), ("c", float("inf")), ("d", 1.0), ("gone", 1.0), ("e", float("inf")), ("f", 0.0)]]
    new = [{"gvkey": g, "datadate": day, "fyear": 2023, "permno": p, "roa": v, "bm": 2.0} for g, v, p in
           [("a", 1.0 + 1e-12, 1), ("b", 0.5, 2), ("c", float("-inf"), 1), ("d", None, 1), ("new", 1.0, 1), ("e", float("inf"), 1),
            ("f", -0.0, None)]]
    got = comparison.panel_revisions(made_up_firm_rows(spark, old), made_up_firm_rows(spark, new)).collect()
    assert {(r.gvkey, r.change, r.column_name): (r.old_value, r.new_value) for r in got} == {
        ("b", "changed", "roa"): (None, 0.5), ("b", "changed", "permno"): (1.0, 2.0), ("d", "changed", "roa"): (1.0, None),
        ("c", "changed", "roa"): (float("inf"), float("-inf")), ("f", "changed", "permno"): (1.0, None),
        ("gone", "removed", ""): (None, None), ("new", "added", ""): (None, None)}
    assert len(got) == 7
