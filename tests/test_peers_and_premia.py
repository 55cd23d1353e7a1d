"""Valuation by peers, estimates, exposures, premia, surprises and fading ratios against plain numpy and pandas."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from finpanel.constants import RATIO_NAMES
from finpanel.operators import peers
from finpanel.plans import jobs, return_jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def monthly(spark, folder):
    """The monthly panel with the report's sales and book equity, one row per stock and month."""
    return return_jobs.saved_monthly(spark, "tests", folder, ("sale", "bv")).toPandas()


@pytest.fixture(scope="module")
def factors(spark, folder):
    return return_jobs.size_value_factors(spark, folder).toPandas().set_index("month")


@pytest.fixture(scope="module")
def firm(spark, folder):
    return jobs.firm_ratio_panel(spark, folder).toPandas()


def month_number(dates) -> np.ndarray:
    days = pd.to_datetime(pd.Series(dates))
    return (days.dt.year * 12 + days.dt.month).to_numpy()


def groups_of(values: pd.Series, count: int = 5) -> pd.Series:
    """1 + floor(count * smaller / n) of each value."""
    smaller = values.rank(method="min") - 1
    return (1 + np.floor(count * smaller / len(values))).astype(int)


def test_medians_leave_out_the_owner(spark):
    rng = np.random.default_rng(6)
    rows = [(g, f"o{rng.integers(12)}", float(rng.integers(8)) if k % 5 else None) for g in ("a", None) for k in range(60)]
    rows += [("one", "o1", 1.0), ("one", "o1", 2.0), ("two", "o1", 1.0), ("two", "o2", 5.0), ("none", "o1", None)]
    got = peers.medians_of_others(spark.createDataFrame(rows, "g STRING, o STRING, v DOUBLE"), ["g"], "o", "v").collect()
    assert len(got) == len({r[:2] for r in rows})
    for r in got:
        others = [v for g, o, v in rows if g == r.g and o != r.o and v is not None]
        assert r["median"] == (np.median(others) if others else None)


def test_valuation_matches_plain_medians(spark, folder, monthly):
    rows = monthly[monthly.ff49.notna() & np.isfinite(monthly.mcap) & (monthly.mcap != 0)].copy()
    rows["size"] = rows.mcap.abs()
    with np.errstate(all="ignore"):
        rows["ps"], rows["pb"] = rows["size"] / rows.sale, rows["size"] / rows.bv
    for m in ("pe", "ps", "pb"):
        rows[m] = rows[m].where(np.isfinite(rows[m]) & (rows[m] > 0))
    got = return_jobs.comparable_company_valuation(spark, folder).toPandas().set_index(["permno", "month"])
    assert len(got) == len(rows) > 500
    valued = 0
    for _, group in rows.groupby(["month", "ff49"]):
        for r in group.itertuples():
            others, want = group[group.gvkey != r.gvkey], []
            for m in ("pe", "ps", "pb"):
                values = others[m].dropna()
                value = r.size * values.median() / getattr(r, m) if len(values) else np.nan
                assert np.isclose(got.loc[(r.permno, r.month), f"value_{m}"], value, rtol=1e-9, equal_nan=True)
                want.append(value)
            mean = np.nan if np.isnan(want).all() else np.nanmean(want)
            assert np.isclose(got.loc[(r.permno, r.month), "value"], mean, rtol=1e-9, equal_nan=True)
            valued += not np.isnan(mean)
    assert valued > 100


def test_estimates_ignore_the_own_value(spark, folder, firm):
    got = jobs.missing_ratio_estimates(spark, folder)
    assert got.count() == len(firm) * len(RATIO_NAMES)
    assert got.where("estimate IS NULL OR isnan(estimate) OR abs(estimate) = double('inf')").count() == 0
    first = firm.datadate == firm.datadate[0]
    table, column = firm[first].reset_index(drop=True), "quick_ratio"
    schema = "gvkey STRING, datadate DATE, " + ", ".join(f"{r} DOUBLE" for r in RATIO_NAMES)
    own = (F.col("gvkey") == table.gvkey[0]) & (F.col("ratio") == column)
    estimates = []
    for value in (None, 1e9, float("inf"), -3.0):
        rows = [[None if v != v else v for v in r] for r in table[["gvkey", "datadate", *RATIO_NAMES]].itertuples(index=False)]
        rows[0][2 + RATIO_NAMES.index(column)] = value
        estimates.append(peers.ratio_estimates(spark.createDataFrame(rows, schema)).where(own).first().estimate)
    assert len(set(estimates)) == 1 and not any(f"`{r}`" in sql for r, (sql, _) in peers.RELATIONS.items())


def test_exposures_match_least_squares(spark, folder, monthly, factors):
    got = return_jobs.stock_factor_exposures(spark, folder).toPandas().set_index(["permno", "month"])
    assert len(got) == len(monthly)
    joined = monthly[["permno", "month", "ret"]].join(factors[["mkt", "smb", "hml"]], on="month")
    joined["number"], fitted = month_number(joined.month), 0
    for permno, own in list(joined.groupby("permno"))[::4]:
        for r in own.itertuples():
            window = own[(own.number <= r.number) & (own.number > r.number - 60)].dropna()
            g = got.loc[(permno, r.month)]
            assert g.n_months == len(window)
            x = np.column_stack([np.ones(len(window)), window[["mkt", "smb", "hml"]]])
            if len(window) < 24 or np.linalg.matrix_rank(x) < 4:
                assert g[["alpha", "b_mkt", "b_smb", "b_hml", "idio_vol"]].isna().all()
                continue
            fit = np.linalg.lstsq(x, window.ret.to_numpy(), rcond=None)[0]
            risk = np.sqrt(((window.ret - x @ fit) ** 2).sum() / (len(window) - 4))
            assert np.allclose(g[["alpha", "b_mkt", "b_smb", "b_hml", "idio_vol"]].astype(float), [*fit, risk], atol=1e-7)
            fitted += 1
    assert fitted > 100


def test_premia_match_monthly_regressions(spark, folder, monthly):
    names = ["size", "bm", "roa", "at_turn", "der2", "curr_ratio"]
    rows = monthly.assign(size=monthly.mcap.abs(), number=month_number(monthly.month))
    before = rows[["permno", "number", *names]].assign(number=rows.number + 1)
    sample = rows[["permno", "number", "ret"]].merge(before, on=["permno", "number"]).dropna()
    fits = []
    for _, month in sample[np.isfinite(sample.ret)].groupby("number"):
        x = np.column_stack([np.ones(len(month)), (month[names].rank(method="min") - 1) / len(month)])
        if len(month) >= 15 and np.linalg.matrix_rank(x) == 7:
            fits.append(np.linalg.lstsq(x, month.ret.to_numpy(), rcond=None)[0])
    got = return_jobs.ratio_return_premia(spark, folder).toPandas().set_index("variable")
    assert set(got.index) == {"constant", *names} and (got.n_months == len(fits)).all()
    if fits:
        mean, spread = np.mean(fits, axis=0), np.std(fits, axis=0, ddof=1) if len(fits) > 1 else np.nan
        assert np.allclose(got.premium[["constant", *names]], mean)
        assert np.allclose(got.t_stat[["constant", *names]].astype(float), mean / (spread / np.sqrt(len(fits))), equal_nan=True)


def test_drift_after_surprises(spark, folder, monthly, factors, firm):
    values = jobs.market_values(spark, folder).toPandas()[["gvkey", "datadate", "adjprc"]]
    gaps = jobs.fiscal_gaps(spark, folder).toPandas()[["gvkey", "datadate", "gap"]]
    rows = firm.merge(values).merge(gaps).sort_values(["gvkey", "datadate"])
    with np.errstate(all="ignore"):
        rows["surprise"] = (rows.eps_exi - rows.groupby("gvkey").eps_exi.shift()) / rows.adjprc
    rows = rows[(rows.gap == 1) & rows.permno.notna() & np.isfinite(rows.surprise)].copy()
    rows["group"] = rows.groupby("fyear").surprise.transform(groups_of)
    rets = {(p, n): r for p, n, r in zip(monthly.permno, month_number(monthly.month), monthly.ret)}
    market = dict(zip(month_number(factors.index), factors.mkt))
    found = defaultdict(list)
    for r, published in zip(rows.itertuples(), month_number(rows.datadate) + 3):
        for h in range(1, 13):
            excess = rets.get((r.permno, published + h), np.nan) - market.get(published + h, np.nan)
            if np.isfinite(excess):
                found[r.group, h].append(excess)
    got = {(r.surprise_group, r.event_month): r for r in return_jobs.report_surprise_drift(spark, folder).collect()}
    assert got.keys() == found.keys() and len(got) > 30
    for (group, h), r in got.items():
        assert r.n_reports == len(found[group, h]) and np.isclose(r.mean_excess, np.mean(found[group, h]))
        assert np.isclose(r.cum_excess, sum(np.mean(found[group, k]) for k in range(1, h + 1) if (group, k) in found))


def test_fading_ratios(spark, folder, firm):
    first = firm.sort_values("datadate").drop_duplicates(["gvkey", "fyear"])
    want = defaultdict(list)
    for ratio in RATIO_NAMES:
        rows = first[["gvkey", "fyear", ratio]].dropna().copy()
        rows["group"] = rows.groupby("fyear")[ratio].transform(groups_of)
        for a, b in ((a, b) for _, own in rows.groupby("gvkey") for a in own.itertuples() for b in own.itertuples()):
            if b.fyear >= a.fyear:
                want[ratio, a.group, b.fyear - a.fyear].append(b[3])
    got = {(r.ratio, r.start_group, r.years_ahead): r for r in jobs.ratio_fade_profile(spark, folder).collect()}
    assert got.keys() == want.keys() and len(got) > 500
    for key, r in got.items():
        values = sorted(want[key])
        with np.errstate(all="ignore"):
            median = (values[(len(values) - 1) // 2] + values[len(values) // 2]) / 2
        assert r.n_values == len(values)
        assert np.isclose(r.median_value, median) if np.isfinite(median) else r.median_value is None
