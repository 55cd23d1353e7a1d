"""Spark jobs against independent DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from finpanel.plans import jobs, stream_jobs
from finpanel.plans import reference_sql as ref

TABLES = ["fundamentals", "security_month", "link_history", "pension", "dividends", "taxonomy_lines",
          "published_ratios"]

CASES = {
    "standard_statements": (jobs.standard_statements, ref.STANDARD_STATEMENTS_SQL),
    "common_stock_prices": (jobs.common_stock_prices, ref.COMMON_STOCK_PRICES_SQL),
    "primary_links": (jobs.primary_links, ref.PRIMARY_LINKS_SQL),
    "pension_assets": (jobs.pension_assets, ref.PENSION_ASSETS_SQL),
    "usd_dividend_rates": (jobs.usd_dividend_rates, ref.USD_DIVIDEND_RATES_SQL),
    "taxonomy_parse": (jobs.taxonomy_parse, ref.TAXONOMY_PARSE_SQL),
    "sic_code_lookup": (jobs.sic_code_lookup, ref.SIC_CODE_LOOKUP_SQL),
    "linked_statements": (jobs.linked_statements, ref.LINKED_STATEMENTS_SQL),
    "firm_period_base": (jobs.firm_period_base, ref.FIRM_PERIOD_BASE_SQL),
    "firm_industry_assignment": (jobs.firm_industry_assignment, ref.FIRM_INDUSTRY_ASSIGNMENT_SQL),
    "book_equity_components": (jobs.book_equity_components, ref.BOOK_EQUITY_COMPONENTS_SQL),
    "market_values": (jobs.market_values, ref.MARKET_VALUES_SQL),
    "fiscal_gaps": (jobs.fiscal_gaps, ref.FISCAL_GAPS_SQL),
    "working_capital_changes": (jobs.working_capital_changes, ref.WORKING_CAPITAL_CHANGES_SQL),
    "two_period_averages": (jobs.two_period_averages, ref.TWO_PERIOD_AVERAGES_SQL),
    "valuation_ratios": (jobs.valuation_ratios, ref.VALUATION_RATIOS_SQL),
    "profitability_ratios": (jobs.profitability_ratios, ref.PROFITABILITY_RATIOS_SQL),
    "activity_ratios": (jobs.activity_ratios, ref.ACTIVITY_RATIOS_SQL),
    "leverage_ratios": (jobs.leverage_ratios, ref.LEVERAGE_RATIOS_SQL),
    "liquidity_ratios": (jobs.liquidity_ratios, ref.LIQUIDITY_RATIOS_SQL),
    "firm_ratio_panel": (jobs.firm_ratio_panel, ref.FIRM_RATIO_PANEL_SQL),
    "industry_median_panel": (jobs.industry_median_panel, ref.INDUSTRY_MEDIAN_PANEL_SQL),
    "industry_mean_panel": (jobs.industry_mean_panel, ref.INDUSTRY_MEAN_PANEL_SQL),
    "industry_panel_by_size_class": (jobs.industry_panel_by_size_class, ref.INDUSTRY_PANEL_BY_SIZE_CLASS_SQL),
    "ratio_winsorized_panel": (jobs.ratio_winsorized_panel, ref.RATIO_WINSORIZED_PANEL_SQL),
    "industry_adjusted_ratios": (jobs.industry_adjusted_ratios, ref.INDUSTRY_ADJUSTED_RATIOS_SQL),
    "custom_taxonomy_firm_panel": (jobs.custom_taxonomy_firm_panel, ref.CUSTOM_TAXONOMY_FIRM_PANEL_SQL),
    "custom_taxonomy_industry_panel": (jobs.custom_taxonomy_industry_panel, ref.CUSTOM_TAXONOMY_INDUSTRY_PANEL_SQL),
    "saved_panel_reload": (jobs.saved_panel_reload, ref.FIRM_RATIO_PANEL_SQL),
    "price_stream_ingest": (stream_jobs.price_stream_ingest, ref.PRICE_STREAM_INGEST_SQL),
    "published_ratio_stream_ingest": (stream_jobs.published_ratio_stream_ingest,
                                      ref.PUBLISHED_RATIO_STREAM_INGEST_SQL),
    "dividend_rate_stream": (stream_jobs.dividend_rate_stream, ref.DIVIDEND_RATE_STREAM_SQL),
}


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9) + 0.0 if math.isfinite(value) else value
    if hasattr(value, "isoformat"):
        return value.isoformat()[:10]
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(df_pandas):
    out = []
    for row in df_pandas.itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(v, (str, tuple)) and _is_na(v)) else _norm(v) for v in row))
    return sorted(out, key=repr)


def _is_na(v):
    try:
        import pandas as pd

        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    want = duck.sql(sql).df()
    assert list(got.columns) == list(want.columns)
    assert rows_of(got) == rows_of(want)
