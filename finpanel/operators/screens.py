"""Input screens: which statements, prices, links, pension and dividend rows count.

Every screen is a plain `where` on literal values, so Catalyst pushes the
tests into the Parquet scan (row-group skipping on the flag and date
columns) and reads only the projected columns.  A NULL flag fails its test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.constants import (
    COMMON_STOCK_ISSUER_TYPES,
    COMMON_STOCK_SCREEN,
    DIVIDEND_CURRENCY,
    PENSION_SCREEN,
    PRICE_COLUMNS,
    PRIMARY_LINK_MARKERS,
    PRIMARY_LINK_TYPES,
    STATEMENT_ITEMS,
    STATEMENT_SCREEN,
)


def _all_equal(tests: dict[str, str]) -> Column:
    cond = F.lit(True)
    for column, value in tests.items():
        cond = cond & (F.col(column) == F.lit(value))
    return cond


def statement_screen_tests(beg_yr: int, end_yr: int) -> dict[str, Column]:
    """Each standard-report test by name; the row passes a test when it is TRUE."""
    tests = {c: (F.col(c) == F.lit(v)) for c, v in STATEMENT_SCREEN.items()}
    tests["fyear"] = F.col("fyear").between(beg_yr - 1, end_yr + 1)
    return tests


def standard_statements(fundamentals: DataFrame, beg_yr: int, end_yr: int) -> DataFrame:
    """Standard, consolidated US-dollar industrial statements of fiscal years beg_yr-1 .. end_yr+1.

    The padding year before supplies the first lags; the one after is kept
    in the firm panel as the source does.  Repeated rows and keys stay.
    The item `pi` is output as `pretax_inc`; unused items are dropped.
    """
    cond = F.lit(True)
    for test in statement_screen_tests(beg_yr, end_yr).values():
        cond = cond & test
    items = [F.col("pi").alias("pretax_inc") if i == "pretax_inc" else F.col(i) for i in STATEMENT_ITEMS]
    return fundamentals.where(cond).select("gvkey", "datadate", "fyear", "sich", *items)


def price_window(beg_yr: int, end_yr: int) -> tuple[dt.date, dt.date]:
    """Inclusive price-date window: 1 January of beg_yr-1 to 31 December of end_yr+1."""
    return dt.date(beg_yr - 1, 1, 1), dt.date(end_yr + 1, 12, 31)


def common_stock_prices(security_month: DataFrame, beg_yr: int, end_yr: int,
                        more: tuple[str, ...] = ()) -> DataFrame:
    """Monthly rows of ordinary common stock of US companies inside the padded window.

    Removes prices, not firms: the later price join is a left join.  `more`
    names further columns to keep.
    """
    lo, hi = price_window(beg_yr, end_yr)
    cond = (
        _all_equal(COMMON_STOCK_SCREEN)
        & F.col("issuertype").isin(*COMMON_STOCK_ISSUER_TYPES)
        & F.col("mthcaldt").between(F.lit(lo), F.lit(hi))
    )
    return security_month.where(cond).select(*PRICE_COLUMNS, *more)


def primary_links(link_history: DataFrame) -> DataFrame:
    """Links of the usable types and primary markers; validity bounds unchanged.

    linkdt NULL means valid since always, linkenddt NULL still valid; both
    bounds are inclusive.
    """
    cond = F.col("linktype").isin(*PRIMARY_LINK_TYPES) & F.col("linkprim").isin(*PRIMARY_LINK_MARKERS)
    return link_history.where(cond).select("gvkey", "lpermno", "linkdt", "linkenddt")


def pension_assets(pension: DataFrame) -> DataFrame:
    """Post-retirement benefit assets of standard consolidated industrial reports."""
    return pension.where(_all_equal(PENSION_SCREEN)).select("gvkey", "datadate", "prba")


def usd_dividend_rates(dividends: DataFrame) -> DataFrame:
    """Indicated US-dollar dividend rate per company and date, summed over its issues.

    `sum` skips NULLs and is NULL for an all-NULL group, never 0.  The
    aggregate is partial (map-side), so a company holding a large share of
    the rows is combined inside each scan task before the shuffle.
    """
    return (
        dividends.where(F.col("curcddvm") == F.lit(DIVIDEND_CURRENCY))
        .groupBy("gvkey", "datadate")
        .agg(F.sum("dvrate").alias("dvrate"))
    )
