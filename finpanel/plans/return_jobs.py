"""Named jobs over monthly returns: each takes (spark, folder) -> DataFrame.

All start from the monthly panel of the default run (fiscal years 2020 to 2025).
Jobs that read it more than once save it first in a new run folder of the
session's shared output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finpanel.constants import DEFAULT_BEG_YR as BEG
from finpanel.constants import DEFAULT_END_YR as END
from finpanel.operators import peers, premia, returns
from finpanel.plans import comparison, panel_build
from finpanel.sources import store
from finpanel.sources.tables import read_input


def monthly_ratio_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Every common stock at every month's end, with the ratios known then."""
    return panel_build.monthly_ratio_panel(spark, folder, BEG, END)


def saved_monthly(spark: SparkSession, name: str, folder: str, items: tuple[str, ...] = ()) -> DataFrame:
    """The monthly panel, saved for the job `name`, with further amounts of the latest report."""
    return store.stored(panel_build.monthly_ratio_panel(spark, folder, BEG, END, items), name)


def size_value_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly market, size and value factor returns."""
    return returns.size_value_factors(saved_monthly(spark, "size_value_factors", folder)).orderBy("month")


def ratio_portfolio_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Returns of five portfolios sorted on each ratio, month by month."""
    monthly = panel_build.monthly_ratio_panel(spark, folder, BEG, END)
    rows = store.stored(returns.next_month_returns(monthly), "ratio_portfolio_returns")
    return returns.sorted_portfolios(rows).orderBy("month", "ratio", "portfolio")


def industry_cost_of_equity(spark: SparkSession, folder: str) -> DataFrame:
    """Each industry's exposure to the factors and the monthly return they imply."""
    return returns.industry_cost_of_equity(*_saved_with_factors(spark, "industry_cost_of_equity", folder))


def published_ratio_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How well the eight shared ratios agree with the published ones, over all stocks and months."""
    monthly = panel_build.monthly_ratio_panel(spark, folder, BEG, END)
    return comparison.published_agreement(monthly, read_input(spark, folder, "published_ratios"))


# ---------------------------------------------------------------- single stocks and their ratios

def _saved_with_factors(spark: SparkSession, name: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The monthly panel and the factor returns, both saved."""
    monthly = saved_monthly(spark, name, folder)
    return monthly, store.stored(returns.size_value_factors(monthly), name)


def comparable_company_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock's market value beside what its industry's price multiples imply."""
    return peers.comparable_valuation(saved_monthly(spark, "comparable_company_valuation", folder, ("sale", "bv")))


def stock_factor_exposures(spark: SparkSession, folder: str) -> DataFrame:
    """Exposures and own risk of every stock over the 60 months up to each month."""
    return premia.stock_exposures(*_saved_with_factors(spark, "stock_factor_exposures", folder))


def ratio_return_premia(spark: SparkSession, folder: str) -> DataFrame:
    """What size and five ratios earned when weighed together month by month."""
    return premia.return_premia(saved_monthly(spark, "ratio_return_premia", folder))


def report_surprise_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Returns above the market's in the twelve months after good and bad annual reports."""
    name = "report_surprise_drift"
    reports = store.stored(panel_build.firm_ratio_panel(spark, folder, BEG, END, items=("adjprc", "gap")), name)
    drift = premia.surprise_drift(reports, *_saved_with_factors(spark, name, folder))
    return drift.orderBy("surprise_group", "event_month")
