"""End-to-end ratio pipeline over a folder of input tables.

    statements --link--> + pension + dividend rate + publication-month price
        --dedupe--> firm-period base --blocks/lags/ratios--> firm ratios
        --classify--> firm panel --aggregate--> industry panel

Everything stays one lazy Spark plan until it is written; the only eager
step is `datadate_bounds`, two scalars that prune the pension and dividend
scans to the dates that can possibly join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.constants import (
    DEFAULT_AGGREGATE,
    DEFAULT_BEG_YR,
    DEFAULT_END_YR,
    DEFAULT_TAXONOMY_FILE,
    RATIO_NAMES,
)
from finpanel.operators import linking, monthly, ratios, screens, taxonomy
from finpanel.operators.aggregation import check_aggregate, industry_panel
from finpanel.sources.tables import read_input

STATEMENT_READ_COLUMNS = [
    "gvkey", "datadate", "fyear", "indfmt", "datafmt", "popsrc", "consol", "curcd", "fic", "sich",
    "act", "ajex", "ap", "at", "ceq", "che", "cogs", "csho", "dlc", "dltt", "dp", "dpc", "dvc",
    "epspi", "epspx", "ib", "ibadj", "ibc", "idit", "invt", "lct", "lt", "ni", "oibdp", "pi",
    "prcc_f", "pstk", "pstkl", "pstkrv", "rect", "sale", "seq", "txditc", "txpd", "xint", "xrd",
]
PRICE_READ_COLUMNS = [
    "permno", "mthcaldt", "mthprc", "shrout", "mthcumfacpr", "siccd",
    "sharetype", "securitytype", "securitysubtype", "usincflg", "issuertype",
]


@dataclass(frozen=True)
class Screened:
    """The screened inputs of one run."""

    statements: DataFrame
    links: DataFrame
    pension: DataFrame
    dividend_rates: DataFrame
    prices: DataFrame


def read_statements(spark: SparkSession, folder: str, beg_yr: int, end_yr: int) -> DataFrame:
    return screens.standard_statements(read_input(spark, folder, "fundamentals", STATEMENT_READ_COLUMNS), beg_yr, end_yr)


def read_prices(spark: SparkSession, folder: str, beg_yr: int, end_yr: int) -> DataFrame:
    return screens.common_stock_prices(read_input(spark, folder, "security_month", PRICE_READ_COLUMNS), beg_yr, end_yr)


def read_links(spark: SparkSession, folder: str) -> DataFrame:
    return screens.primary_links(read_input(spark, folder, "link_history"))


def read_pension(spark: SparkSession, folder: str) -> DataFrame:
    return screens.pension_assets(read_input(spark, folder, "pension"))


def read_dividend_rates(spark: SparkSession, folder: str) -> DataFrame:
    dividends = read_input(spark, folder, "dividends", ["gvkey", "datadate", "curcddvm", "dvrate"])
    return screens.usd_dividend_rates(dividends)


def screen_tables(fundamentals: DataFrame, security_month: DataFrame, link_history: DataFrame,
                  pension: DataFrame, dividends: DataFrame, beg_yr: int, end_yr: int,
                  prune_dates: bool = True) -> Screened:
    """Screen the five accounting and price inputs (already read with declared schemas).

    With `prune_dates`, the pension and dividend rows are limited to the
    fiscal year-end range of the screened statements, since they join on
    exact fiscal year-end dates; on Parquet the range reaches the scan.
    """
    statements = screens.standard_statements(fundamentals, beg_yr, end_yr)
    bounds = linking.datadate_bounds(statements) if prune_dates else None
    if bounds is not None and bounds[0] is not None:
        in_range = F.col("datadate").between(F.lit(bounds[0]), F.lit(bounds[1]))
        pension = pension.where(in_range)
        dividends = dividends.where(in_range)
    return Screened(
        statements=statements,
        links=screens.primary_links(link_history),
        pension=screens.pension_assets(pension),
        dividend_rates=screens.usd_dividend_rates(dividends),
        prices=screens.common_stock_prices(security_month, beg_yr, end_yr),
    )


def screened_inputs(spark: SparkSession, folder: str, beg_yr: int, end_yr: int,
                    prune_dates: bool = True) -> Screened:
    """Read the five inputs from a folder of Parquet tables and screen them."""
    return screen_tables(
        read_input(spark, folder, "fundamentals", STATEMENT_READ_COLUMNS),
        read_input(spark, folder, "security_month", PRICE_READ_COLUMNS),
        read_input(spark, folder, "link_history"),
        read_input(spark, folder, "pension"),
        read_input(spark, folder, "dividends", ["gvkey", "datadate", "curcddvm", "dvrate"]),
        beg_yr, end_yr, prune_dates,
    )


def build_firm_period_base(screened: Screened) -> DataFrame:
    return linking.firm_period_base(
        screened.statements, screened.links, screened.pension, screened.dividend_rates, screened.prices
    )


def taxonomy_lookup(spark: SparkSession, folder: str | None = None, file_name: str = DEFAULT_TAXONOMY_FILE,
                    ranges: DataFrame | None = None) -> DataFrame:
    """Code lookup of one taxonomy, from a ready range table or the folder's taxonomy lines."""
    if ranges is None:
        lines = read_input(spark, folder, "taxonomy_lines")
        ranges = taxonomy.parse_ranges(lines).where(F.col("file_name") == F.lit(file_name))
    return taxonomy.code_lookup(ranges)


def classify(firm: DataFrame, lookup: DataFrame) -> DataFrame:
    """Zero codes to NULL (as doubles), pick the code, attach the industry."""
    coded = firm.withColumns({
        "sich": taxonomy.zero_code_to_null("sich"),
        "siccd": taxonomy.zero_code_to_null("siccd"),
    }).withColumn("_code", taxonomy.industry_code("sich", "siccd"))
    return taxonomy.assign_industry(coded, lookup, "_code").drop("_code")


def firm_panel_from_base(base: DataFrame, lookup: DataFrame, items: tuple[str, ...] = ()) -> DataFrame:
    """Firm-period base -> firm panel (keys, codes, industry, 33 ratios), then the named amounts behind it."""
    computed = ratios.firm_ratios(base)
    classified = classify(computed, lookup)
    return classified.select(
        "gvkey", F.col("lpermno").alias("permno"), "datadate", "fyear", "sich", "siccd",
        "ff49", "ff49_abbr", "ff49_desc", *RATIO_NAMES, *items,
    )


def firm_panel_from_tables(screened: Screened, ranges: DataFrame) -> DataFrame:
    """Firm panel from screened inputs and a parsed range table of one taxonomy."""
    return firm_panel_from_base(build_firm_period_base(screened), taxonomy.code_lookup(ranges))


def firm_ratio_panel(spark: SparkSession, folder: str, beg_yr: int = DEFAULT_BEG_YR,
                     end_yr: int = DEFAULT_END_YR, taxonomy_file: str = DEFAULT_TAXONOMY_FILE,
                     ranges: DataFrame | None = None, items: tuple[str, ...] = ()) -> DataFrame:
    """Firm panel: one row per company and fiscal year-end, padding years included.

    `ranges` (a parsed range table) replaces the folder's taxonomy when given.
    `items` names statement items or building blocks to add as further columns.
    """
    base = build_firm_period_base(screened_inputs(spark, folder, beg_yr, end_yr))
    lookup = taxonomy_lookup(spark, folder, taxonomy_file, ranges)
    return firm_panel_from_base(base, lookup, items)


def monthly_ratio_panel(spark: SparkSession, folder: str, beg_yr: int = DEFAULT_BEG_YR,
                        end_yr: int = DEFAULT_END_YR, items: tuple[str, ...] = ()) -> DataFrame:
    """Monthly panel of every common stock with the ratios known at the month's end.

    `items` names amounts of the latest report to add as further columns.
    """
    needed = tuple(dict.fromkeys([*monthly.REPORT_ITEMS, *items]))
    reports = firm_ratio_panel(spark, folder, beg_yr, end_yr, items=needed)
    security_month = read_input(spark, folder, "security_month", [*PRICE_READ_COLUMNS, "mthret"])
    prices = screens.common_stock_prices(security_month, beg_yr, end_yr, more=("mthret",))
    return monthly.monthly_panel(prices, reports, items)


def industry_ratio_panel(spark: SparkSession, folder: str, beg_yr: int = DEFAULT_BEG_YR,
                         end_yr: int = DEFAULT_END_YR, aggregate: str = DEFAULT_AGGREGATE,
                         taxonomy_file: str = DEFAULT_TAXONOMY_FILE,
                         ranges: DataFrame | None = None) -> DataFrame:
    """Industry-year panel of means or exact medians; the aggregate is checked first."""
    check_aggregate(aggregate)
    firm = firm_ratio_panel(spark, folder, beg_yr, end_yr, taxonomy_file, ranges)
    return industry_panel(firm, beg_yr, end_yr, aggregate)


# ---------------------------------------------------------------- raw inputs as one value

RAW_INPUT_COLUMNS = {
    "fundamentals": STATEMENT_READ_COLUMNS,
    "security_month": PRICE_READ_COLUMNS,
    "link_history": None,
    "pension": None,
    "dividends": ["gvkey", "datadate", "curcddvm", "dvrate"],
}


@dataclass(frozen=True)
class PanelInputs:
    """The five accounting and price inputs, read with declared schemas (or rows of them)."""

    fundamentals: DataFrame
    security_month: DataFrame
    link_history: DataFrame
    pension: DataFrame
    dividends: DataFrame

    def map(self, fn) -> "PanelInputs":
        return PanelInputs(**{name: fn(name, getattr(self, name)) for name in RAW_INPUT_COLUMNS})


def read_panel_inputs(spark: SparkSession, folder: str) -> PanelInputs:
    """The columns the firm panel uses, from a folder of Parquet tables."""
    return PanelInputs(**{name: read_input(spark, folder, name, cols) for name, cols in RAW_INPUT_COLUMNS.items()})


def firm_panel_of(inputs: PanelInputs, ranges: DataFrame, beg_yr: int = DEFAULT_BEG_YR,
                  end_yr: int = DEFAULT_END_YR) -> DataFrame:
    """Firm panel from raw inputs and a parsed range table of one taxonomy."""
    screened = screen_tables(inputs.fundamentals, inputs.security_month, inputs.link_history,
                             inputs.pension, inputs.dividends, beg_yr, end_yr)
    return firm_panel_from_tables(screened, ranges)
