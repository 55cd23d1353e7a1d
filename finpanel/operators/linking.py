"""Linking statements to securities, pension assets, dividends and prices.

The result is the firm-period base: one row per company and fiscal year-end.

Join plan (all equi-joins; no range or nested-loop join):
* statements x links on gvkey, then the validity test as a filter.  Testing
  the dates after the join keeps companies with no usable link (NULL link)
  but drops a statement whose company has links that all miss its date.
* pension and dividend rates on (gvkey, datadate).
* prices on (security, calendar month of the publication date).  Rows with
  no security are routed around this join: they can never match, and
  hashing their NULL key would pile them into one shuffle partition.
* one row per key by an ordered `min` aggregate, which Spark evaluates
  partially inside each map task, so a key repeated many times is reduced
  before the shuffle instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.constants import STATEMENT_ITEMS
from finpanel.functions.dates import publication_date

# Output columns of the firm-period base, in order.
BASE_COLUMNS = [
    "gvkey", "datadate", "fyear", "sich", "lpermno", "linkdt", "public_date", "prba", "dvrate",
    "mthcaldt", "mthprc", "shrout", "mthcumfacpr", "siccd",
] + STATEMENT_ITEMS

# Tie-break of candidate rows for one key: these first, then every other
# output column in listed order; smallest first, NULLs last throughout.
_PRIORITY = ["lpermno", "linkdt", "mthcaldt"]
DEDUPE_ORDER = _PRIORITY + [c for c in BASE_COLUMNS if c not in ("gvkey", "datadate") and c not in _PRIORITY]


def link_valid_on(date_col: str = "datadate") -> Column:
    """Link validity on a date: NULL bounds are open, both bounds inclusive."""
    d = F.col(date_col)
    return (F.col("linkdt").isNull() | (F.col("linkdt") <= d)) & (
        F.col("linkenddt").isNull() | (d <= F.col("linkenddt"))
    )


def link_statements(statements: DataFrame, links: DataFrame) -> DataFrame:
    """Every statement row paired with each link of its company valid on datadate.

    A statement whose company has no link at all is kept once with NULL link
    columns; one whose links all miss datadate is dropped.  Repeats multiply.
    All statement columns are kept, followed by lpermno, linkdt, linkenddt.
    """
    paired = statements.join(links, on="gvkey", how="left")
    return paired.where(link_valid_on("datadate"))


def attach_price_by_month(base: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join each row to the price rows of its security in public_date's month.

    Not an as-of join: a month without a price row gives NULL price columns.
    NULL security keys never match: such rows carry the flag `_nokey` and a
    spread-out stand-in key, so they neither match (prices always have
    `_nokey` false) nor gather in one shuffle partition.
    """
    price_cols = ["mthcaldt", "mthprc", "shrout", "mthcumfacpr", "siccd"]
    keyed_prices = prices.selectExpr(
        "permno AS _k", "false AS _nokey", "trunc(mthcaldt, 'month') AS _pub_month", *price_cols
    )
    keyed = base.withColumns({
        "_nokey": F.expr("lpermno IS NULL"),
        "_k": F.expr("coalesce(lpermno, xxhash64(gvkey, datadate))"),
        "_pub_month": F.expr("trunc(public_date, 'month')"),
    })
    return keyed.join(keyed_prices, on=["_k", "_nokey", "_pub_month"], how="left").drop(
        "_k", "_nokey", "_pub_month"
    )


def firm_period_candidates(statements: DataFrame, links: DataFrame, pension: DataFrame,
                           dividend_rates: DataFrame, prices: DataFrame) -> DataFrame:
    """All candidate rows per company fiscal year-end before deduplication.

    Inputs are the screened tables (standard_statements, primary_links,
    pension_assets, usd_dividend_rates, common_stock_prices).
    """
    linked = link_statements(statements, links).drop("linkenddt")
    with_pension = linked.join(pension, on=["gvkey", "datadate"], how="left")
    with_dividends = with_pension.join(dividend_rates, on=["gvkey", "datadate"], how="left")
    dated = with_dividends.withColumn("public_date", publication_date("datadate"))
    return attach_price_by_month(dated, prices).select(*BASE_COLUMNS)


def ordered_first(candidates: DataFrame, keys: list[str], order: list[str],
                  payload: list[str]) -> DataFrame:
    """First row per key by `order` (ascending, NULLs last), as a partial aggregate.

    Each ordering column becomes the pair (is-null flag, value) inside one
    struct, so `min` of the struct is the wanted row; the remaining
    `payload` columns ride along.  `min` is mergeable, so a hot key is
    reduced map-side before the shuffle.
    """
    fields = []
    for c in order:
        fields.append(f"`{c}` IS NULL AS `n__{c}`")
        fields.append(f"`{c}` AS `v__{c}`")
    for c in payload:
        if c not in order:
            fields.append(f"`{c}` AS `v__{c}`")
    best = candidates.groupBy(*keys).agg(F.expr(f"min(struct({', '.join(fields)}))").alias("_best"))
    out = [f"`{k}`" for k in keys] + [
        f"_best.`v__{c}` AS `{c}`" for c in list(dict.fromkeys(order + payload)) if c not in keys
    ]
    return best.selectExpr(*out)


def dedupe_firm_periods(candidates: DataFrame) -> DataFrame:
    """One row per (gvkey, datadate): smallest lpermno, linkdt, mthcaldt, then other columns."""
    first = ordered_first(candidates, ["gvkey", "datadate"], DEDUPE_ORDER, BASE_COLUMNS)
    return first.select(*BASE_COLUMNS)


def datadate_bounds(statements: DataFrame):
    """Smallest and largest fiscal year-end of the screened statements (two scalars).

    Used to prune the pension and dividend scans to the dates that can join.
    """
    row = statements.agg(F.min("datadate").alias("lo"), F.max("datadate").alias("hi")).first()
    return row["lo"], row["hi"]


def firm_period_base(statements: DataFrame, links: DataFrame, pension: DataFrame,
                     dividend_rates: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per company and fiscal year-end with link, pension, dividend rate and price."""
    return dedupe_firm_periods(firm_period_candidates(statements, links, pension, dividend_rates, prices))


__all__ = [
    "BASE_COLUMNS",
    "DEDUPE_ORDER",
    "attach_price_by_month",
    "datadate_bounds",
    "dedupe_firm_periods",
    "firm_period_base",
    "firm_period_candidates",
    "link_statements",
    "link_valid_on",
    "ordered_first",
]
