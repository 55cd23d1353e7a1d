"""Building blocks and the 33 firm ratios.

Each ratio is a Spark SQL expression over the firm-period base, listed in
`RATIO_SQL` by family.  The expressions are projected in layers (building
blocks, then lags, then averages, then ratios) so that nested IEEE
divisions refer to named columns instead of repeating their operands.

Lags use one window per company ordered by fiscal year-end.  The base has
one row per (company, fiscal year-end) and fiscal year-ends are month ends,
so a window partition holds at most twelve rows per year of a company's
history: the partition size is bounded no matter how large the input grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.constants import GAP_MASKED_RATIOS, RATIO_FAMILIES, RATIO_NAMES
from finpanel.functions.arithmetic import null_skipping_sum_sql
from finpanel.functions.arithmetic import ratio_divide_sql as div

# Balances averaged over two consecutive reports.
AVERAGED_BALANCES = ["at", "sale", "bv", "invt", "rect", "ap", "che", "nwc"]

# ---------------------------------------------------------------- building blocks

# Shareholders' equity: seq, else ceq + pstk when both exist, else at - lt.
SHAREHOLDERS_EQUITY_SQL = "coalesce(`seq`, `ceq` + `pstk`, `at` - `lt`)"
# First available preferred-stock value: redemption, liquidating, carrying.
PREFERRED_STOCK_SQL = "coalesce(`pstkrv`, `pstkl`, `pstk`)"
# Equity less preferred: se - preferred (a missing se counts as 0); NULL without a preferred value.
EQUITY_LESS_PREFERRED_SQL = f"CASE WHEN `_pref` IS NOT NULL THEN {null_skipping_sum_sql('se', '-`_pref`')} END"
# Book equity: bv_raw + deferred taxes - pension assets over available terms; negative -> NULL.
_BV_SUM = null_skipping_sum_sql("bv_raw", "txditc", "-`prba`")
BOOK_EQUITY_SQL = f"CASE WHEN {_BV_SUM} >= 0 THEN {_BV_SUM} END"

BLOCK_SQL = {
    "se": SHAREHOLDERS_EQUITY_SQL,
    "nwc": "`act` - `lct`",
    "adjprc": div("abs(`mthprc`)", "mthcumfacpr"),
    "mcap": "(`mthprc` * `shrout`) / 1000.0D",
    "mcap_fye": "CASE WHEN `prcc_f` > 0 THEN `prcc_f` * `csho` END",
}


def company_window() -> Window:
    return Window.partitionBy("gvkey").orderBy("datadate")


def with_building_blocks(base: DataFrame) -> DataFrame:
    """Add se, nwc, adjprc, mcap, mcap_fye, bv_raw and bv to the firm-period base."""
    step = base.withColumns({name: F.expr(sql) for name, sql in BLOCK_SQL.items()}
                            | {"_pref": F.expr(PREFERRED_STOCK_SQL)})
    step = step.withColumn("bv_raw", F.expr(EQUITY_LESS_PREFERRED_SQL)).drop("_pref")
    return step.withColumn("bv", F.expr(BOOK_EQUITY_SQL))


# ---------------------------------------------------------------- lags

def with_lags(blocks: DataFrame) -> DataFrame:
    """Previous report's fyear and balances; gap, two-report averages, operating cash flow.

    "Previous" is the same company's row with the next-earlier fiscal
    year-end, whatever the fiscal years (NULL on the first row).
    """
    w = company_window()
    lagged = blocks.withColumns(
        {"prev_fyear": F.lag("fyear").over(w)}
        | {f"prev_{b}": F.lag(b).over(w) for b in AVERAGED_BALANCES}
    )
    return lagged.withColumns(
        {"gap": F.expr("`fyear` - `prev_fyear`"),
         "oper_cf": F.expr("`oibdp` - `txpd` - (`nwc` - `prev_nwc`)")}
        | {f"avg_{b}": F.expr(f"(`{b}` + `prev_{b}`) / 2.0D") for b in AVERAGED_BALANCES}
    )


# ---------------------------------------------------------------- ratios

RATIO_SQL = {
    "valuation": {
        "eps_exi": div("epspx", "ajex"),
        "eps_inci": div("epspi", "ajex"),
        "mcap": "`mcap`",
        "ep": div("eps_exi", "adjprc"),
        "pe": div("adjprc", "eps_exi"),
        "ps": div("mcap", "sale"),
        "bm": f"CASE WHEN `mcap_fye` != 0 THEN {div('bv', 'mcap_fye')} END",
        "dvy": div("dvrate", "adjprc"),
        "dpr": div("dvc", "ibadj"),
    },
    "profitability": {
        "gpm": div("`sale` - `cogs`", "sale"),
        "opmad": div("`oibdp` - `dp`", "sale"),
        "ptpm": div("pretax_inc", "sale"),
        "npm": div("ib", "sale"),
        "cfm": div("`ibc` + `dpc`", "sale"),
        "roe": div("ni", "avg_bv"),
        "roa": div("`ni` + `xint`", "avg_at"),
        "ros": div("ni", "avg_sale"),
    },
    "activity": {
        "rect_turn": div("sale", "avg_rect"),
        "pay_turn": div("sale", "avg_ap"),
        "inv_turn": div("sale", "avg_invt"),
        "nwc_turn": div("sale", "avg_nwc"),
        "at_turn": div("sale", "avg_at"),
        "cash_turn": div("sale", "avg_che"),
    },
    "leverage": {
        "der": div("dltt", "mcap"),
        "der1": div("`dltt` + `dlc`", "mcap"),
        "der2": div("dltt", "bv"),
        "der3": div("dltt", "nwc"),
        # Uses the unmasked operating cash flow: set across gaps, NULL on a first row.
        "intcov": div("`xint` - `idit`", "oper_cf"),
        "rds": div("xrd", "sale"),
    },
    "liquidity": {
        "curr_ratio": div("act", "lct"),
        "quick_ratio": div("`act` - `invt`", "lct"),
        "cashr": div("che", "lct"),
        "invtonwc": div("invt", "nwc"),
    },
}


def ratio_sql(name: str) -> str:
    """SQL of one ratio, with the consecutive-year mask where it applies."""
    for family in RATIO_SQL.values():
        if name in family:
            expr = family[name]
            return f"CASE WHEN `gap` = 1 THEN {expr} END" if name in GAP_MASKED_RATIOS else expr
    raise KeyError(name)


def with_ratios(lagged: DataFrame, families=None) -> DataFrame:
    """Add the ratio columns of the given families (default: all 33)."""
    families = list(RATIO_FAMILIES) if families is None else list(families)
    step = lagged.withColumn("eps_exi", F.expr(RATIO_SQL["valuation"]["eps_exi"]))
    names = [n for fam in families for n in RATIO_FAMILIES[fam] if n not in ("eps_exi", "mcap")]
    return step.withColumns({n: F.expr(ratio_sql(n)) for n in names})


def firm_ratios(base: DataFrame) -> DataFrame:
    """Firm-period base -> base plus building blocks, lags and all 33 ratios."""
    return with_ratios(with_lags(with_building_blocks(base)))


__all__ = [
    "AVERAGED_BALANCES",
    "BLOCK_SQL",
    "RATIO_NAMES",
    "RATIO_SQL",
    "company_window",
    "firm_ratios",
    "ratio_sql",
    "with_building_blocks",
    "with_lags",
    "with_ratios",
]
