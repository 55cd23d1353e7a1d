"""Fixed values of the ratio method: screens, link kinds, ratio names, defaults."""

from __future__ import annotations

# Annual statement screen: standard industrial format, consolidated, domestic
# population, reported in US dollars by a US company.
STATEMENT_SCREEN = {
    "indfmt": "INDL",
    "datafmt": "STD",
    "popsrc": "D",
    "consol": "C",
    "curcd": "USD",
    "fic": "USA",
}

# Pension (post-retirement benefit asset) screen: the first four statement tests.
PENSION_SCREEN = {
    "indfmt": "INDL",
    "datafmt": "STD",
    "popsrc": "D",
    "consol": "C",
}

# Ordinary common stock of US-incorporated companies in the monthly security file.
COMMON_STOCK_SCREEN = {
    "sharetype": "NS",
    "securitytype": "EQTY",
    "securitysubtype": "COM",
    "usincflg": "Y",
}
COMMON_STOCK_ISSUER_TYPES = ("ACOR", "CORP")

# Usable company-to-security links: link types and primary-link markers.
PRIMARY_LINK_TYPES = ("LC", "LU", "LS")
PRIMARY_LINK_MARKERS = ("P", "C")

# Currency of the dividend rates that are summed.
DIVIDEND_CURRENCY = "USD"

# Industry given to a code that the taxonomy does not cover.
DEFAULT_INDUSTRY = 49
DEFAULT_INDUSTRY_ABBR = "Other"
DEFAULT_INDUSTRY_DESC = "Almost Nothing"

# Default run: fiscal years 2020 to 2025, median aggregate, 49-industry taxonomy.
DEFAULT_BEG_YR = 2020
DEFAULT_END_YR = 2025
DEFAULT_AGGREGATE = "median"
DEFAULT_TAXONOMY_FILE = "codes49.txt"
ALTERNATE_TAXONOMY_FILE = "codes12.txt"
AGGREGATES = ("mean", "median")

# The 33 ratios in output order, grouped by family.
RATIO_FAMILIES = {
    "valuation": ["eps_exi", "eps_inci", "mcap", "ep", "pe", "ps", "bm", "dvy", "dpr"],
    "profitability": ["gpm", "opmad", "ptpm", "npm", "cfm", "roe", "roa", "ros"],
    "activity": ["rect_turn", "pay_turn", "inv_turn", "nwc_turn", "at_turn", "cash_turn"],
    "leverage": ["der", "der1", "der2", "der3", "intcov", "rds"],
    "liquidity": ["curr_ratio", "quick_ratio", "cashr", "invtonwc"],
}
RATIO_NAMES = [name for names in RATIO_FAMILIES.values() for name in names]

# Ratios built on two-report averages; NULL unless the previous report is
# exactly one fiscal year earlier.
GAP_MASKED_RATIOS = (
    "roe", "roa", "ros",
    "rect_turn", "pay_turn", "inv_turn", "nwc_turn", "at_turn", "cash_turn",
)

# The eight ratios whose definitions the outside published ratios share.
PUBLISHED_OVERLAP_RATIOS = [
    "bm", "gpm", "ptpm", "npm", "cfm", "curr_ratio", "quick_ratio", "ps",
]

# Statement items used by the ratios, in output order (pi is read as pretax_inc).
STATEMENT_ITEMS = [
    "act", "ajex", "ap", "at", "ceq", "che", "cogs", "csho", "dlc", "dltt",
    "dp", "dpc", "dvc", "epspi", "epspx", "ib", "ibadj", "ibc", "idit", "invt",
    "lct", "lt", "ni", "oibdp", "pretax_inc", "prcc_f", "pstk", "pstkl",
    "pstkrv", "rect", "sale", "seq", "txditc", "txpd", "xint", "xrd",
]

# Items present in the statement file that no ratio uses.
UNUSED_STATEMENT_ITEMS = ["cshpri", "dvt", "esubc", "oiadp", "tie", "tii"]

# Price columns kept from the monthly security file.
PRICE_COLUMNS = ["permno", "mthcaldt", "mthprc", "shrout", "mthcumfacpr", "siccd"]

FIRM_KEY_COLUMNS = [
    "gvkey", "permno", "datadate", "fyear", "sich", "siccd",
    "ff49", "ff49_abbr", "ff49_desc",
]
INDUSTRY_KEY_COLUMNS = ["fyear", "ff49", "ff49_abbr", "ff49_desc"]
