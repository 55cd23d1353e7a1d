"""Declared schemas of the inputs and outputs.

Inputs are read against these schemas and cast at the boundary, so a file
whose physical types drift (an INT security id, a DECIMAL amount) still
yields the same DataFrame.
"""

from __future__ import annotations

from pyspark.sql import types as T

from finpanel.constants import INDUSTRY_KEY_COLUMNS, RATIO_NAMES, STATEMENT_ITEMS, UNUSED_STATEMENT_ITEMS

_S, _D, _I, _L, _DT = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.DateType()


def _struct(pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


# Statement items as stored: `pi` is pre-tax income (renamed pretax_inc on read).
_RAW_ITEMS = [("pi" if i == "pretax_inc" else i) for i in STATEMENT_ITEMS] + UNUSED_STATEMENT_ITEMS

FUNDAMENTALS = _struct(
    [("gvkey", _S), ("datadate", _DT), ("fyear", _I),
     ("indfmt", _S), ("datafmt", _S), ("popsrc", _S), ("consol", _S), ("curcd", _S), ("fic", _S),
     ("sich", _I)]
    + [(item, _D) for item in _RAW_ITEMS]
)

SECURITY_MONTH = _struct(
    [("permno", _L), ("mthcaldt", _DT), ("mthprc", _D), ("shrout", _D), ("mthcumfacpr", _D),
     ("siccd", _I), ("mthret", _D), ("mthvol", _D),
     ("sharetype", _S), ("securitytype", _S), ("securitysubtype", _S), ("usincflg", _S),
     ("issuertype", _S)]
)

# Screened common-stock price rows (the columns the method keeps).
PRICE_TABLE = _struct(
    [("permno", _L), ("mthcaldt", _DT), ("mthprc", _D), ("shrout", _D), ("mthcumfacpr", _D), ("siccd", _I)]
)

LINK_HISTORY = _struct(
    [("gvkey", _S), ("lpermno", _L), ("linktype", _S), ("linkprim", _S),
     ("linkdt", _DT), ("linkenddt", _DT)]
)

PENSION = _struct(
    [("gvkey", _S), ("datadate", _DT), ("indfmt", _S), ("datafmt", _S), ("popsrc", _S),
     ("consol", _S), ("prba", _D)]
)

DIVIDENDS = _struct(
    [("gvkey", _S), ("iid", _S), ("datadate", _DT), ("curcddvm", _S), ("dvrate", _D)]
)

TAXONOMY_LINES = _struct([("file_name", _S), ("line_no", _I), ("line", _S)])

PUBLISHED_RATIOS = _struct(
    [("permno", _L), ("public_date", _DT)]
    + [(r, _D) for r in ["bm", "gpm", "ptpm", "npm", "cfm", "curr_ratio", "quick_ratio", "ps"]]
)

INPUT_SCHEMAS = {
    "fundamentals": FUNDAMENTALS,
    "security_month": SECURITY_MONTH,
    "link_history": LINK_HISTORY,
    "pension": PENSION,
    "dividends": DIVIDENDS,
    "taxonomy_lines": TAXONOMY_LINES,
    "published_ratios": PUBLISHED_RATIOS,
}

INDUSTRY_RANGES = _struct(
    [("file_name", _S), ("range_order", _I), ("ff49", _I), ("ff49_abbr", _S), ("ff49_desc", _S),
     ("sic_lo", _I), ("sic_hi", _I)]
)

FIRM_PANEL = _struct(
    [("gvkey", _S), ("permno", _L), ("datadate", _DT), ("fyear", _I), ("sich", _D), ("siccd", _D),
     ("ff49", _I), ("ff49_abbr", _S), ("ff49_desc", _S)]
    + [(r, _D) for r in RATIO_NAMES]
)

INDUSTRY_PANEL = _struct(
    [(k, _I if k in ("fyear", "ff49") else _S) for k in INDUSTRY_KEY_COLUMNS]
    + [(r, _D) for r in RATIO_NAMES]
)
