"""DuckDB reference SQL for the ratio queries, used by the tests as an oracle.

Each constant is one standalone query over views named after the input
tables (fundamentals, security_month, link_history, pension, dividends,
taxonomy_lines, published_ratios).  They are written from the method's
definitions, independently of the Spark code, with the default run
parameters (fiscal years 2020 to 2025, taxonomy file codes49.txt).

DuckDB divides doubles by IEEE rules, so the only mapping needed is
NaN -> NULL (0/0 and Inf/Inf); RE2 regular expressions stand in for Java's.
"""

from __future__ import annotations

from finpanel.constants import (
    GAP_MASKED_RATIOS,
    PUBLISHED_OVERLAP_RATIOS,
    RATIO_NAMES,
    STATEMENT_ITEMS,
)

BEG_YR, END_YR = 2020, 2025


def _q(name: str) -> str:
    return f'"{name}"'


def _nn(expr: str) -> str:
    """NaN -> NULL."""
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


def _div(n: str, d: str) -> str:
    """IEEE division with undefined results (NaN) as NULL."""
    return _nn(f"(({n}) / ({d}))")


def _finite(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) OR isinf({expr}) THEN NULL ELSE {expr} END)"


_ITEMS_SELECT = ",\n    ".join(
    f"{_nn(_q('pi'))} AS pretax_inc" if i == "pretax_inc" else f"{_nn(_q(i))} AS {_q(i)}"
    for i in STATEMENT_ITEMS
)

_STATEMENTS_CTE = f"""
stmts AS (
  SELECT gvkey, datadate, fyear, sich,
    {_ITEMS_SELECT}
  FROM fundamentals
  WHERE indfmt = 'INDL' AND datafmt = 'STD' AND popsrc = 'D' AND consol = 'C'
    AND curcd = 'USD' AND fic = 'USA' AND fyear BETWEEN {BEG_YR - 1} AND {END_YR + 1}
)"""

_LINKS_CTE = """
links AS (
  SELECT gvkey, lpermno, linkdt, linkenddt FROM link_history
  WHERE linktype IN ('LC', 'LU', 'LS') AND linkprim IN ('P', 'C')
)"""

_PENSION_CTE = f"""
pens AS (
  SELECT gvkey, datadate, {_nn('prba')} AS prba FROM pension
  WHERE indfmt = 'INDL' AND datafmt = 'STD' AND popsrc = 'D' AND consol = 'C'
)"""

_DIVIDENDS_CTE = f"""
divs AS (
  SELECT gvkey, datadate, sum({_nn('dvrate')}) AS dvrate FROM dividends
  WHERE curcddvm = 'USD' GROUP BY gvkey, datadate
)"""

_PRICES_CTE = f"""
prices AS (
  SELECT permno, mthcaldt, {_nn('mthprc')} AS mthprc, {_nn('shrout')} AS shrout,
         {_nn('mthcumfacpr')} AS mthcumfacpr, siccd
  FROM security_month
  WHERE sharetype = 'NS' AND securitytype = 'EQTY' AND securitysubtype = 'COM'
    AND usincflg = 'Y' AND issuertype IN ('ACOR', 'CORP')
    AND mthcaldt BETWEEN DATE '{BEG_YR - 1}-01-01' AND DATE '{END_YR + 1}-12-31'
)"""

_LINKED_CTE = """
linked AS (
  SELECT s.*, l.lpermno, l.linkdt, l.linkenddt
  FROM stmts s LEFT JOIN links l ON s.gvkey = l.gvkey
  WHERE (l.linkdt IS NULL OR l.linkdt <= s.datadate)
    AND (l.linkenddt IS NULL OR s.datadate <= l.linkenddt)
)"""

_BASE_COLUMNS = [
    "gvkey", "datadate", "fyear", "sich", "lpermno", "linkdt", "public_date", "prba", "dvrate",
    "mthcaldt", "mthprc", "shrout", "mthcumfacpr", "siccd",
] + STATEMENT_ITEMS
_DEDUPE_ORDER = ["lpermno", "linkdt", "mthcaldt"] + [
    c for c in _BASE_COLUMNS if c not in ("gvkey", "datadate", "lpermno", "linkdt", "mthcaldt")
]

_CANDIDATES_CTE = f"""
cand AS (
  SELECT k.gvkey, k.datadate, k.fyear, k.sich, k.lpermno, k.linkdt,
         last_day(k.datadate + INTERVAL 3 MONTH) AS public_date,
         p.prba, d.dvrate, m.mthcaldt, m.mthprc, m.shrout, m.mthcumfacpr, m.siccd,
         {", ".join("k." + _q(i) for i in STATEMENT_ITEMS)}
  FROM linked k
  LEFT JOIN pens p ON p.gvkey = k.gvkey AND p.datadate = k.datadate
  LEFT JOIN divs d ON d.gvkey = k.gvkey AND d.datadate = k.datadate
  LEFT JOIN prices m ON m.permno = k.lpermno
       AND date_trunc('month', m.mthcaldt) = date_trunc('month', last_day(k.datadate + INTERVAL 3 MONTH))
)"""

_BASE_CTE = f"""
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY gvkey, datadate
    ORDER BY {", ".join(_q(c) + " ASC NULLS LAST" for c in _DEDUPE_ORDER)}) AS rn
  FROM cand
),
base AS (SELECT {", ".join(_q(c) for c in _BASE_COLUMNS)} FROM ranked WHERE rn = 1)"""

_NSUM_BV = (
    "(CASE WHEN bv_raw IS NULL AND txditc IS NULL AND prba IS NULL THEN NULL "
    "ELSE coalesce(bv_raw, 0.0) + coalesce(txditc, 0.0) - coalesce(prba, 0.0) END)"
)

_BLOCKS_CTE = f"""
blk1 AS (
  SELECT *,
    coalesce(seq, ceq + pstk, "at" - lt) AS se,
    coalesce(pstkrv, pstkl, pstk) AS pref,
    act - lct AS nwc,
    {_div('abs(mthprc)', 'mthcumfacpr')} AS adjprc,
    mthprc * shrout / 1000.0 AS mcap,
    CASE WHEN prcc_f > 0 THEN prcc_f * csho END AS mcap_fye
  FROM base
),
blk2 AS (
  SELECT *, CASE WHEN pref IS NOT NULL THEN coalesce(se, 0.0) - pref END AS bv_raw FROM blk1
),
blk3 AS (
  SELECT *, CASE WHEN {_NSUM_BV} >= 0 THEN {_NSUM_BV} END AS bv FROM blk2
)"""

_AVERAGED = ["at", "sale", "bv", "invt", "rect", "ap", "che", "nwc"]

_LAGS_CTE = f"""
lagged AS (
  SELECT *,
    lag(fyear) OVER w AS prev_fyear,
    {", ".join(f"lag({_q(b)}) OVER w AS prev_{b}" for b in _AVERAGED)}
  FROM blk3
  WINDOW w AS (PARTITION BY gvkey ORDER BY datadate)
),
avgs AS (
  SELECT *,
    fyear - prev_fyear AS gap,
    oibdp - txpd - (nwc - prev_nwc) AS oper_cf,
    {", ".join(f"({_q(b)} + prev_{b}) / 2.0 AS avg_{b}" for b in _AVERAGED)}
  FROM lagged
)"""

_RATIO_SQL = {
    "eps_exi": _div("epspx", "ajex"),
    "eps_inci": _div("epspi", "ajex"),
    "mcap": "mcap",
    "ep": _div(_div("epspx", "ajex"), "adjprc"),
    "pe": _div("adjprc", _div("epspx", "ajex")),
    "ps": _div("mcap", "sale"),
    "bm": f"(CASE WHEN mcap_fye <> 0 THEN {_div('bv', 'mcap_fye')} END)",
    "dvy": _div("dvrate", "adjprc"),
    "dpr": _div("dvc", "ibadj"),
    "gpm": _div("sale - cogs", "sale"),
    "opmad": _div("oibdp - dp", "sale"),
    "ptpm": _div("pretax_inc", "sale"),
    "npm": _div("ib", "sale"),
    "cfm": _div("ibc + dpc", "sale"),
    "roe": _div("ni", "avg_bv"),
    "roa": _div("ni + xint", "avg_at"),
    "ros": _div("ni", "avg_sale"),
    "rect_turn": _div("sale", "avg_rect"),
    "pay_turn": _div("sale", "avg_ap"),
    "inv_turn": _div("sale", "avg_invt"),
    "nwc_turn": _div("sale", "avg_nwc"),
    "at_turn": _div("sale", "avg_at"),
    "cash_turn": _div("sale", "avg_che"),
    "der": _div("dltt", "mcap"),
    "der1": _div("dltt + dlc", "mcap"),
    "der2": _div("dltt", "bv"),
    "der3": _div("dltt", "nwc"),
    "intcov": _div("xint - idit", "oper_cf"),
    "rds": _div("xrd", "sale"),
    "curr_ratio": _div("act", "lct"),
    "quick_ratio": _div("act - invt", "lct"),
    "cashr": _div("che", "lct"),
    "invtonwc": _div("invt", "nwc"),
}


def _ratio(name: str) -> str:
    expr = _RATIO_SQL[name]
    return f"(CASE WHEN gap = 1 THEN {expr} END)" if name in GAP_MASKED_RATIOS else expr


_RATIOS_CTE = f"""
rat AS (
  SELECT *,
    {", ".join(f"{_ratio(r)} AS r_{r}" for r in RATIO_NAMES)}
  FROM avgs
)"""


def _taxonomy_ctes(file_name: str | None) -> str:
    where_file = f"WHERE file_name = '{file_name}'" if file_name else ""
    range_re = r"^[ \t\r]*([0-9]{4})-([0-9]{4})"
    head_re = r"(?s)^[ \t\r]*([0-9]+)[ \t\r]+([^ \t\r]+)[ \t\r]*(.*)$"
    return f"""
tl AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS l
  FROM (SELECT DISTINCT file_name, line_no, line FROM taxonomy_lines {where_file})
),
tl2 AS (
  SELECT file_name, line_no, l,
    regexp_matches(l, '{range_re}') AS is_range,
    NOT regexp_matches(l, '{range_re}') AND regexp_matches(l, '{head_re}') AS is_head
  FROM tl WHERE NOT regexp_matches(l, '^[ \\t\\r]*$')
),
tl3 AS (
  SELECT *, last_value(CASE WHEN is_head THEN line_no END IGNORE NULLS) OVER (
    PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS head_no
  FROM tl2 WHERE is_range OR is_head
),
ranges AS (
  SELECT r.file_name, r.line_no AS range_order,
    TRY_CAST(regexp_extract(h.l, '{head_re}', 1) AS INTEGER) AS ff49,
    regexp_extract(h.l, '{head_re}', 2) AS ff49_abbr,
    regexp_replace(regexp_replace(regexp_extract(h.l, '{head_re}', 3), '^[ \\t\\r]+', ''), '[ \\t\\r]+$', '')
      AS ff49_desc,
    CAST(regexp_extract(r.l, '{range_re}', 1) AS INTEGER) AS sic_lo,
    CAST(regexp_extract(r.l, '{range_re}', 2) AS INTEGER) AS sic_hi
  FROM tl3 r LEFT JOIN tl3 h ON h.file_name = r.file_name AND h.line_no = r.head_no
  WHERE r.is_range
),
codes AS (
  SELECT file_name, range_order, ff49, ff49_abbr, ff49_desc,
         unnest(generate_series(least(sic_lo, sic_hi), greatest(sic_lo, sic_hi))) AS sic
  FROM ranges
),
lookup AS (
  SELECT sic,
    coalesce(ff49, 49) AS ff49,
    CASE WHEN ff49 IS NULL THEN 'Other' ELSE ff49_abbr END AS ff49_abbr,
    CASE WHEN ff49 IS NULL THEN 'Almost Nothing' ELSE ff49_desc END AS ff49_desc
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name, sic ORDER BY range_order) AS rn FROM codes)
  WHERE rn = 1
)"""


def _firm_ctes(file_name: str) -> str:
    return ",".join([
        _STATEMENTS_CTE, _LINKS_CTE, _PENSION_CTE, _DIVIDENDS_CTE, _PRICES_CTE, _LINKED_CTE,
        _CANDIDATES_CTE, _BASE_CTE, _BLOCKS_CTE, _LAGS_CTE, _RATIOS_CTE, _taxonomy_ctes(file_name),
    ]) + """,
classified AS (
  SELECT a.*,
    CASE WHEN a.sich_d IS NOT NULL OR a.siccd_d IS NOT NULL
         THEN coalesce(k.ff49, 49) END AS ff49,
    CASE WHEN a.sich_d IS NOT NULL OR a.siccd_d IS NOT NULL
         THEN coalesce(k.ff49_abbr, 'Other') END AS ff49_abbr,
    CASE WHEN a.sich_d IS NOT NULL OR a.siccd_d IS NOT NULL
         THEN coalesce(k.ff49_desc, 'Almost Nothing') END AS ff49_desc
  FROM (SELECT *,
          CASE WHEN sich <> 0 THEN CAST(sich AS DOUBLE) END AS sich_d,
          CASE WHEN siccd <> 0 THEN CAST(siccd AS DOUBLE) END AS siccd_d
        FROM rat) a
  LEFT JOIN lookup k ON k.sic = CAST(coalesce(a.sich_d, a.siccd_d) AS INTEGER)
),
firm AS (
  SELECT gvkey, lpermno AS permno, datadate, fyear, sich_d AS sich, siccd_d AS siccd,
         ff49, ff49_abbr, ff49_desc,
         """ + ", ".join(f"r_{r} AS {r}" for r in RATIO_NAMES) + """
  FROM classified
)"""


def _firm_panel_sql(file_name: str) -> str:
    return "WITH" + _firm_ctes(file_name) + "\nSELECT * FROM firm ORDER BY gvkey, datadate"


def _industry_sql(file_name: str, agg: str) -> str:
    fn = "median" if agg == "median" else "avg"
    cols = ", ".join(f"{_finite(f'{fn}({r})')} AS {r}" for r in RATIO_NAMES)
    return (
        "WITH" + _firm_ctes(file_name)
        + f"\nSELECT fyear, ff49, ff49_abbr, ff49_desc, {cols}\nFROM firm"
        + f"\nWHERE ff49 IS NOT NULL AND fyear BETWEEN {BEG_YR} AND {END_YR}"
        + "\nGROUP BY fyear, ff49, ff49_abbr, ff49_desc ORDER BY fyear, ff49"
    )


STANDARD_STATEMENTS_SQL = "WITH" + _STATEMENTS_CTE + "\nSELECT * FROM stmts"

COMMON_STOCK_PRICES_SQL = "WITH" + _PRICES_CTE + "\nSELECT * FROM prices"

PRIMARY_LINKS_SQL = "WITH" + _LINKS_CTE + "\nSELECT * FROM links"

PENSION_ASSETS_SQL = "WITH" + _PENSION_CTE + "\nSELECT * FROM pens"

USD_DIVIDEND_RATES_SQL = "WITH" + _DIVIDENDS_CTE + "\nSELECT * FROM divs ORDER BY gvkey, datadate"

LINKED_STATEMENTS_SQL = (
    "WITH" + ",".join([_STATEMENTS_CTE, _LINKS_CTE, _LINKED_CTE])
    + "\nSELECT gvkey, datadate, fyear, lpermno, linkdt, linkenddt FROM linked"
)

FIRM_PERIOD_BASE_SQL = (
    "WITH" + ",".join([_STATEMENTS_CTE, _LINKS_CTE, _PENSION_CTE, _DIVIDENDS_CTE, _PRICES_CTE,
                       _LINKED_CTE, _CANDIDATES_CTE, _BASE_CTE])
    + "\nSELECT * FROM base ORDER BY gvkey, datadate"
)

TAXONOMY_PARSE_SQL = (
    "WITH" + _taxonomy_ctes(None)
    + "\nSELECT file_name, range_order, ff49, ff49_abbr, ff49_desc, sic_lo, sic_hi FROM ranges"
    + " ORDER BY file_name, range_order"
)

SIC_CODE_LOOKUP_SQL = "WITH" + _taxonomy_ctes("codes49.txt") + "\nSELECT * FROM lookup ORDER BY sic"

FIRM_RATIO_PANEL_SQL = _firm_panel_sql("codes49.txt")
CUSTOM_TAXONOMY_FIRM_PANEL_SQL = _firm_panel_sql("codes12.txt")
INDUSTRY_MEDIAN_PANEL_SQL = _industry_sql("codes49.txt", "median")
INDUSTRY_MEAN_PANEL_SQL = _industry_sql("codes49.txt", "mean")
CUSTOM_TAXONOMY_INDUSTRY_PANEL_SQL = _industry_sql("codes12.txt", "mean")

_FIRM_WITH = "WITH" + _firm_ctes("codes49.txt")

FIRM_INDUSTRY_ASSIGNMENT_SQL = (
    _FIRM_WITH + "\nSELECT gvkey, datadate, sich, siccd, ff49, ff49_abbr, ff49_desc FROM firm"
    " ORDER BY gvkey, datadate"
)

_RATIO_BODY = "WITH" + ",".join([
    _STATEMENTS_CTE, _LINKS_CTE, _PENSION_CTE, _DIVIDENDS_CTE, _PRICES_CTE, _LINKED_CTE,
    _CANDIDATES_CTE, _BASE_CTE, _BLOCKS_CTE, _LAGS_CTE, _RATIOS_CTE,
])


def _ratio_family_sql(names: list[str]) -> str:
    cols = ", ".join(f"r_{n} AS {n}" for n in names)
    return _RATIO_BODY + f"\nSELECT gvkey, datadate, {cols} FROM rat ORDER BY gvkey, datadate"


BOOK_EQUITY_COMPONENTS_SQL = _RATIO_BODY + "\nSELECT gvkey, datadate, se, bv_raw, bv FROM rat ORDER BY gvkey, datadate"
MARKET_VALUES_SQL = (
    _RATIO_BODY + "\nSELECT gvkey, datadate, adjprc, mcap, mcap_fye FROM rat ORDER BY gvkey, datadate"
)
FISCAL_GAPS_SQL = (
    _RATIO_BODY + "\nSELECT gvkey, datadate, fyear, prev_fyear, gap FROM rat ORDER BY gvkey, datadate"
)
WORKING_CAPITAL_CHANGES_SQL = (
    _RATIO_BODY + "\nSELECT gvkey, datadate, nwc, prev_nwc, oper_cf FROM rat ORDER BY gvkey, datadate"
)
TWO_PERIOD_AVERAGES_SQL = (
    _RATIO_BODY + "\nSELECT gvkey, datadate, "
    + ", ".join(f"avg_{b}" for b in _AVERAGED) + " FROM rat ORDER BY gvkey, datadate"
)
VALUATION_RATIOS_SQL = _ratio_family_sql(["eps_exi", "eps_inci", "mcap", "ep", "pe", "ps", "bm", "dvy", "dpr"])
PROFITABILITY_RATIOS_SQL = _ratio_family_sql(["gpm", "opmad", "ptpm", "npm", "cfm", "roe", "roa", "ros"])
ACTIVITY_RATIOS_SQL = _ratio_family_sql(["rect_turn", "pay_turn", "inv_turn", "nwc_turn", "at_turn", "cash_turn"])
LEVERAGE_RATIOS_SQL = _ratio_family_sql(["der", "der1", "der2", "der3", "intcov", "rds"])
LIQUIDITY_RATIOS_SQL = _ratio_family_sql(["curr_ratio", "quick_ratio", "cashr", "invtonwc"])

_ = PUBLISHED_OVERLAP_RATIOS

# Streaming ingests: the final table over every landed row.
PRICE_STREAM_INGEST_SQL = "WITH" + _PRICES_CTE + "\nSELECT DISTINCT * FROM prices"
DIVIDEND_RATE_STREAM_SQL = USD_DIVIDEND_RATES_SQL
PUBLISHED_RATIO_STREAM_INGEST_SQL = (
    "SELECT DISTINCT CAST(permno AS BIGINT) AS permno, public_date, "
    + ", ".join(f"{_nn(c)} AS {c}" for c in ["bm", "gpm", "ptpm", "npm", "cfm", "curr_ratio", "quick_ratio", "ps"])
    + " FROM published_ratios"
)


def _size_class_sql(classes: int = 3) -> str:
    bounds = ", ".join(f"quantile_cont(mcap, {k}.0 / {classes}) AS b{k}" for k in range(1, classes))
    above = " + ".join(f"CASE WHEN r.mcap > b.b{k} THEN 1 ELSE 0 END" for k in range(1, classes))
    meds = ", ".join(f"{_finite(f'median({r})')} AS {r}" for r in RATIO_NAMES)
    return (
        "WITH" + _firm_ctes("codes49.txt") + f""",
rows AS (
  SELECT * FROM firm
  WHERE ff49 IS NOT NULL AND fyear BETWEEN {BEG_YR} AND {END_YR} AND isfinite(mcap)
),
bounds AS (SELECT fyear, {bounds} FROM rows GROUP BY fyear),
sized AS (
  SELECT r.*, 1 + {above} AS size_class FROM rows r JOIN bounds b ON b.fyear = r.fyear
)
SELECT fyear, size_class, ff49, ff49_abbr, ff49_desc, count(*) AS n_firms, {meds}
FROM sized
GROUP BY fyear, size_class, ff49, ff49_abbr, ff49_desc
ORDER BY fyear, size_class, ff49"""
    )


def _winsorized_sql(lower: float = 0.01, upper: float = 0.99) -> str:
    def fin(r: str) -> str:
        return f"CASE WHEN isfinite({r}) THEN {r} END"

    bounds = ", ".join(
        f"quantile_cont({fin(r)}, {lower}) AS lo_{r}, quantile_cont({fin(r)}, {upper}) AS hi_{r}"
        for r in RATIO_NAMES)
    clipped = ", ".join(
        f"CASE WHEN r.{r} < b.lo_{r} THEN b.lo_{r} WHEN r.{r} > b.hi_{r} THEN b.hi_{r} ELSE r.{r} END AS {r}"
        for r in RATIO_NAMES)
    means = ", ".join(f"{_finite(f'avg({r})')} AS {r}" for r in RATIO_NAMES)
    return (
        "WITH" + _firm_ctes("codes49.txt") + f""",
rows AS (SELECT * FROM firm WHERE ff49 IS NOT NULL AND fyear BETWEEN {BEG_YR} AND {END_YR}),
bounds AS (SELECT fyear, {bounds} FROM rows GROUP BY fyear),
clipped AS (
  SELECT r.fyear, r.ff49, r.ff49_abbr, r.ff49_desc, {clipped}
  FROM rows r JOIN bounds b ON b.fyear = r.fyear
)
SELECT fyear, ff49, ff49_abbr, ff49_desc, {means}
FROM clipped
GROUP BY fyear, ff49, ff49_abbr, ff49_desc
ORDER BY fyear, ff49"""
    )


# Industry-year medians within market-value terciles of each fiscal year.
INDUSTRY_PANEL_BY_SIZE_CLASS_SQL = _size_class_sql(3)
# Industry-year means of ratios clipped at their 1st and 99th percentile per year.
RATIO_WINSORIZED_PANEL_SQL = _winsorized_sql(0.01, 0.99)


def _industry_adjusted_sql() -> str:
    meds = ", ".join(f"{_finite(f'median({r})')} AS m_{r}" for r in RATIO_NAMES)
    diffs = ", ".join(f"f.{r} - m.m_{r} AS {r}" for r in RATIO_NAMES)
    return (
        "WITH" + _firm_ctes("codes49.txt") + f""",
rows AS (SELECT * FROM firm WHERE ff49 IS NOT NULL AND fyear BETWEEN {BEG_YR} AND {END_YR}),
meds AS (SELECT fyear, ff49, ff49_abbr, ff49_desc, {meds} FROM rows GROUP BY fyear, ff49, ff49_abbr, ff49_desc)
SELECT f.gvkey, f.permno, f.datadate, f.fyear, f.ff49, f.ff49_abbr, f.ff49_desc, {diffs}
FROM rows f JOIN meds m
  ON m.fyear = f.fyear AND m.ff49 = f.ff49 AND m.ff49_abbr = f.ff49_abbr AND m.ff49_desc = f.ff49_desc
ORDER BY f.gvkey, f.datadate"""
    )


# Firm-year ratios minus the industry-year median of the same ratio.
INDUSTRY_ADJUSTED_RATIOS_SQL = _industry_adjusted_sql()
