"""DuckDB reference SQL for the jobs over monthly returns, used by the tests as an oracle.

Each constant is one standalone query over views named after the input tables,
written from the definitions and independently of the Spark code.
"""

from __future__ import annotations

from finpanel.constants import PUBLISHED_OVERLAP_RATIOS, RATIO_NAMES
from finpanel.plans.reference_sql import BEG_YR, END_YR, _div, _firm_ctes, _nn

_BY_PRICE = {
    "mcap": "m.mthprc * m.shrout / 1000.0",
    "ep": _div("r.r_eps_exi", "m.price"),
    "pe": _div("m.price", "r.r_eps_exi"),
    "ps": _div("m.mthprc * m.shrout / 1000.0", "r.sale"),
    "dvy": _div("r.dvrate", "m.price"),
    "der": _div("r.dltt", "m.mthprc * m.shrout / 1000.0"),
    "der1": _div("r.dltt + r.dlc", "m.mthprc * m.shrout / 1000.0"),
}

_MONTHLY_CTES = "WITH" + _firm_ctes("codes49.txt") + f""",
stock_months AS (
  SELECT *, {_div('abs(mthprc)', 'mthcumfacpr')} AS price FROM (
    SELECT *, last_day(mthcaldt) AS month, row_number() OVER (
      PARTITION BY permno, last_day(mthcaldt)
      ORDER BY mthcaldt, mthprc NULLS LAST, shrout NULLS LAST, mthcumfacpr NULLS LAST, siccd NULLS LAST,
               ret NULLS LAST) AS nth
    FROM (
      SELECT permno, mthcaldt, {_nn('mthprc')} AS mthprc, {_nn('shrout')} AS shrout,
             {_nn('mthcumfacpr')} AS mthcumfacpr, siccd, {_nn('mthret')} AS ret
      FROM security_month
      WHERE sharetype = 'NS' AND securitytype = 'EQTY' AND securitysubtype = 'COM' AND usincflg = 'Y'
        AND issuertype IN ('ACOR', 'CORP')
        AND mthcaldt BETWEEN DATE '{BEG_YR - 1}-01-01' AND DATE '{END_YR + 1}-12-31'))
  WHERE nth = 1
),
known AS (
  SELECT m.permno, m.month, m.ret, r.gvkey, r.datadate, r.ff49,
    {", ".join(f"{_BY_PRICE.get(r, f'r.r_{r}')} AS {r}" for r in RATIO_NAMES)},
    r.sale, r.bv,
    row_number() OVER (PARTITION BY m.permno, m.month
      ORDER BY r.public_date DESC NULLS LAST, r.datadate DESC NULLS LAST, r.gvkey) AS nth
  FROM stock_months m LEFT JOIN classified r ON r.lpermno = m.permno AND r.public_date <= m.month
),
monthly AS MATERIALIZED (SELECT * EXCLUDE nth FROM known WHERE nth = 1),
with_before AS (
  SELECT m.*, abs(b.mcap) AS weight, b.ff49 AS industry
  FROM monthly m LEFT JOIN monthly b ON b.permno = m.permno AND b.month = last_day(m.month - INTERVAL 1 MONTH)
)"""

_PANEL_COLUMNS = ", ".join(["permno", "month", "ret", "gvkey", "datadate", "ff49", *RATIO_NAMES])

# The ratios that an investor could know of each stock at each month's end.
MONTHLY_RATIO_PANEL_SQL = _MONTHLY_CTES + f"\nSELECT {_PANEL_COLUMNS} FROM monthly"

_FACTOR_CTES = _MONTHLY_CTES + """,
june AS (
  SELECT permno, year(month) AS year,
    rank() OVER (PARTITION BY month ORDER BY abs(mcap)) - 1 AS smaller,
    rank() OVER (PARTITION BY month ORDER BY bm) - 1 AS lower,
    count(*) OVER (PARTITION BY month) AS n
  FROM monthly WHERE month(month) = 6 AND abs(mcap) > 0 AND bm > 0 AND NOT isinf(bm)
),
held AS (
  SELECT w.month, w.ret, w.weight, 2 * j.smaller < j.n AS small,
    CASE WHEN 10 * j.lower < 3 * j.n THEN 'low' WHEN 10 * j.lower >= 7 * j.n THEN 'high' ELSE 'middle' END AS bm_group,
    j.n IS NOT NULL AS grouped
  FROM with_before w LEFT JOIN june j
    ON j.permno = w.permno AND j.year = year(w.month) - CASE WHEN month(w.month) <= 6 THEN 1 ELSE 0 END
  WHERE w.ret IS NOT NULL AND w.weight > 0
),
six AS (
  SELECT month, small, bm_group, sum(ret * weight) / sum(weight) AS ret
  FROM held WHERE grouped GROUP BY month, small, bm_group
),
market AS (SELECT month, sum(ret * weight) / sum(weight) AS mkt, count(*) AS n_stocks FROM held GROUP BY month),
factors AS MATERIALIZED (
  SELECT a.month, k.mkt,
    (SELECT CASE WHEN count(*) = 6 THEN sum(CASE WHEN small THEN ret ELSE -ret END) / 3 END
     FROM six s WHERE s.month = a.month) AS smb,
    (SELECT CASE WHEN count(*) = 4 THEN sum(CASE WHEN bm_group = 'high' THEN ret ELSE -ret END) / 2 END
     FROM six s WHERE s.month = a.month AND bm_group <> 'middle') AS hml,
    coalesce(k.n_stocks, 0) AS n_stocks
  FROM (SELECT DISTINCT month FROM monthly) a LEFT JOIN market k ON k.month = a.month
)"""

# Market, size and value factor returns of every month.
SIZE_VALUE_FACTORS_SQL = _FACTOR_CTES + "\nSELECT * FROM factors"

# Returns of five portfolios sorted on each ratio of the month before.
RATIO_PORTFOLIO_RETURNS_SQL = _MONTHLY_CTES + f""",
long AS (
  UNPIVOT (SELECT permno, month, mcap AS size, {", ".join(RATIO_NAMES)} FROM monthly)
  ON {", ".join(RATIO_NAMES)} INTO NAME ratio VALUE value
),
sorted AS (
  SELECT *, CAST(1 + floor(5 * (rank() OVER g - 1) / count(*) OVER (PARTITION BY month, ratio)) AS INTEGER) AS portfolio
  FROM long WINDOW g AS (PARTITION BY month, ratio ORDER BY value)
)
SELECT m.month, s.ratio, s.portfolio, count(*) AS n_stocks, avg(m.ret) AS ew_ret,
  sum(CASE WHEN abs(s.size) > 0 THEN m.ret * abs(s.size) END) / sum(CASE WHEN abs(s.size) > 0 THEN abs(s.size) END) AS vw_ret
FROM sorted s JOIN monthly m ON m.permno = s.permno AND last_day(m.month - INTERVAL 1 MONTH) = s.month
WHERE m.ret IS NOT NULL
GROUP BY m.month, s.ratio, s.portfolio"""

# Returns of every industry beside the factors, from which its exposures follow.
INDUSTRY_RETURNS_SQL = _FACTOR_CTES + """
SELECT w.industry AS ff49, w.month, sum(w.ret * w.weight) / sum(w.weight) AS ret,
  any_value(f.mkt) AS mkt, any_value(f.smb) AS smb, any_value(f.hml) AS hml
FROM with_before w JOIN factors f ON f.month = w.month
WHERE w.ret IS NOT NULL AND w.weight > 0 AND w.industry IS NOT NULL
GROUP BY w.industry, w.month"""

# Agreement of the eight shared ratios with the published ones.
PUBLISHED_RATIO_AGREEMENT_SQL = _MONTHLY_CTES + f""",
published AS (
  SELECT DISTINCT permno, public_date, {", ".join(f"{_nn(r)} AS {r}" for r in PUBLISHED_OVERLAP_RATIOS)}
  FROM published_ratios
),
pairs AS (
  {" UNION ALL ".join(
      f"SELECT {i} AS place, '{r}' AS ratio, m.{r} AS own, p.{r} AS other FROM monthly m "
      f"JOIN published p ON p.permno = m.permno AND last_day(p.public_date) = m.month"
      for i, r in enumerate(PUBLISHED_OVERLAP_RATIOS))}
),
usable AS (SELECT * FROM pairs WHERE isfinite(own) AND isfinite(other)),
ratios AS (SELECT unnest({PUBLISHED_OVERLAP_RATIOS}) AS ratio)
SELECT r.ratio, count(u.own) AS n_pairs,
  CASE WHEN min(own) < max(own) AND min(other) < max(other) THEN corr(own, other) END AS correlation,
  median(own - other) AS median_diff, median(abs(own - other)) AS median_abs_diff
FROM ratios r LEFT JOIN usable u ON u.ratio = r.ratio GROUP BY r.ratio"""
