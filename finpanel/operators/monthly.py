"""Monthly panel: what an investor could know about each stock at a month's end.

A stock's months and the reports of its company are merged in date order, and
each month takes the last report published by then.  A stock has at most one
row and one report a month, so the window over a stock stays small and no month
is paired with every report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.constants import PRICE_COLUMNS, RATIO_NAMES
from finpanel.functions.dates import publication_date
from finpanel.operators.linking import ordered_first
from finpanel.operators.ratios import BLOCK_SQL, RATIO_SQL

# Ratios that follow the month's price or market value, and the report items that they need.
PRICE_RATIOS = {r: RATIO_SQL[family][r] for family, names in
                {"valuation": ("ep", "pe", "ps", "dvy"), "leverage": ("der", "der1")}.items() for r in names}
REPORT_ITEMS = ("sale", "dvrate", "dltt", "dlc")
REPORT_KEYS = ("gvkey", "datadate", "ff49")


def stock_months(prices: DataFrame) -> DataFrame:
    """One row per stock and calendar month: of several, the first by date, price and the other columns."""
    dated = prices.where(F.col("permno").isNotNull()).withColumn("month", F.last_day("mthcaldt"))
    order = [c for c in PRICE_COLUMNS if c != "permno"] + ["mthret"]
    return ordered_first(dated, ["permno", "month"], order, [])


def latest_reports(reports: DataFrame, columns: list[str]) -> DataFrame:
    """`permno`, `month` of publication and `report`; of several a month the latest datadate, then the smallest gvkey."""
    first = F.min_by(F.struct(*columns), F.struct(-F.unix_date("datadate"), "gvkey"))
    return reports.where(F.col("permno").isNotNull()).groupBy(
        "permno", publication_date("datadate").alias("month")).agg(first.alias("report"))


def monthly_panel(prices: DataFrame, reports: DataFrame, items: tuple[str, ...] = ()) -> DataFrame:
    """One row per stock and month with its return, latest report and ratios.

    `prices` are screened common-stock rows with `mthret`, `reports` the firm
    panel with REPORT_ITEMS and `items`.  Reports do not expire.  The ratios of
    PRICE_RATIOS and `mcap` follow this month's price, the others are the
    report's.  A stock without a report yet has only its return and `mcap`.
    """
    kept = [r for r in RATIO_NAMES if r != "mcap" and r not in PRICE_RATIOS]
    columns = list(dict.fromkeys([*REPORT_KEYS, *kept, *REPORT_ITEMS, *items]))
    known = latest_reports(reports, columns)
    months = stock_months(prices)
    both = months.withColumn("priced", F.lit(True)).unionByName(
        known.withColumn("priced", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("permno").orderBy("month", "priced").rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("report", F.last("report", ignorenulls=True).over(so_far)).where("priced")
    rows = placed.select("permno", "month", F.col("mthret").alias("ret"), "mthprc", "shrout", "mthcumfacpr", "report.*")
    valued = rows.withColumns({c: F.expr(BLOCK_SQL[c]) for c in ("adjprc", "mcap")})
    priced = valued.withColumns({r: F.expr(sql) for r, sql in PRICE_RATIOS.items()})
    return priced.select("permno", "month", "ret", *REPORT_KEYS, *RATIO_NAMES, *items)


def month_before(month: str = "month") -> Column:
    """Last day of the calendar month before."""
    return F.last_day(F.add_months(F.col(month), -1))


def with_month_before(monthly: DataFrame, **columns: str | Column) -> DataFrame:
    """Adds values of the stock's row in the calendar month before; NULL without such a row."""
    earlier = F.lag(F.struct("month", *[(F.col(c) if isinstance(c, str) else c).alias(n) for n, c in columns.items()]))
    rows = monthly.withColumn("_before", earlier.over(Window.partitionBy("permno").orderBy("month")))
    follows = F.col("_before.month") == month_before()
    return rows.withColumns({n: F.when(follows, F.col(f"_before.{n}")) for n in columns}).drop("_before")
