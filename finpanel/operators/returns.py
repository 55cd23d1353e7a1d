"""What stocks return: factors, portfolios sorted on ratios, and industries' exposures.

All take the monthly panel (see `monthly`), which they read more than once: pass
a saved one.  Returns of a month are weighted by market values of the calendar
month before, so nothing known later enters them.  Monthly sums merge across
tasks; ranks within a month come from `ranks`, so a month may hold any number of
stocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.constants import RATIO_NAMES
from finpanel.functions.arithmetic import nan_to_null
from finpanel.operators.aggregation import to_long
from finpanel.operators.monthly import with_month_before
from finpanel.operators.ranks import class_bounds, ranked_values
from finpanel.operators.regression import moments, solved

FACTORS = ["mkt", "smb", "hml"]


def _weighted_mean(value: Column, weight: Column, counts: Column) -> Column:
    """Mean of `value` by `weight` over the rows where `counts` holds; NULL if there are none."""
    return nan_to_null(F.try_divide(F.sum(F.when(counts, value * weight)), F.sum(F.when(counts, weight))))


def june_bounds(monthly: DataFrame) -> DataFrame:
    """Per June (`year`) the largest small size, largest low and smallest high book-to-market.

    Of n stocks, one with k smaller sizes is small if 2k < n; one with k smaller
    book-to-markets is low if 10k < 3n and high if 10k >= 7n.
    """
    long = to_long(_june_stocks(monthly), ["year"], ["size", "bm"], "measure")
    counted = long.groupBy("year", "measure", "value").agg(F.count("value").alias("n"))
    ranked = ranked_values(counted, ["year", "measure"], "value", "n")
    k, n, of = F.col("smaller"), F.col("total"), F.col("measure")
    return ranked.groupBy("year").agg(
        F.max(F.when((of == "size") & (2 * k < n), F.col("value"))).alias("small_to"),
        F.max(F.when((of == "bm") & (10 * k < 3 * n), F.col("value"))).alias("low_to"),
        F.min(F.when((of == "bm") & (10 * k >= 7 * n), F.col("value"))).alias("high_from"),
    )


def _june_stocks(monthly: DataFrame) -> DataFrame:
    size, bm = F.abs("mcap"), F.col("bm")
    usable = (size > 0) & (bm > 0) & (bm < float("inf"))
    return monthly.where((F.month("month") == 6) & usable).select(
        "permno", F.year("month").alias("year"), size.alias("size"), "bm")


def size_value_factors(monthly: DataFrame) -> DataFrame:
    """Market, size and value factor returns of every month of the panel.

    Each June, stocks with a positive size and book-to-market are sorted into
    two size and three book-to-market groups, held from July to the next June.
    `smb` is the mean return of the small groups minus that of the big ones, `hml`
    that of the high minus the low ones; NULL if a needed group has no return.
    `mkt` is the return of all `n_stocks` stocks with a return and a positive size
    the month before.
    """
    bounds = june_bounds(monthly)  # one row a year
    groups = _june_stocks(monthly).join(F.broadcast(bounds), "year").select(
        "permno", "year",
        (F.col("size") <= F.col("small_to")).alias("small"),
        F.when(F.col("bm") <= F.col("low_to"), "low").when(F.col("bm") >= F.col("high_from"), "high")
        .otherwise("middle").alias("value_group"))
    rows = with_month_before(monthly.select("permno", "month", "ret", "mcap"), weight=F.abs("mcap"))
    formed = F.year("month") - F.when(F.month("month") <= 6, 1).otherwise(0)
    held = rows.withColumn("year", formed).join(groups, ["permno", "year"], "left")
    counts = F.col("ret").isNotNull() & (F.col("weight") > 0)

    def of(small: bool, value_group: str) -> str:
        return f"{'small' if small else 'big'}_{value_group}"

    cells = [(small, group) for small in (True, False) for group in ("low", "middle", "high")]
    means = held.groupBy("month").agg(
        _weighted_mean(F.col("ret"), F.col("weight"), counts).alias("mkt"),
        F.count_if(counts).alias("n_stocks"),
        *[_weighted_mean(F.col("ret"), F.col("weight"), counts & (F.col("small") == s) & (F.col("value_group") == g))
          .alias(of(s, g)) for s, g in cells])
    smb = sum((F.col(of(True, g)) - F.col(of(False, g)) for g in ("low", "middle", "high")), F.lit(0.0)) / 3
    hml = sum((F.col(of(s, "high")) - F.col(of(s, "low")) for s in (True, False)), F.lit(0.0)) / 2
    return means.select("month", "mkt", smb.alias("smb"), hml.alias("hml"), "n_stocks")


def next_month_returns(monthly: DataFrame, ratios: list[str] | None = None) -> DataFrame:
    """Per stock and `month` its `ret`, and of the month before its `weight` and the ratios, as `by_` and their names."""
    stocks = Window.partitionBy("permno").orderBy("month")
    to = F.last_day(F.add_months("month", 1))
    return monthly.withColumn("_next", F.lead(F.struct("month", "ret")).over(stocks)).select(
        to.alias("month"), F.when(F.col("_next.month") == to, F.col("_next.ret")).alias("ret"),
        F.abs("mcap").alias("weight"), *[F.col(r).alias(f"by_{r}") for r in ratios or RATIO_NAMES])


def ratio_portfolios(monthly: DataFrame, ratios: list[str] | None = None, portfolios: int = 5) -> DataFrame:
    """Next month's returns of portfolios sorted on each ratio, every month (see `sorted_portfolios`)."""
    return sorted_portfolios(next_month_returns(monthly, ratios), portfolios)


def sorted_portfolios(rows: DataFrame, portfolios: int = 5) -> DataFrame:
    """Returns of portfolios sorted on each ratio, every month, from `next_month_returns`: pass saved ones.

    Stocks are sorted by their ratio of the month before, whether or not they
    then have a return; equal values share a portfolio, and infinite ones count.
    A row needs at least one return.  `ew_ret` is the plain mean, `vw_ret` the mean
    weighted by the market value of the month before.
    """
    by = [c for c in rows.columns if c.startswith("by_")]
    long = rows.unpivot(["month", "ret", "weight"], by, "ratio", "value").where("value IS NOT NULL")
    group = ["month", "ratio"]
    bounds = class_bounds(long.select(*group, "value"), group, "value", portfolios)  # one row a month and ratio
    portfolio = sum(((F.col("value") > F.col(f"bound_{k}")).cast("int") for k in range(1, portfolios)), F.lit(1))
    weighs = F.col("ret").isNotNull() & (F.col("weight") > 0)
    grouped = long.join(F.broadcast(bounds), group).groupBy(*group, portfolio.alias("portfolio")).agg(
        F.count("ret").alias("n_stocks"), F.avg("ret").alias("ew_ret"),
        _weighted_mean(F.col("ret"), F.col("weight"), weighs).alias("vw_ret"))
    return grouped.where("n_stocks > 0").select(
        "month", F.substring("ratio", 4, 100).alias("ratio"), "portfolio", "n_stocks",
        nan_to_null(F.col("ew_ret")).alias("ew_ret"), "vw_ret")


def industry_cost_of_equity(monthly: DataFrame, factors: DataFrame) -> DataFrame:
    """Exposures of every industry's return to the factors, and the return they imply.

    An industry's return is that of its stocks by industry and size of the
    month before.  `exp_ret` is the sum of exposure times mean factor return; no
    riskless rate is subtracted.  Coefficients are NULL unless the months with
    all four series determine them.
    """
    rows = with_month_before(monthly.select("permno", "month", "ret", "ff49", "mcap"), industry="ff49",
                             weight=F.abs("mcap"))
    counts = F.col("ret").isNotNull() & F.col("industry").isNotNull() & (F.col("weight") > 0)
    returns = rows.where(counts).groupBy(F.col("industry").alias("ff49"), "month").agg(
        _weighted_mean(F.col("ret"), F.col("weight"), F.lit(True)).alias("ret"))
    # The factors have one row a month.
    fitted = returns.join(F.broadcast(factors), "month", "left").groupBy("ff49").agg(
        *[c.alias(n) for n, c in moments("ret", FACTORS).items()])
    means = factors.agg(*[F.avg(f).alias(f) for f in FACTORS])
    lines = solved(fitted, len(FACTORS)).withColumn("_one", F.lit(1)).join(
        F.broadcast(means.withColumn("_one", F.lit(1))), "_one", "left")
    exposures = {f"b_{f}": F.col(f"b{i}") for i, f in enumerate(FACTORS)}
    expected = sum((F.col(f"b{i}") * F.col(f) for i, f in enumerate(FACTORS)), F.lit(0.0))
    return lines.select("ff49", F.col("n_fit").alias("n_months"), F.col("constant").alias("alpha"),
                        *[c.alias(n) for n, c in exposures.items()], expected.alias("exp_ret")).orderBy("ff49")
