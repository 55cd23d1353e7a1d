"""What moves a stock's return: its factor exposures, its ratios, and surprises in its reports.

All take the monthly panel and the factor returns (see `monthly` and `returns`),
which they read more than once: pass saved ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.arithmetic import finite_or_null, ratio_divide
from finpanel.functions.dates import publication_date
from finpanel.operators.aggregation import to_long
from finpanel.operators.monthly import with_month_before
from finpanel.operators.quantiles import exact_quantiles
from finpanel.operators.ranks import equal_share, ranked_values
from finpanel.operators.regression import moments, solved
from finpanel.operators.returns import FACTORS

# Variables that next month's returns are explained by, and what they are in the monthly panel.
PREMIA = {"size": F.abs, "bm": F.col, "roa": F.col, "at_turn": F.col, "der2": F.col, "curr_ratio": F.col}


def stock_exposures(monthly: DataFrame, factors: DataFrame, months: int = 60, least: int = 24) -> DataFrame:
    """Exposures to the factors, and own risk, of every stock and month over the `months` months that end with it.

    Only months with a finite return and all finite factors count, `n_months` of
    them.  With fewer than `least`, or if they don't determine the coefficients,
    all five values are NULL.  `idio_vol` is the standard error of the fit.
    """
    known = factors.select("month", *[finite_or_null(f).alias(f) for f in FACTORS])
    # The factors have one row a month.
    rows = monthly.select("permno", "month", finite_or_null("ret").alias("ret")).join(F.broadcast(known), "month", "left")
    number = F.year("month") * 12 + F.month("month")
    window = Window.partitionBy("permno").orderBy(number).rangeBetween(1 - months, 0)
    fitted = solved(rows.withColumns(moments("ret", FACTORS, window)), len(FACTORS))
    n = F.col("n_fit")
    risk = F.sqrt(F.try_divide(F.col("residual") * n, n - (len(FACTORS) + 1)))
    values = {"alpha": F.col("constant")} | {f"b_{f}": F.col(f"b{i}") for i, f in enumerate(FACTORS)} | {"idio_vol": risk}
    fits = (n >= least) & F.col("constant").isNotNull()
    return fitted.select("permno", "month", n.alias("n_months"), *[F.when(fits, v).alias(name) for name, v in values.items()])


def return_premia(monthly: DataFrame, least_stocks: int = 15) -> DataFrame:
    """What each variable earned when all are weighed together: means of monthly regressions on their ranks.

    A month's stocks have a finite return and all variables the month before.
    Each variable enters as the share of stocks with a smaller value, so outliers
    and infinite values don't dominate.  Months with fewer than `least_stocks`
    stocks, or that don't determine the coefficients, are left out.  One row for
    the constant and each variable.
    """
    names = list(PREMIA)
    before = {n: (kind("mcap") if n == "size" else kind(n)) for n, kind in PREMIA.items()}
    rows = with_month_before(monthly.withColumn("ret", finite_or_null("ret")), **before)
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ("ret", *names)])
    long = to_long(rows.where(whole).select("permno", "month", "ret", *names), ["permno", "month", "ret"], names, "variable")
    group = ["month", "variable"]
    ranked = ranked_values(long.groupBy(*group, "value").agg(F.count("value").alias("n")), group, "value", "n")
    shares = long.join(ranked.select(*group, "value", (F.col("smaller") / F.col("total")).alias("share")), [*group, "value"])
    wide = shares.groupBy("permno", "month").agg(F.first("ret").alias("ret"), *[
        F.max(F.when(F.col("variable") == n, F.col("share"))).alias(n) for n in names])
    fitted = wide.groupBy("month").agg(*[c.alias(n) for n, c in moments("ret", names).items()])
    months = solved(fitted, len(names))
    # Conditions inside the aggregates: as a filter, the optimizer would move one below all steps of the solution.
    fits = (F.col("n_fit") >= least_stocks) & F.col("constant").isNotNull()
    coefficients = {name: F.when(fits, F.col(c)) for name, c in zip(
        ["constant", *names], ["constant", *[f"b{i}" for i in range(len(names))]])}
    totals = months.agg(F.count_if(fits).alias("n_months"), F.array(*[
        F.struct(F.lit(name).alias("variable"), F.avg(c).alias("premium"), F.stddev_samp(c).alias("spread"))
        for name, c in coefficients.items()]).alias("all"))
    return totals.select("n_months", F.inline("all")).select(
        "variable", "n_months", "premium",
        F.try_divide(F.col("premium") * F.sqrt("n_months"), F.col("spread")).alias("t_stat"))


def surprise_drift(reports: DataFrame, monthly: DataFrame, factors: DataFrame, groups: int = 5, months: int = 12) -> DataFrame:
    """Returns above the market's in the months after annual reports, by how much earnings surprised.

    `reports` is the firm panel with `adjprc` and `gap`.  A surprise is the change
    of earnings per share since the report of the year before, over the price at
    publication.  Reports are grouped by it within their fiscal year; equal ones
    share a group.  `cum_excess` adds up the group's means so far.
    """
    company = Window.partitionBy("gvkey").orderBy("datadate")
    change = F.col("eps_exi") - F.lag("eps_exi").over(company)
    surprised = reports.select("permno", "fyear", "datadate", "gap", finite_or_null(ratio_divide(change, F.col("adjprc"))).alias("surprise")).where(
        "gap = 1 AND permno IS NOT NULL AND surprise IS NOT NULL")
    counted = surprised.groupBy("fyear", "surprise").agg(F.count(F.lit(1)).alias("n"))
    grouped = ranked_values(counted, ["fyear"], "surprise", "n").select("fyear", "surprise", equal_share(groups).alias("surprise_group"))
    events = surprised.join(grouped, ["fyear", "surprise"]).select(
        "surprise_group", "permno", publication_date("datadate").alias("published"),
        F.explode(F.sequence(F.lit(1), F.lit(months))).alias("event_month"),
    ).withColumn("month", F.last_day(F.add_months("published", F.col("event_month"))))
    market = F.broadcast(factors.select("month", "mkt"))  # one row a month
    excess = events.join(monthly.select("permno", "month", "ret"), ["permno", "month"]).join(market, "month").withColumn(
        "excess", finite_or_null(F.col("ret") - F.col("mkt")))
    means = excess.where("excess IS NOT NULL").groupBy("surprise_group", "event_month").agg(
        F.count(F.lit(1)).alias("n_reports"), F.avg("excess").alias("mean_excess"))
    so_far = Window.partitionBy("surprise_group").orderBy("event_month").rowsBetween(Window.unboundedPreceding, 0)
    return means.withColumn("cum_excess", F.sum("mean_excess").over(so_far))


def ratio_fade(firm: DataFrame, ratios: list[str], groups: int = 5) -> DataFrame:
    """How values of companies grouped by a ratio develop in later years.

    Each fiscal year, companies are grouped by the ratio; equal values share a
    group and infinite ones count.  A row tells the exact median of a group's
    values `years_ahead` years later, all starting years together.  Of several
    reports in a fiscal year the earliest counts.
    """
    first = firm.groupBy("gvkey", "fyear").agg(F.min_by(F.struct(*ratios), "datadate").alias("row")).select("gvkey", "fyear", "row.*")
    long = to_long(first, ["gvkey", "fyear"], ratios).where("value IS NOT NULL")
    group = ["fyear", "ratio"]
    ranked = ranked_values(long.groupBy(*group, "value").agg(F.count("value").alias("n")), group, "value", "n")
    starts = long.join(ranked.select(*group, "value", equal_share(groups).alias("start_group")), [*group, "value"]).select(
        "gvkey", "ratio", F.col("fyear").alias("start"), "start_group")
    # A company has one row a year, so few of its rows meet.
    later = starts.join(long, ["gvkey", "ratio"]).where("fyear >= start").select(
        "ratio", "start_group", (F.col("fyear") - F.col("start")).alias("years_ahead"), "value")
    medians = exact_quantiles(later, ["ratio", "start_group", "years_ahead"], "value", [0.5])
    return medians.select("ratio", "start_group", "years_ahead", F.col("n").alias("n_values"),
                          finite_or_null("q0").alias("median_value"))
