"""What others of a group are worth: medians without one's own values, and what follows from them.

* `medians_of_others`: for every owner in a group, the exact median of all values
  that belong to others.
* `comparable_valuation`: stocks valued at the price multiples of their industry.
* `ratio_estimates`: likely values of missing ratios, from the report's other
  ratios or else from all other reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.constants import RATIO_NAMES
from finpanel.functions.arithmetic import finite_or_null, ratio_divide
from finpanel.functions.arithmetic import ratio_divide_sql as div
from finpanel.operators.aggregation import to_long
from finpanel.operators.ranks import null_safe_join, ranked_values


def medians_of_others(rows: DataFrame, keys: list[str], owner: str, value: str) -> DataFrame:
    """keys, owner and `median`, over the group's values of all other owners; one row per group and owner.

    NULL values don't count; without any other value the median is NULL.  An even
    number takes the mean of the two middle values.  Leaving out one owner's m
    values moves the middle by at most m places, so each group keeps only as many
    values around its middle as its largest owner has.  An owner's values in a
    group are gathered in one row and must be few.
    """
    own = rows.groupBy(*keys, owner).agg(F.array_sort(F.collect_list(value)).alias("_own"))
    most = own.groupBy(*keys).agg(F.max(F.size("_own")).alias("_most"))
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(value).alias("_n"))
    ranked = null_safe_join(ranked_values(counted, keys, value, "_n"), most, keys)
    up_to = F.col("smaller") + F.col("_n")
    near = (2 * up_to >= F.col("total") - F.col("_most")) & (2 * F.col("smaller") <= F.col("total") + F.col("_most"))
    middle = ranked.where(near).groupBy(*keys).agg(
        F.max("total").alias("_total"),
        F.array_sort(F.collect_list(F.struct(F.col(value).alias("value"), up_to.alias("up_to")))).alias("_middle"))

    def at(place: Column) -> Column:
        """The value at a place (from 0) among those of the others."""
        def reaches(v: Column) -> Column:
            return v["up_to"] - F.size(F.filter("_own", lambda o: o <= v["value"])) > place
        return F.array_min(F.transform(F.filter("_middle", reaches), lambda v: v["value"]))

    others = F.col("_total") - F.size("_own")
    median = F.when(others > 0, (at(F.floor((others - 1) / 2)) + at(F.floor(others / 2))) / 2)
    return null_safe_join(own, middle, keys, "left").select(*keys, owner, median.alias("median"))


def comparable_valuation(monthly: DataFrame) -> DataFrame:
    """Every stock's market value beside what its industry's multiples of earnings, sales and book equity imply.

    `monthly` is the monthly panel with the report's `sale` and `bv`.  Peers are all
    stocks of other companies in the same month and industry.  A multiple counts
    if it is finite and above 0.  `value` is the mean of the values found.
    """
    size = F.abs("mcap")
    usable = F.col("ff49").isNotNull() & (size > 0) & (size < float("inf"))
    multiples = {"pe": F.col("pe"), "ps": ratio_divide(size, F.col("sale")), "pb": ratio_divide(size, F.col("bv"))}
    rows = monthly.where(usable).select("permno", "month", "gvkey", "ff49", size.alias("size"), *[
        F.when((m > 0) & (m < float("inf")), m).alias(name) for name, m in multiples.items()])
    group = ["month", "ff49"]
    long = to_long(rows.select(*group, "gvkey", *multiples), [*group, "gvkey"], list(multiples), "multiple", "own")
    peers = medians_of_others(long, [*group, "multiple"], "gvkey", "own").groupBy(*group, "gvkey").agg(
        *[F.max(F.when(F.col("multiple") == m, F.col("median"))).alias(f"peer_{m}") for m in multiples])
    values = rows.join(peers, [*group, "gvkey"]).withColumns(
        {f"value_{m}": F.col("size") * F.col(f"peer_{m}") / F.col(m) for m in multiples})
    found = F.array_compact(F.array(*[f"value_{m}" for m in multiples]))
    mean = F.try_divide(F.aggregate(found, F.lit(0.0), lambda a, v: a + v), F.size(found))
    return values.withColumn("value", mean).select(
        "permno", "month", "gvkey", "ff49", "size", *[f"value_{m}" for m in multiples], "value",
        F.try_divide("size", "value").alias("price_to_value"))


# What a ratio is, or nearly is, by the other ratios of the same report, and how far the result is drawn
# to the median of all others: not at all where the relation holds exactly or closely.
RELATIONS = {
    "eps_exi": ("`eps_inci`", 0.0),
    "eps_inci": ("`eps_exi`", 0.0),
    "ep": (div("1.0D", "pe"), 0.0),
    "pe": (div("1.0D", "ep"), 0.0),
    "ps": (div("npm", "ep"), 0.5),
    "ptpm": ("`npm`", 0.0),
    "npm": ("`ros`", 0.0),
    "ros": ("`npm`", 0.0),
    "opmad": ("`ptpm`", 0.0),
    "cfm": ("`ptpm`", 0.25),
    "roa": ("`ros` * `at_turn`", 0.0),
    "at_turn": (div("roa", "ros"), 0.5),
    "roe": (div("npm", "`ps` * `bm`"), 0.5),
    "nwc_turn": (div("der3", "`der` * `ps`"), 0.0),
    "inv_turn": (div("der3", "`der` * `ps` * `invtonwc`"), 0.5),
    "cash_turn": (div("`der3` * (`curr_ratio` - 1)", "`der` * `ps` * `cashr`"), 0.25),
    "cashr": (div("`der3` * (`curr_ratio` - 1)", "`der` * `ps` * `cash_turn`"), 0.25),
    "der": ("`der1`", 0.0),
    "der1": ("`der`", 0.0),
    "der2": (div("der", "bm"), 0.5),
    "der3": ("`der` * `ps` * `nwc_turn`", 0.5),
    "bm": (div("der", "der2"), 0.5),
    "curr_ratio": (div("`invtonwc` - `quick_ratio`", "`invtonwc` - 1"), 0.0),
    "quick_ratio": ("`curr_ratio` - `invtonwc` * (`curr_ratio` - 1)", 0.0),
    "invtonwc": (div("`curr_ratio` - `quick_ratio`", "`curr_ratio` - 1"), 0.0),
}


def ratio_estimates(firm: DataFrame) -> DataFrame:
    """Every ratio of every company-year with a likely value, judged without the value itself.

    The estimate follows from the row's other ratios where RELATIONS has a
    relation and it gives a finite result, otherwise it is the median of all
    other rows.  It is NULL only if neither exists.
    """
    row, nothing = F.struct("gvkey", "datadate"), F.lit(None).cast("double")

    def related(ratio: str) -> Column:
        return finite_or_null(F.expr(RELATIONS[ratio][0])) if ratio in RELATIONS else nothing

    rows = firm.select("gvkey", "datadate", row.alias("row"), F.inline(F.array(*[
        F.struct(F.lit(r).alias("ratio"), F.col(r).alias("value"), finite_or_null(r).alias("finite"), related(r).alias("related"),
                 F.lit(RELATIONS.get(r, ("", 1.0))[1]).alias("drawn")) for r in RATIO_NAMES])))
    others = medians_of_others(rows, ["ratio"], "row", "finite")
    estimate = F.col("related") + F.col("drawn") * (F.coalesce("median", "related") - F.col("related"))
    return rows.join(others, ["ratio", "row"]).select(
        "gvkey", "datadate", "ratio", "value", F.coalesce(finite_or_null(estimate), "median").alias("estimate"))
