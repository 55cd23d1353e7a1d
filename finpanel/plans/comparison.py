"""Checks of the saved panels and comparisons with published ratios.

* run_summary / panel_shape: sizes of the two panels (a NULL counts as one
  value in distinct counts).
* security_slice / compare_with_published: one security's own ratios beside
  the outside service's on the same publication dates.
* published_on_matching_dates / published_differences: the same matching
  for every security of the panel at once, as semi-join and join on
  (permno, public_date).
* published_agreement: correlation and median differences over all
  securities and months.
* panel_revisions: what changed between two saved firm panels.

Default securities and year ranges are derived by one-row aggregates that
are joined back on an equality key, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.constants import PUBLISHED_OVERLAP_RATIOS, RATIO_NAMES
from finpanel.functions.arithmetic import finite_or_null
from finpanel.functions.dates import publication_date
from finpanel.operators.quantiles import exact_quantiles
from finpanel.operators.reports import distinct_with_nulls


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join a DataFrame to a one-row DataFrame (a broadcast of one row)."""
    return left.withColumn("_one", F.lit(1)).join(
        F.broadcast(right.withColumn("_one", F.lit(1))), on="_one"
    ).drop("_one")


def run_summary(firm: DataFrame, industry: DataFrame) -> DataFrame:
    """Two rows: rows, distinct entities (gvkey / ff49) and distinct fiscal years per panel."""
    f = firm.agg(
        F.lit("firm").alias("panel"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        distinct_with_nulls("gvkey").alias("n_entities"),
        distinct_with_nulls("fyear").alias("n_years"),
    )
    i = industry.agg(
        F.lit("industry").alias("panel"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        distinct_with_nulls("ff49").alias("n_entities"),
        distinct_with_nulls("fyear").alias("n_years"),
    )
    return f.unionByName(i)


def panel_shape(firm: DataFrame, industry: DataFrame) -> DataFrame:
    """One row: firm rows, distinct firms, fiscal-year range; industry rows, distinct industries."""
    f = firm.agg(
        F.count(F.lit(1)).cast("bigint").alias("firm_rows"),
        distinct_with_nulls("gvkey").alias("firms"),
        F.min("fyear").alias("min_fyear"),
        F.max("fyear").alias("max_fyear"),
    )
    i = industry.agg(
        F.count(F.lit(1)).cast("bigint").alias("industry_rows"),
        distinct_with_nulls("ff49").alias("industries"),
    )
    return _one_row_join(f, i).select(
        "firm_rows", "firms", "min_fyear", "max_fyear", "industry_rows", "industries"
    )


def security_slice(firm: DataFrame, permno: int | None = None, y1: int = 2020, y2: int = 2025) -> DataFrame:
    """One security's eight shared ratios for fiscal years y1..y2, with publication dates.

    Without `permno`, the smallest non-NULL permno of the panel.
    """
    rows = firm.where(F.col("fyear").between(y1, y2))
    if permno is None:
        pick = firm.agg(F.min("permno").alias("permno"))
        rows = rows.join(F.broadcast(pick), on="permno", how="left_semi")
    else:
        rows = rows.where(F.col("permno") == F.lit(permno))
    return rows.select(
        "permno", "fyear", "datadate", publication_date("datadate").alias("public_date"),
        *PUBLISHED_OVERLAP_RATIOS,
    )


def compare_with_published(firm: DataFrame, published: DataFrame, permno: int | None = None) -> DataFrame:
    """Own and published values of the eight shared ratios, stacked on matching dates.

    Without `permno`, the smallest permno present in both the panel and the
    published table.  Own rows cover the panel's full fiscal-year range.
    Ordered by public_date, then source ('ours' before 'published').
    """
    if permno is None:
        common = firm.select("permno").where(F.col("permno").isNotNull()).dropDuplicates().join(
            published.select("permno").dropDuplicates(), on="permno", how="left_semi"
        )
        pick = common.agg(F.min("permno").alias("permno"))
    else:
        pick = firm.sparkSession.range(1).select(F.lit(permno).cast("bigint").alias("permno"))
    years = firm.agg(F.min("fyear").alias("_y1"), F.max("fyear").alias("_y2"))
    own = (
        _one_row_join(firm.join(F.broadcast(pick), on="permno", how="left_semi"), years)
        .where(F.col("fyear").between(F.col("_y1"), F.col("_y2")))
        .select(F.lit("ours").alias("source"), publication_date("datadate").alias("public_date"),
                *PUBLISHED_OVERLAP_RATIOS, "permno")
    )
    dates = own.select("permno", "public_date").dropDuplicates()
    theirs = (
        published.join(F.broadcast(pick), on="permno", how="left_semi")
        .join(dates, on=["permno", "public_date"], how="left_semi")
        .select(F.lit("published").alias("source"), "public_date", *PUBLISHED_OVERLAP_RATIOS, "permno")
    )
    return own.unionByName(theirs).drop("permno").orderBy("public_date", "source")


def _panel_dates(firm: DataFrame) -> DataFrame:
    return firm.where(F.col("permno").isNotNull()).select(
        "gvkey", "datadate", "permno", publication_date("datadate").alias("public_date"),
        *PUBLISHED_OVERLAP_RATIOS,
    )


def published_on_matching_dates(firm: DataFrame, published: DataFrame) -> DataFrame:
    """Published rows whose (permno, public_date) matches a panel row; repeats stay."""
    keys = _panel_dates(firm).select("permno", "public_date")
    return published.join(keys, on=["permno", "public_date"], how="left_semi")


def published_differences(firm: DataFrame, published: DataFrame) -> DataFrame:
    """own - published for the eight shared ratios, per panel row and distinct published row."""
    own = _panel_dates(firm)
    theirs = published.dropDuplicates().select(
        "permno", "public_date", *[F.col(r).alias(f"p_{r}") for r in PUBLISHED_OVERLAP_RATIOS]
    )
    matched = own.join(theirs, on=["permno", "public_date"])
    return matched.select(
        "gvkey", "datadate", "permno", "public_date",
        *[(F.col(r) - F.col(f"p_{r}")).alias(f"d_{r}") for r in PUBLISHED_OVERLAP_RATIOS],
    )


def published_agreement(monthly: DataFrame, published: DataFrame) -> DataFrame:
    """Per shared ratio: pairs of finite own and published values, their correlation and median differences.

    A stock's month is paired with each distinct published row of the month.
    Always one row per ratio.  `correlation` is NULL with fewer than two pairs or
    if either side is constant.
    """
    names = PUBLISHED_OVERLAP_RATIOS
    theirs = published.dropDuplicates().select(
        "permno", F.last_day("public_date").alias("month"), *[F.col(r).alias(f"p_{r}") for r in names])
    both = monthly.select("permno", "month", *names).join(theirs, ["permno", "month"])
    pairs = both.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("ratio"), finite_or_null(r).alias("own"), finite_or_null(f"p_{r}").alias("other"))
        for r in names]))).where("own IS NOT NULL AND other IS NOT NULL").checkpoint()
    varies = (F.min("own") < F.max("own")) & (F.min("other") < F.max("other"))
    correlation = F.try_divide(F.covar_pop("own", "other"), F.stddev_pop("own") * F.stddev_pop("other"))
    linear = pairs.groupBy("ratio").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.when(varies, correlation).alias("correlation"))
    apart = F.col("own") - F.col("other")
    medians = exact_quantiles(
        pairs.select("ratio", F.inline(F.array(
            F.struct(F.lit("median_diff").alias("measure"), apart.alias("value")),
            F.struct(F.lit("median_abs_diff").alias("measure"), F.abs(apart).alias("value"))))),
        ["ratio", "measure"], "value", [0.5],
    ).groupBy("ratio").agg(*[F.max(F.when(F.col("measure") == m, F.col("q0"))).alias(m)
                             for m in ("median_diff", "median_abs_diff")])
    ratios = monthly.sparkSession.createDataFrame([(i, r) for i, r in enumerate(names)], "place INT, ratio STRING")
    return ratios.join(linear, "ratio", "left").join(medians, "ratio", "left").orderBy("place").select(
        "ratio", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"), "correlation", "median_diff",
        "median_abs_diff")


# Columns of the firm panel that a revision can change.
REVISED_COLUMNS = ["permno", "fyear", "sich", "siccd", "ff49", *RATIO_NAMES]


def panel_revisions(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """What changed between two firm panels: rows added or removed, and every value revised.

    A company's fiscal year-end in one panel only gives one row, 'added' or
    'removed', with an empty `column_name`.  One in both gives a 'changed' row for
    each column whose values differ: one of them missing, or unequal and either
    infinite or apart by more than `tolerance` of the larger magnitude.
    """
    keys = ["gvkey", "datadate"]

    def side(panel: DataFrame, name: str) -> DataFrame:
        return panel.select(*keys, F.struct(*[F.col(c).cast("double").alias(c) for c in REVISED_COLUMNS]).alias(name))

    both = side(old, "old").join(side(new, "new"), keys, "full_outer")
    a, b, infinite = F.col("old_value"), F.col("new_value"), float("inf")
    finite = (F.abs(a) < infinite) & (F.abs(b) < infinite)
    differs = F.when(a.isNull() | b.isNull(), a.isNull() != b.isNull()).otherwise(
        (a != b) & (~finite | (F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b)))))
    values = both.where("old IS NOT NULL AND new IS NOT NULL").select(*keys, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
        for c in REVISED_COLUMNS])))
    changed = values.where(differs).select(*keys, F.lit("changed").alias("change"), "column_name", "old_value", "new_value")
    nothing = F.lit(None).cast("double")
    alone = both.where("old IS NULL OR new IS NULL").select(
        *keys, F.when(F.col("old").isNull(), "added").otherwise("removed").alias("change"), F.lit("").alias("column_name"),
        nothing.alias("old_value"), nothing.alias("new_value"))
    return alone.unionByName(changed)
