"""Industry-year aggregates of the firm ratios and quantile profiles.

Means are `avg` (hash aggregate, partial and final).  Exact medians and
quantiles of firm rows come from `quantiles.exact_quantiles`: the same
values as Spark's `percentile` (linear interpolation at position q(n-1)),
from values sorted over all partitions, so an industry-year holding a
large share of the rows is never gathered whole into one task.  NULLs are skipped; +Inf and -Inf count as
values, and a non-finite aggregate (Inf, or NaN from Inf - Inf) becomes
NULL afterwards.

`approx_industry_panel` gives approximate medians from the
`percentile_approx` sketch alone (one pass, rank error at most n/A).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.constants import AGGREGATES, INDUSTRY_KEY_COLUMNS, RATIO_NAMES
from finpanel.functions.arithmetic import finite_or_null
from finpanel.operators.quantiles import exact_quantiles


def check_aggregate(aggregate: str) -> str:
    """Accept exactly 'mean' or 'median'; anything else fails before any job runs."""
    if aggregate not in AGGREGATES:
        raise ValueError(f"aggregate must be one of {AGGREGATES}, got {aggregate!r}")
    return aggregate


def industry_rows(firm: DataFrame, beg_yr: int, end_yr: int) -> DataFrame:
    """Firm-panel rows that enter the industry panel: classified, inside beg_yr..end_yr."""
    return firm.where(F.col("ff49").isNotNull() & F.col("fyear").between(beg_yr, end_yr))


def industry_panel(firm: DataFrame, beg_yr: int, end_yr: int, aggregate: str = "mean",
                   ratios: list[str] | None = None) -> DataFrame:
    """One row per (fyear, ff49, ff49_abbr, ff49_desc) with the mean or median of each ratio.

    Labels are group keys, so an industry number with two label pairs gives
    two rows.  Rows are ordered by fyear, ff49.  No NaN or infinity remains.
    """
    check_aggregate(aggregate)
    ratios = RATIO_NAMES if ratios is None else ratios
    rows = industry_rows(firm, beg_yr, end_yr)
    keys = INDUSTRY_KEY_COLUMNS
    if aggregate == "mean":
        grouped = rows.groupBy(*keys).agg(*[F.avg(r).alias(r) for r in ratios])
    else:
        grouped = _exact_medians(rows, keys, ratios)
    return grouped.select(
        *keys, *[finite_or_null(r).alias(r) for r in ratios]
    ).orderBy("fyear", "ff49")


def _exact_medians(rows: DataFrame, keys: list[str], ratios: list[str]) -> DataFrame:
    """keys + one exact median column per ratio, one row per group of `keys`."""
    # One (group, ratio) per row, NULLs kept so every group keeps its row.
    medians = exact_quantiles(to_long(rows.select(*keys, *ratios), keys, ratios), keys + ["ratio"],
                              "value", [0.5])
    return medians.groupBy(*keys).agg(
        *[F.max(F.when(F.col("ratio") == r, F.col("q0"))).alias(r) for r in ratios])


def _finite_only(x: str) -> Column:
    return F.when(~F.isnan(x) & (F.abs(F.col(x)) != F.lit(float("inf"))), F.col(x))


def size_class_panel(firm: DataFrame, beg_yr: int, end_yr: int, size: str = "mcap",
                     classes: int = 3, ratios: list[str] | None = None) -> DataFrame:
    """Industry-year medians within size classes of each fiscal year.

    The class bounds of a year are the exact quantiles k/classes
    (k = 1 .. classes-1) of the finite `size` values of that year's
    classified rows; a row is in class k when its size is above bound k-1
    and at most bound k (class 1 holds the smallest companies).  Rows
    without a finite size are left out.  One row per (fyear, size_class,
    industry labels) with the number of rows and the exact median of each
    ratio, non-finite medians NULL.  Each year's bounds are one row, so the
    bound table has one row per fiscal year and is broadcast.  The bounds
    are computed when this is called and checkpointed into the session's
    checkpoint folder, which must be set.
    """
    if classes < 2:
        raise ValueError("classes must be at least 2")
    ratios = RATIO_NAMES if ratios is None else ratios
    rows = industry_rows(firm, beg_yr, end_yr).withColumn("_size", _finite_only(size)).where(
        F.col("_size").isNotNull())
    probs = [k / classes for k in range(1, classes)]
    bounds = exact_quantiles(rows.select("fyear", "_size"), ["fyear"], "_size", probs).select(
        "fyear", F.array(*[F.col(f"q{i}") for i in range(len(probs))]).alias("_bounds"))
    # The medians below read the classified rows several times; a reliable
    # checkpoint of the per-year bounds keeps their plan out of every branch.
    bounds = bounds.checkpoint()
    below = F.aggregate(F.col("_bounds"), F.lit(0), lambda acc, b: acc + F.when(F.col("_size") > b, 1).otherwise(0))
    sized = rows.join(F.broadcast(bounds), "fyear").withColumn("size_class", below + 1)
    keys = ["fyear", "size_class", "ff49", "ff49_abbr", "ff49_desc"]
    counts = sized.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_firms"))
    medians = _exact_medians(sized, keys, ratios)
    return counts.join(medians, keys).select(
        *keys, "n_firms", *[finite_or_null(r).alias(r) for r in ratios]
    ).orderBy("fyear", "size_class", "ff49")


def winsorized_mean_panel(firm: DataFrame, beg_yr: int, end_yr: int, lower: float = 0.01,
                          upper: float = 0.99, ratios: list[str] | None = None) -> DataFrame:
    """Industry-year means after clipping each ratio at per-year percentiles.

    For each fiscal year and ratio the bounds are the exact `lower` and
    `upper` quantiles of the finite values of that year's classified rows.
    Every value below the lower bound (including -Inf) becomes the lower
    bound, every value above the upper bound (including +Inf) the upper
    bound; NULLs stay NULL, and a year-ratio without finite values keeps its
    values.  Then the mean per industry-year, non-finite means NULL.  The
    bound table holds one row per fiscal year and is broadcast.
    """
    if not 0.0 <= lower < upper <= 1.0:
        raise ValueError("need 0 <= lower < upper <= 1")
    ratios = RATIO_NAMES if ratios is None else ratios
    rows = industry_rows(firm, beg_yr, end_yr)
    finite = rows.select("fyear", *[_finite_only(r).alias(r) for r in ratios])
    q = exact_quantiles(to_long(finite, ["fyear"], ratios), ["fyear", "ratio"], "value", [lower, upper])
    bounds = q.groupBy("fyear").agg(
        *[F.max(F.when(F.col("ratio") == r, F.col(f"q{i}"))).alias(f"_{side}_{r}")
          for r in ratios for i, side in enumerate(("lo", "hi"))])
    clipped = {
        r: F.when(F.col(r) < F.col(f"_lo_{r}"), F.col(f"_lo_{r}"))
        .when(F.col(r) > F.col(f"_hi_{r}"), F.col(f"_hi_{r}"))
        .otherwise(F.col(r))
        for r in ratios
    }
    keys = INDUSTRY_KEY_COLUMNS
    grouped = rows.join(F.broadcast(bounds), "fyear").groupBy(*keys).agg(
        *[F.avg(clipped[r]).alias(r) for r in ratios])
    return grouped.select(*keys, *[finite_or_null(r).alias(r) for r in ratios]).orderBy("fyear", "ff49")


def approx_industry_panel(firm: DataFrame, beg_yr: int, end_yr: int,
                          accuracy: int = 10_000, ratios: list[str] | None = None) -> DataFrame:
    """Industry panel of approximate medians from a bounded-memory quantile sketch.

    `percentile_approx` with accuracy A has rank error at most n/A and its
    sketch merges across tasks, so a very large industry-year never has to
    fit in one task.  Non-finite results become NULL.
    """
    ratios = RATIO_NAMES if ratios is None else ratios
    grouped = industry_rows(firm, beg_yr, end_yr).groupBy(*INDUSTRY_KEY_COLUMNS).agg(
        *[F.percentile_approx(r, 0.5, accuracy).alias(r) for r in ratios]
    )
    return grouped.select(
        *INDUSTRY_KEY_COLUMNS, *[finite_or_null(r).alias(r) for r in ratios]
    ).orderBy("fyear", "ff49")


def to_long(df: DataFrame, ids: list[str], ratios: list[str] | None = None,
            name: str = "ratio", value: str = "value") -> DataFrame:
    """Unpivot the ratio columns: one row per input row and ratio, NULL values kept."""
    ratios = RATIO_NAMES if ratios is None else ratios
    return df.unpivot(ids, ratios, name, value)


def ratio_profile(panel: DataFrame, ratios: list[str] | None = None,
                  accuracy: int | None = None) -> DataFrame:
    """Per ratio column: median, p10, p90 over its non-NULL values and their count.

    One row per ratio, also when the column has no values (NULL statistics,
    count 0).  With `accuracy`, quantiles come from `percentile_approx`.
    """
    ratios = RATIO_NAMES if ratios is None else ratios
    long = to_long(panel, [], ratios)
    if accuracy is None:
        q = F.percentile(F.col("value"), F.array(F.lit(0.5), F.lit(0.1), F.lit(0.9)))
    else:
        q = F.percentile_approx(F.col("value"), F.array(F.lit(0.5), F.lit(0.1), F.lit(0.9)), accuracy)
    stats = long.groupBy("ratio").agg(q.alias("_q"), F.count("value").alias("n_ind"))
    order = panel.sparkSession.createDataFrame(
        [(r, i) for i, r in enumerate(ratios)], "ratio string, _ord int"
    )
    return (
        order.join(stats, on="ratio", how="left")
        .select(
            "ratio", "_ord",
            F.col("_q")[0].alias("median"),
            F.col("_q")[1].alias("p10"),
            F.col("_q")[2].alias("p90"),
            F.coalesce(F.col("n_ind"), F.lit(0)).cast("bigint").alias("n_ind"),
        )
        .orderBy("_ord")
        .drop("_ord")
    )


def group_quantiles(firm: DataFrame, keys: list[str], ratios: list[str] | None = None) -> DataFrame:
    """p10, p50, p90 and count of every ratio within every group, non-finite results NULL.

    Exact (see `quantiles.exact_quantiles`); a
    (group, ratio) without values has NULL quantiles and count 0.
    """
    ratios = RATIO_NAMES if ratios is None else ratios
    long = to_long(firm.select(*keys, *ratios), keys, ratios)
    q = exact_quantiles(long, keys + ["ratio"], "value", [0.1, 0.5, 0.9])
    return q.select(
        *keys, "ratio",
        finite_or_null(F.col("q0")).alias("p10"),
        finite_or_null(F.col("q1")).alias("p50"),
        finite_or_null(F.col("q2")).alias("p90"),
        "n",
    )


def industry_adjusted(firm: DataFrame, industry: DataFrame, beg_yr: int, end_yr: int,
                      ratios: list[str] | None = None) -> DataFrame:
    """Each classified firm-year's ratios minus its industry-year benchmark.

    `industry` is an industry panel of the same firm panel (usually the
    median panel).  Rows are the firm rows that enter the industry panel;
    each ratio becomes firm value minus benchmark, NULL when either is NULL
    (an infinite firm value stays infinite).  The industry panel has one
    row per fiscal year and industry label set, so it is broadcast.
    """
    ratios = RATIO_NAMES if ratios is None else ratios
    bench = industry.select(*INDUSTRY_KEY_COLUMNS, *[F.col(r).alias(f"_ind_{r}") for r in ratios])
    rows = industry_rows(firm, beg_yr, end_yr).select("gvkey", "permno", "datadate", *INDUSTRY_KEY_COLUMNS, *ratios)
    joined = rows.join(F.broadcast(bench), INDUSTRY_KEY_COLUMNS, "left")
    return joined.select(
        "gvkey", "permno", "datadate", *INDUSTRY_KEY_COLUMNS,
        *[(F.col(r) - F.col(f"_ind_{r}")).alias(r) for r in ratios],
    )
