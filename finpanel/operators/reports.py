"""Diagnostic reports over the inputs, the firm-period base and the panels.

Each report is one or two aggregations; none collects rows to the driver.
Distinct counts where "a NULL counts as a value" count distinct structs,
because a struct is never NULL even when its fields are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finpanel.constants import INDUSTRY_KEY_COLUMNS, RATIO_NAMES
from finpanel.operators.linking import link_valid_on
from finpanel.operators.screens import statement_screen_tests
from finpanel.operators.taxonomy import covered_codes


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


def distinct_with_nulls(*cols: str) -> Column:
    """Distinct count in which NULL is one value of its own."""
    return F.count_distinct(F.struct(*cols)).cast("bigint")


# ---------------------------------------------------------------- inputs

def null_profile(table_name: str, df: DataFrame) -> DataFrame:
    """One row per column of `df`: rows, NULLs and NaNs (NaN not counted as NULL).

    One scan and one aggregate per table, then an unpivot of a single row.
    """
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n_rows")]
    for f in df.schema.fields:
        aggs.append(_count_if(F.col(f.name).isNull()).alias(f"null__{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(_count_if(F.isnan(F.col(f.name))).alias(f"nan__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"nan__{f.name}"))
    wide = df.agg(*aggs)
    per_column = F.explode(F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"null__{f.name}").alias("n_null"),
            F.col(f"nan__{f.name}").alias("n_nan"),
        )
        for f in df.schema.fields
    ])).alias("c")
    return wide.select(F.lit(table_name).alias("table_name"), "n_rows", per_column).select(
        "table_name", "c.column_name", "n_rows", "c.n_null", "c.n_nan"
    )


def statement_screen_counts(fundamentals: DataFrame, beg_yr: int, end_yr: int) -> DataFrame:
    """Rows failing each standard-report test (false or NULL), plus 'all' for any failure."""
    tests = statement_screen_tests(beg_yr, end_yr)
    fails = {name: ~F.coalesce(test, F.lit(False)) for name, test in tests.items()}
    any_fail = F.lit(False)
    for cond in fails.values():
        any_fail = any_fail | cond
    wide = fundamentals.agg(
        *[_count_if(cond).alias(name) for name, cond in fails.items()],
        _count_if(any_fail).alias("all"),
    )
    names = list(fails) + ["all"]
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("test"), F.col(f"`{n}`").alias("n_fail")) for n in names
    ])).alias("t")).select("t.test", "t.n_fail")


def price_duplicate_months(security_month: DataFrame) -> DataFrame:
    """Securities with two or more rows in one calendar month."""
    return (
        security_month.withColumn("month", F.trunc("mthcaldt", "month"))
        .groupBy("permno", "month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            distinct_with_nulls("mthcaldt", "mthprc", "shrout", "mthcumfacpr").alias("n_versions"),
        )
        .where(F.col("n_rows") >= 2)
    )


def statement_key_conflicts(statements: DataFrame) -> DataFrame:
    """(gvkey, datadate) keys whose screened rows are not all identical."""
    others = [c for c in statements.columns if c not in ("gvkey", "datadate")]
    return (
        statements.groupBy("gvkey", "datadate")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            distinct_with_nulls(*others).alias("n_versions"),
        )
        .where(F.col("n_versions") >= 2)
    )


# ---------------------------------------------------------------- links

def overlapping_links(links: DataFrame) -> DataFrame:
    """Pairs of links of one company to different securities valid on a common day.

    Output-sensitive pairing: each link is listed once in the year it
    starts ("starter") and once per year it is valid ("active"); a pair is
    found where the later-starting link starts, by an equi-join on
    (gvkey, year).  Only links active in that year meet, so the work tracks
    the overlapping pairs themselves rather than every pair of a company.
    NULL bounds are open; they are clipped to the table's date range only
    to enumerate years.
    """
    distinct_links = links.select("gvkey", "lpermno", "linkdt", "linkenddt").dropDuplicates()
    bounds = distinct_links.agg(
        # Without any date in the table all links are open and meet in one year.
        F.coalesce(F.least(F.min("linkdt"), F.min("linkenddt")), F.make_date(F.lit(1900), F.lit(1), F.lit(1))).alias("lo"),
        F.coalesce(F.greatest(F.max("linkdt"), F.max("linkenddt")), F.make_date(F.lit(1900), F.lit(1), F.lit(1))).alias("hi"),
    ).withColumn("_one", F.lit(1))
    clipped = distinct_links.withColumn("_one", F.lit(1)).join(
        F.broadcast(bounds), on="_one", how="left"
    ).withColumns({
        "_s": F.coalesce("linkdt", "lo"),
        "_e": F.coalesce("linkenddt", "hi"),
    }).where(F.col("_s").isNull() | F.col("_e").isNull() | (F.col("_s") <= F.col("_e")))
    starters = clipped.select(
        "gvkey", F.year(F.coalesce("_s", "_e")).alias("yr"),
        F.col("lpermno").alias("p_b"), F.col("linkdt").alias("s_b"), F.col("linkenddt").alias("e_b"),
        F.col("_s").alias("cs_b"),
    )
    active = clipped.select(
        "gvkey",
        F.explode(F.sequence(F.year(F.coalesce("_s", "_e")), F.year(F.coalesce("_e", "_s")))).alias("yr"),
        F.col("lpermno").alias("p_a"), F.col("linkdt").alias("s_a"), F.col("linkenddt").alias("e_a"),
        F.col("_s").alias("cs_a"),
    )
    a_starts_first = F.col("cs_a").isNull() | (F.col("cs_a") <= F.col("cs_b"))
    a_still_valid = F.col("e_a").isNull() | F.col("s_b").isNull() | (F.col("s_b") <= F.col("e_a"))
    b_valid_from_a = F.col("e_b").isNull() | F.col("s_a").isNull() | (F.col("s_a") <= F.col("e_b"))
    pairs = (
        starters.join(active, on=["gvkey", "yr"])
        .where((F.col("p_a") != F.col("p_b")) & a_starts_first & a_still_valid & b_valid_from_a)
    )
    first_is_a = F.col("p_a") < F.col("p_b")
    return pairs.select(
        "gvkey",
        F.when(first_is_a, F.col("p_a")).otherwise(F.col("p_b")).alias("lpermno_a"),
        F.when(first_is_a, F.col("p_b")).otherwise(F.col("p_a")).alias("lpermno_b"),
        F.greatest("s_a", "s_b").alias("overlap_start"),
        F.least("e_a", "e_b").alias("overlap_end"),
    ).dropDuplicates()


def link_dropped_statements(statements: DataFrame, links: DataFrame) -> DataFrame:
    """Statement keys whose company has primary links, none valid on datadate."""
    keys = statements.groupBy("gvkey", "datadate").agg(F.min("fyear").alias("fyear"))
    n_links = links.groupBy("gvkey").agg(F.count(F.lit(1)).cast("bigint").alias("n_links"))
    distinct_links = links.select("gvkey", "linkdt", "linkenddt").dropDuplicates()
    validity = (
        keys.join(distinct_links, on="gvkey")
        .groupBy("gvkey", "datadate")
        .agg(F.max(link_valid_on("datadate")).alias("_any_valid"))
    )
    return (
        keys.join(validity.where(~F.col("_any_valid")), on=["gvkey", "datadate"])
        .join(n_links, on="gvkey")
        .select("gvkey", "datadate", "fyear", "n_links")
    )


def duplicate_firm_period_candidates(candidates: DataFrame) -> DataFrame:
    """Keys with two or more candidate rows before deduplication."""
    return (
        candidates.groupBy("gvkey", "datadate")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_candidates"),
            F.count_distinct("lpermno").cast("bigint").alias("n_permnos"),
        )
        .where(F.col("n_candidates") >= 2)
    )


def link_coverage(statements: DataFrame, base: DataFrame) -> DataFrame:
    """One row: statement keys, and how many were linked, unlinked, dropped or priced."""
    keys = statements.select("gvkey", "datadate").dropDuplicates()
    dropped = keys.join(base.select("gvkey", "datadate"), on=["gvkey", "datadate"], how="left_anti")
    base_counts = base.agg(
        _count_if(F.col("lpermno").isNotNull()).alias("linked"),
        _count_if(F.col("lpermno").isNull()).alias("unlinked"),
        _count_if(F.col("mthcaldt").isNotNull()).alias("priced"),
        F.lit(1).alias("_one"),
    )
    n_keys = keys.agg(F.count(F.lit(1)).cast("bigint").alias("statements"), F.lit(1).alias("_one"))
    n_dropped = dropped.agg(F.count(F.lit(1)).cast("bigint").alias("dropped"), F.lit(1).alias("_one"))
    return (
        n_keys.join(base_counts, "_one").join(n_dropped, "_one")
        .select("statements", "linked", "unlinked", "dropped", "priced")
    )


# ---------------------------------------------------------------- firm-period base

def unlinked_firm_periods(base: DataFrame) -> DataFrame:
    return base.where(F.col("lpermno").isNull()).select("gvkey", "datadate", "fyear")


def unpriced_linked_periods(base: DataFrame) -> DataFrame:
    return base.where(F.col("lpermno").isNotNull() & F.col("mthcaldt").isNull()).select(
        "gvkey", "datadate", "lpermno", "public_date"
    )


def same_year_double_reports(base: DataFrame) -> DataFrame:
    """Companies with two or more reports in one fiscal year."""
    return (
        base.groupBy("gvkey", "fyear")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_reports"),
            F.min("datadate").alias("first_datadate"),
            F.max("datadate").alias("last_datadate"),
        )
        .where(F.col("n_reports") >= 2)
    )


# ---------------------------------------------------------------- taxonomy

def taxonomy_overlaps(ranges: DataFrame) -> DataFrame:
    """(file, code) pairs covered by two or more ranges, with the winning range."""
    return (
        covered_codes(ranges)
        .groupBy("file_name", "sic")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_ranges"),
            F.min(F.struct("range_order", "ff49")).alias("_w"),
        )
        .where(F.col("n_ranges") >= 2)
        .select("file_name", "sic", "n_ranges",
                F.col("_w.range_order").alias("winner_order"), F.col("_w.ff49").alias("winner_ff49"))
    )


def unmatched_codes(coded: DataFrame, lookup: DataFrame, code_col: str = "_code") -> DataFrame:
    """Non-NULL codes without a lookup row, with the number of rows using each."""
    return (
        coded.where(F.col(code_col).isNotNull())
        .join(F.broadcast(lookup.select(F.col("sic").alias(code_col))), on=code_col, how="left_anti")
        .groupBy(F.col(code_col).alias("sic"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )


# ---------------------------------------------------------------- panels

def nonfinite_counts(firm: DataFrame, ratios: list[str] | None = None) -> DataFrame:
    """Per ratio: NULL, +Inf, -Inf and finite value counts of the firm panel."""
    ratios = RATIO_NAMES if ratios is None else ratios
    inf = F.lit(float("inf"))
    aggs = []
    for r in ratios:
        v = F.col(r)
        aggs += [
            _count_if(v.isNull()).alias(f"{r}__null"),
            _count_if(v == inf).alias(f"{r}__pos"),
            _count_if(v == -inf).alias(f"{r}__neg"),
            _count_if(v.isNotNull() & (F.abs(v) != inf) & ~F.isnan(v)).alias(f"{r}__fin"),
        ]
    wide = firm.agg(*aggs)
    return wide.select(F.posexplode(F.array(*[
        F.struct(
            F.lit(r).alias("ratio"),
            F.col(f"{r}__null").alias("n_null"),
            F.col(f"{r}__pos").alias("n_pos_inf"),
            F.col(f"{r}__neg").alias("n_neg_inf"),
            F.col(f"{r}__fin").alias("n_finite"),
        )
        for r in ratios
    ])).alias("_pos", "s")).select("s.*")


def industry_year_counts(rows: DataFrame) -> DataFrame:
    """Reports and distinct firms behind each industry-year."""
    return rows.groupBy(*INDUSTRY_KEY_COLUMNS).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("gvkey").cast("bigint").alias("n_firms"),
    )


def approx_distinct_firms(rows: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated distinct firms per industry-year, exact for small groups.

    A HyperLogLog++ sketch (mergeable, bounded memory) estimates every
    group; groups whose estimate is under `exact_below` are then counted
    exactly, which touches at most `exact_below` distinct firms per group.
    """
    est = rows.groupBy(*INDUSTRY_KEY_COLUMNS).agg(
        F.approx_count_distinct("gvkey", rsd).alias("_est")
    )
    small = est.where(F.col("_est") < exact_below).select(*INDUSTRY_KEY_COLUMNS)
    exact = (
        rows.join(small, on=INDUSTRY_KEY_COLUMNS, how="left_semi")
        .groupBy(*INDUSTRY_KEY_COLUMNS)
        .agg(F.count_distinct("gvkey").alias("_exact"))
    )
    return est.join(exact, on=INDUSTRY_KEY_COLUMNS, how="left").select(
        *INDUSTRY_KEY_COLUMNS, F.coalesce("_exact", "_est").cast("double").alias("firms_est")
    )
