"""Incremental maintenance of stored tables: link deliveries and saved panels.

Link history.  A delivery restates the full link history of every company it
contains.  `merge_link_delivery` keeps the stored rows of companies the
delivery leaves out, takes the delivered end date of every interval it
repeats (closing or reopening it), opens the intervals it adds, and closes
at the day before the delivery date the stored intervals it no longer
reports.  Every row says what happened to it in `change`.

Saved panels.  A company's firm-panel rows depend only on its own reports,
links, pension and dividend rows and on the prices of the securities it is
linked to.  Given the changed input rows (new rows, and both versions of
corrected or removed ones), `refresh_firm_panel` finds the affected
companies, recomputes their rows from the current inputs restricted to
them, and merges by company: unaffected rows are copied, affected ones
replaced, rows no longer produced disappear.  `refresh_industry_panel` then
recomputes only the industry-years that an affected company was or is in.

A refresh writes a complete new version of the panel (see `sources.store`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.constants import DEFAULT_AGGREGATE, DEFAULT_BEG_YR, DEFAULT_END_YR, INDUSTRY_KEY_COLUMNS
from finpanel.operators.aggregation import industry_panel
from finpanel.plans.panel_build import PanelInputs, firm_panel_of, read_panel_inputs
from finpanel.sources import store
from finpanel.sources.store import (
    committed_versions,
    current_version,
    next_version_path,
    read_current_firm_panel,
    read_current_industry_panel,
    save_firm_version,
    save_industry_version,
)

LINK_INTERVAL_KEY = ["gvkey", "lpermno", "linktype", "linkprim", "linkdt"]
LINK_COLUMNS = LINK_INTERVAL_KEY + ["linkenddt"]


# ------------------------------------------------------------------ links

def one_row_per_interval(links: DataFrame) -> DataFrame:
    """Collapse repeats of an interval; if its end dates disagree, the later wins (NULL = open)."""
    return links.groupBy(*LINK_INTERVAL_KEY).agg(
        F.max(F.struct(F.col("linkenddt").isNull().alias("_open"), F.col("linkenddt"))).alias("_end")
    ).select(*LINK_INTERVAL_KEY, F.col("_end.linkenddt").alias("linkenddt"))


def merge_link_delivery(stored: DataFrame, delivery: DataFrame, delivered_on: dt.date) -> DataFrame:
    """Stored link history merged with a new delivery; adds a `change` column.

    change: unchanged, updated (other end date), closed (was open, now
    ended), reopened (was ended, now open), opened (new interval), ended
    (no longer delivered: closed the day before `delivered_on`), withdrawn
    (no longer delivered and starting on or after `delivered_on`: its end
    falls before its start, so it is never valid).
    """
    s = one_row_per_interval(stored.select(*LINK_COLUMNS))
    d = one_row_per_interval(delivery.select(*LINK_COLUMNS))
    delivered = d.select("gvkey").distinct()
    untouched = s.join(delivered, "gvkey", "left_anti").withColumn("change", F.lit("unchanged"))

    s_in = s.join(delivered, "gvkey", "left_semi").alias("s")
    d_al = d.alias("d")
    cond = reduce(lambda a, b: a & b, [F.col(f"s.{k}").eqNullSafe(F.col(f"d.{k}")) for k in LINK_INTERVAL_KEY])
    both = s_in.join(d_al, cond, "full_outer")

    in_s, in_d = F.col("s.gvkey").isNotNull(), F.col("d.gvkey").isNotNull()
    s_end, d_end = F.col("s.linkenddt"), F.col("d.linkenddt")
    close_at = F.date_sub(F.lit(delivered_on), 1)
    starts_later = F.col("s.linkdt").isNotNull() & (F.col("s.linkdt") >= F.lit(delivered_on))
    still_valid = s_end.isNull() | (s_end >= F.lit(delivered_on))
    change = (
        F.when(in_s & in_d & s_end.eqNullSafe(d_end), "unchanged")
        .when(in_s & in_d & s_end.isNull(), "closed")
        .when(in_s & in_d & d_end.isNull(), "reopened")
        .when(in_s & in_d, "updated")
        .when(in_d, "opened")
        .when(starts_later, "withdrawn")
        .when(still_valid, "ended")
        .otherwise("unchanged")
    )
    end = F.when(in_d, d_end).when(still_valid, close_at).otherwise(s_end)
    merged = both.select(
        *[F.coalesce(F.col(f"d.{k}"), F.col(f"s.{k}")).alias(k) for k in LINK_INTERVAL_KEY],
        end.alias("linkenddt"),
        change.alias("change"),
    )
    return untouched.unionByName(merged)


# ------------------------------------------------------------------ inputs and changes

def affected_companies(changes: PanelInputs, link_history: DataFrame) -> DataFrame:
    """Companies whose firm-panel rows can differ after `changes` (one column, gvkey).

    Changed price rows reach every company with any link, at any date, to
    that security in the current or the changed link history.
    """
    direct = [getattr(changes, t).select("gvkey") for t in ("fundamentals", "link_history", "pension", "dividends")]
    changed_securities = changes.security_month.select(F.col("permno").alias("lpermno")).distinct()
    links = link_history.select("gvkey", "lpermno").unionByName(changes.link_history.select("gvkey", "lpermno"))
    via_prices = links.join(changed_securities, "lpermno", "left_semi").select("gvkey")
    return reduce(DataFrame.unionByName, direct + [via_prices]).where(F.col("gvkey").isNotNull()).distinct()


def restrict_to_companies(inputs: PanelInputs, companies: DataFrame) -> PanelInputs:
    """Input rows of the given companies, and prices of the securities they link to."""
    securities = (
        inputs.link_history.join(companies, "gvkey", "left_semi")
        .select(F.col("lpermno").alias("permno")).where(F.col("permno").isNotNull()).distinct()
    )

    def keep(name: str, df: DataFrame) -> DataFrame:
        if name == "security_month":
            return df.join(securities, "permno", "left_semi")
        return df.join(companies, "gvkey", "left_semi")

    return inputs.map(keep)


# ------------------------------------------------------------------ refresh

@dataclass(frozen=True)
class FirmRefresh:
    """Outcome of a firm-panel refresh."""

    previous: str
    current: str
    companies: DataFrame


def refresh_firm_panel(spark: SparkSession, root: str, inputs: PanelInputs, changes: PanelInputs,
                       ranges: DataFrame, beg_yr: int = DEFAULT_BEG_YR, end_yr: int = DEFAULT_END_YR) -> FirmRefresh:
    """Write a new firm-panel version: affected companies recomputed, the rest copied.

    The affected companies are written once to the version folder's side
    table, so the recomputation, the merge and the industry refresh all use
    one fixed set, and lineage back to the change feed is cut.
    """
    previous = current_version(spark, root)
    if previous is None:
        raise store.PanelMissingError(f"no committed firm panel under {root} to refresh")
    target = next_version_path(spark, root)
    companies_path = f"{target}-companies"
    affected_companies(changes, inputs.link_history).write.mode("errorifexists").parquet(companies_path)
    companies = spark.read.parquet(companies_path)

    fresh = firm_panel_of(restrict_to_companies(inputs, companies), ranges, beg_yr, end_yr)
    kept = store.read_firm_panel(spark, previous).join(companies, "gvkey", "left_anti")
    store.write_firm_panel(kept.unionByName(fresh), target)
    return FirmRefresh(previous=previous, current=target, companies=companies)


def _null_safe_semi(df: DataFrame, keys_df: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Semi or anti join on `keys`, NULL matching NULL (labels of a taxonomy may be missing)."""
    renamed = keys_df.select(*[F.col(k).alias(f"_key_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    return df.join(renamed, cond, how)


def refresh_industry_panel(spark: SparkSession, root: str, firm: FirmRefresh, beg_yr: int = DEFAULT_BEG_YR,
                           end_yr: int = DEFAULT_END_YR, aggregate: str = DEFAULT_AGGREGATE) -> str:
    """Write a new industry-panel version with only the touched industry-years recomputed.

    An industry-year is touched when an affected company had a row in it
    before the refresh or has one after; its statistic is recomputed from
    all of its rows in the refreshed firm panel.  Touched groups with no
    rows left disappear.
    """
    keys = INDUSTRY_KEY_COLUMNS
    old_firm = store.read_firm_panel(spark, firm.previous)
    new_firm = store.read_firm_panel(spark, firm.current)
    window = F.col("fyear").between(beg_yr, end_yr)
    touched = (
        old_firm.where(window).join(firm.companies, "gvkey", "left_semi").select(*keys)
        .unionByName(new_firm.where(window).join(firm.companies, "gvkey", "left_semi").select(*keys))
        .distinct()
    )
    recomputed = industry_panel(_null_safe_semi(new_firm, touched, keys, "left_semi"), beg_yr, end_yr, aggregate)
    previous = read_current_industry_panel(spark, root)
    kept = _null_safe_semi(previous, touched, keys, "left_anti")
    return save_industry_version(spark, root, kept.unionByName(recomputed))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows present in one snapshot and not the other (both versions of a correction)."""
    return before.exceptAll(after).unionByName(after.exceptAll(before))


__all__ = [
    "FirmRefresh",
    "affected_companies",
    "changed_rows",
    "committed_versions",
    "current_version",
    "merge_link_delivery",
    "next_version_path",
    "one_row_per_interval",
    "read_current_firm_panel",
    "read_current_industry_panel",
    "read_panel_inputs",
    "refresh_firm_panel",
    "refresh_industry_panel",
    "restrict_to_companies",
    "save_firm_version",
    "save_industry_version",
]
