"""Link delivery merge and incremental panel refresh against full recomputation."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from finpanel.constants import DEFAULT_TAXONOMY_FILE
from finpanel.operators import taxonomy
from finpanel.operators.aggregation import industry_panel
from finpanel.sources import store
from finpanel.sources.tables import read_input
from finpanel.streaming import refresh

D = dt.date
LINK_SCHEMA = "gvkey STRING, lpermno BIGINT, linktype STRING, linkprim STRING, linkdt DATE, linkenddt DATE"


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_link_delivery_each_kind_of_change(spark):
    # Made-up link rows; company 9 is not in the delivery.
    stored = spark.createDataFrame([
        ("1", 10, "LC", "P", D(2000, 1, 1), None),              # stays open
        ("1", 11, "LU", "P", D(2001, 1, 1), None),              # delivered closed
        ("1", 12, "LC", "C", D(2002, 1, 1), D(2010, 1, 1)),     # delivered open again
        ("1", 13, "LC", "P", D(2003, 1, 1), D(2012, 1, 1)),     # delivered with another end
        ("1", 14, "LC", "P", None, None),                       # not delivered, open: ends
        ("1", 15, "LC", "P", D(2004, 1, 1), D(2005, 1, 1)),     # not delivered, long closed
        ("1", 16, "LC", "P", D(2030, 1, 1), None),              # not delivered, starts later
        ("1", 10, "LC", "P", D(2000, 1, 1), None),              # exact repeat
        ("9", 90, "LC", "P", D(1999, 1, 1), None),
    ], LINK_SCHEMA)
    delivery = spark.createDataFrame([
        ("1", 10, "LC", "P", D(2000, 1, 1), None),
        ("1", 11, "LU", "P", D(2001, 1, 1), D(2020, 6, 30)),
        ("1", 12, "LC", "C", D(2002, 1, 1), None),
        ("1", 13, "LC", "P", D(2003, 1, 1), D(2013, 1, 1)),
        ("1", 17, "LS", "P", D(2021, 1, 1), None),              # new interval
    ], LINK_SCHEMA)
    got = {(r.lpermno, r.linkenddt, r.change) for r in
           refresh.merge_link_delivery(stored, delivery, D(2024, 1, 1)).collect()}
    assert got == {
        (10, None, "unchanged"),
        (11, D(2020, 6, 30), "closed"),
        (12, None, "reopened"),
        (13, D(2013, 1, 1), "updated"),
        (14, D(2023, 12, 31), "ended"),
        (15, D(2005, 1, 1), "unchanged"),
        (16, D(2023, 12, 31), "withdrawn"),
        (17, None, "opened"),
        (90, None, "unchanged"),
    }


def test_merge_of_full_table_into_itself_changes_nothing(spark, data_root):
    links = read_input(spark, os.path.join(data_root, "odd"), "link_history")
    merged = refresh.merge_link_delivery(links, links, D(2025, 1, 1))
    assert merged.where(F.col("change") != "unchanged").count() == 0
    assert same_rows(merged.drop("change"), refresh.one_row_per_interval(links))


def _ranges(spark, folder):
    lines = read_input(spark, folder, "taxonomy_lines")
    return taxonomy.parse_ranges(lines).where(F.col("file_name") == DEFAULT_TAXONOMY_FILE)


def test_refresh_after_corrections_equals_full_rebuild(spark, small_dir, tmp_path):
    current = refresh.read_panel_inputs(spark, small_dir)
    ranges = _ranges(spark, small_dir)
    # A made-up earlier state: some reports had other sales, one company had
    # not reported yet, and some prices had not arrived.
    first_company = current.fundamentals.select(F.min("gvkey")).first()[0]
    earlier = refresh.PanelInputs(
        fundamentals=current.fundamentals.where(F.col("gvkey") != first_company).withColumn(
            "sale", F.when(F.col("fyear") == 2021, F.col("sale") * 0.5).otherwise(F.col("sale"))),
        security_month=current.security_month.where(F.col("mthcaldt") < F.lit("2023-01-01")),
        link_history=current.link_history,
        pension=current.pension,
        dividends=current.dividends,
    )
    firm_root, ind_root = str(tmp_path / "firm"), str(tmp_path / "industry")
    first = refresh.save_firm_version(spark, firm_root, refresh.firm_panel_of(earlier, ranges))
    refresh.save_industry_version(
        spark, ind_root, industry_panel(store.read_firm_panel(spark, first), 2020, 2025, "median"))

    # A refresh that stopped part-way: a version folder without its commit marker.
    os.makedirs(os.path.join(firm_root, "v000002-00000000", "fyear=2020"))
    assert refresh.current_version(spark, firm_root) == first

    changes = refresh.PanelInputs(**{
        t: refresh.changed_rows(getattr(earlier, t), getattr(current, t))
        for t in ("fundamentals", "security_month", "link_history", "pension", "dividends")
    })
    result = refresh.refresh_firm_panel(spark, firm_root, current, changes, ranges)
    assert result.previous == first and result.current != first
    assert refresh.current_version(spark, firm_root) == result.current
    assert result.companies.count() < current.fundamentals.select("gvkey").distinct().count()

    full = refresh.firm_panel_of(current, ranges)
    assert same_rows(refresh.read_current_firm_panel(spark, firm_root), store.read_firm_panel(spark, first)
                     .limit(0).unionByName(full))

    refresh.refresh_industry_panel(spark, ind_root, result)
    want = industry_panel(full, 2020, 2025, "median")
    assert same_rows(refresh.read_current_industry_panel(spark, ind_root), want)
