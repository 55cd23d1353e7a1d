"""Input and linking diagnostics against brute-force DuckDB queries over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from finpanel.operators import reports
from finpanel.plans import jobs
from finpanel.plans import reference_sql as ref

TABLES = ["fundamentals", "security_month", "link_history", "pension", "dividends", "taxonomy_lines",
          "published_ratios"]

BASE_WITH = "WITH" + ",".join([
    ref._STATEMENTS_CTE, ref._LINKS_CTE, ref._PENSION_CTE, ref._DIVIDENDS_CTE, ref._PRICES_CTE,
    ref._LINKED_CTE, ref._CANDIDATES_CTE, ref._BASE_CTE,
])
SCREEN_WITH = "WITH" + ",".join([ref._STATEMENTS_CTE, ref._LINKS_CTE])


def _nn(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def _same(spark_df, con, sql):
    want = con.sql(sql)
    assert spark_df.columns == want.columns
    assert _rows(spark_df.collect()) == _rows(want.fetchall())


def test_price_duplicate_months(spark, folder, con):
    cols = ", ".join(["mthcaldt"] + [_nn(c) for c in ("mthprc", "shrout", "mthcumfacpr")])
    _same(jobs.price_duplicate_months(spark, folder), con, f"""
        SELECT permno, CAST(date_trunc('month', mthcaldt) AS DATE) AS month, count(*) AS n_rows,
               count(DISTINCT ({cols})) AS n_versions
        FROM security_month GROUP BY 1, 2 HAVING count(*) >= 2""")


def test_statement_key_conflicts(spark, folder, con):
    others = [c for c in jobs.standard_statements(spark, folder).columns if c not in ("gvkey", "datadate")]
    _same(jobs.statement_key_conflicts(spark, folder), con, SCREEN_WITH + f"""
        SELECT gvkey, datadate, count(*) AS n_rows,
               count(DISTINCT ({", ".join(ref._q(c) for c in others)})) AS n_versions
        FROM stmts GROUP BY 1, 2 HAVING count(DISTINCT ({", ".join(ref._q(c) for c in others)})) >= 2""")


def test_overlapping_links_against_all_pairs(spark, folder, con):
    # All pairs of a company's links: fine for test-sized tables.
    _same(jobs.overlapping_link_report(spark, folder), con, SCREEN_WITH + """,
        l AS (SELECT DISTINCT gvkey, lpermno, linkdt, linkenddt FROM links)
        SELECT DISTINCT a.gvkey, least(a.lpermno, b.lpermno) AS lpermno_a, greatest(a.lpermno, b.lpermno) AS lpermno_b,
               greatest(a.linkdt, b.linkdt) AS overlap_start, least(a.linkenddt, b.linkenddt) AS overlap_end
        FROM l a JOIN l b ON a.gvkey = b.gvkey AND a.lpermno <> b.lpermno
        WHERE coalesce(a.linkdt <= a.linkenddt, true) AND coalesce(b.linkdt <= b.linkenddt, true)
          AND coalesce(greatest(a.linkdt, b.linkdt) <= least(a.linkenddt, b.linkenddt), true)""")


def test_link_dropped_statements(spark, folder, con):
    _same(jobs.link_dropped_statements(spark, folder), con, SCREEN_WITH + """,
        keys AS (SELECT gvkey, datadate, min(fyear) AS fyear FROM stmts GROUP BY 1, 2),
        nl AS (SELECT gvkey, count(*) AS n_links FROM links GROUP BY 1)
        SELECT k.gvkey, k.datadate, k.fyear, nl.n_links FROM keys k JOIN nl ON nl.gvkey = k.gvkey
        WHERE NOT EXISTS (
          SELECT 1 FROM links x WHERE x.gvkey = k.gvkey
            AND (x.linkdt IS NULL OR x.linkdt <= k.datadate) AND (x.linkenddt IS NULL OR k.datadate <= x.linkenddt))""")


def test_unlinked_and_unpriced_periods(spark, folder, con):
    _same(jobs.unlinked_firm_periods(spark, folder), con,
          BASE_WITH + "\nSELECT gvkey, datadate, fyear FROM base WHERE lpermno IS NULL")
    _same(jobs.unpriced_linked_periods(spark, folder), con,
          BASE_WITH + "\nSELECT gvkey, datadate, lpermno, public_date FROM base"
                      " WHERE lpermno IS NOT NULL AND mthcaldt IS NULL")


def test_same_year_double_reports(spark, folder, con):
    _same(jobs.same_year_double_reports(spark, folder), con, BASE_WITH + """
        SELECT gvkey, fyear, count(*) AS n_reports, min(datadate) AS first_datadate, max(datadate) AS last_datadate
        FROM base GROUP BY 1, 2 HAVING count(*) >= 2""")


def test_link_coverage(spark, folder, con):
    _same(jobs.link_coverage_report(spark, folder), con, BASE_WITH + """,
        keys AS (SELECT DISTINCT gvkey, datadate FROM stmts)
        SELECT (SELECT count(*) FROM keys) AS statements,
               (SELECT count(*) FROM base WHERE lpermno IS NOT NULL) AS linked,
               (SELECT count(*) FROM base WHERE lpermno IS NULL) AS unlinked,
               (SELECT count(*) FROM keys k WHERE NOT EXISTS (
                  SELECT 1 FROM base b WHERE b.gvkey = k.gvkey AND b.datadate = k.datadate)) AS dropped,
               (SELECT count(*) FROM base WHERE mthcaldt IS NOT NULL) AS priced""")


def test_duplicate_candidates(spark, folder, con):
    _same(jobs.duplicate_firm_period_candidates(spark, folder), con, BASE_WITH + """
        SELECT gvkey, datadate, count(*) AS n_candidates, count(DISTINCT lpermno) AS n_permnos
        FROM cand GROUP BY 1, 2 HAVING count(*) >= 2""")


def test_statement_screen_counts(spark, folder, con):
    tests = {c: f"{c} = '{v}'" for c, v in
             [("indfmt", "INDL"), ("datafmt", "STD"), ("popsrc", "D"), ("consol", "C"), ("curcd", "USD"),
              ("fic", "USA")]}
    tests["fyear"] = "fyear BETWEEN 2019 AND 2026"
    fails = {name: f"NOT coalesce({cond}, false)" for name, cond in tests.items()}
    fails["all"] = " OR ".join(f"({f})" for f in fails.values())
    sql = " UNION ALL ".join(
        f"SELECT '{name}' AS test, count(*) FILTER (WHERE {cond}) AS n_fail FROM fundamentals"
        for name, cond in fails.items())
    _same(jobs.statement_screen_counts(spark, folder), con, sql)


def test_input_null_profile(spark, folder, con):
    got = jobs.input_null_profile(spark, folder).collect()
    assert got
    for table in {r.table_name for r in got}:
        types = {c: t for c, t, *_ in con.sql(f"DESCRIBE {table}").fetchall()}
        rows = [r for r in got if r.table_name == table]
        assert {r.column_name for r in rows} == set(types)
        for r in rows:
            c = ref._q(r.column_name)
            nan = f"count(*) FILTER (WHERE isnan({c}))" if types[r.column_name] in ("DOUBLE", "FLOAT") else "0"
            want = con.sql(f"SELECT count(*), count(*) - count({c}), {nan} FROM {table}").fetchall()[0]
            assert (r.n_rows, r.n_null, r.n_nan) == tuple(want), (table, r.column_name)


def test_taxonomy_overlaps(spark, folder, con):
    _same(jobs.taxonomy_overlap_report(spark, folder), con, "WITH" + ref._taxonomy_ctes(None) + """,
        cov AS (SELECT file_name, range_order, ff49,
                       unnest(range(least(sic_lo, sic_hi), greatest(sic_lo, sic_hi) + 1)) AS sic FROM ranges)
        SELECT file_name, CAST(sic AS INTEGER) AS sic, count(*) AS n_ranges,
               arg_min(range_order, range_order) AS winner_order, arg_min(ff49, range_order) AS winner_ff49
        FROM cov GROUP BY file_name, sic HAVING count(*) >= 2""")


def test_unmatched_codes(spark, folder, con):
    _same(jobs.unmatched_sic_codes(spark, folder), con, BASE_WITH + "," + ref._taxonomy_ctes("codes49.txt") + """,
        coded AS (SELECT CAST(coalesce(CASE WHEN sich <> 0 THEN sich END, CASE WHEN siccd <> 0 THEN siccd END)
                         AS INTEGER) AS sic FROM base)
        SELECT sic, count(*) AS n_rows FROM coded
        WHERE sic IS NOT NULL AND sic NOT IN (SELECT sic FROM lookup)
        GROUP BY sic""")


def test_links_without_any_dates_overlap(spark):
    links = spark.createDataFrame(
        [("000001", 1, "LC", "P", None, None), ("000001", 2, "LC", "C", None, None)],
        "gvkey string, lpermno long, linktype string, linkprim string, linkdt date, linkenddt date",
    )
    assert reports.overlapping_links(links).count() == 1


def test_null_profile_of_an_empty_table_counts_zero(spark):
    found = reports.null_profile("empty", spark.createDataFrame([], "a double")).collect()
    assert found and all(v == 0 for row in found for v in row.asDict().values() if isinstance(v, int) or v is None)
