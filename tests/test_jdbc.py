"""Slice planning of the JDBC reader, checked on the Parquet copies of the tables.

The slice predicates are plain SQL, so Spark can evaluate them over the same
rows the database would hold: every row must fall in exactly one slice.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

import pytest
from pyspark.sql import functions as F

from finpanel.sources import jdbc
from finpanel.sources.tables import read_input


def test_equal_width_boundaries():
    assert jdbc.equal_width_boundaries(1970, 2025, 5) == [1981, 1992, 2003, 2014]
    assert jdbc.equal_width_boundaries(dt.date(2020, 1, 1), dt.date(2020, 1, 11), 2) == [dt.date(2020, 1, 6)]
    assert jdbc.equal_width_boundaries(5, 5, 8) == []
    assert jdbc.equal_width_boundaries(None, 3, 8) == []


def test_predicates_text():
    preds = jdbc.range_predicates("fyear", [2000, 1990])
    assert preds == ["(fyear < 1990 OR fyear IS NULL)", "(fyear >= 1990 AND fyear < 2000)", "(fyear >= 2000)"]
    assert jdbc.range_predicates("d", [dt.date(2020, 1, 1)])[1] == "(d >= DATE '2020-01-01')"


@pytest.mark.parametrize("name", ["fundamentals", "security_month", "pension", "dividends"])
@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_slices_cover_every_row_once(spark, data_root, name, sub):
    df = read_input(spark, os.path.join(data_root, sub), name)
    column = jdbc.SLICE_COLUMNS[name]
    lo, hi = df.select(F.min(column), F.max(column)).first()
    preds = jdbc.range_predicates(column, jdbc.equal_width_boundaries(lo, hi, 7))
    hits = reduce(lambda a, b: a + b, [F.when(F.expr(p), 1).otherwise(0) for p in preds])
    counts = df.select(hits.alias("n")).groupBy("n").count().collect()
    assert {r["n"] for r in counts} == {1}


def test_connection_names_and_properties():
    conn = jdbc.JdbcConnection("jdbc:postgresql://db.example/x", {"user": "u"}, schema="acct", fetch_size=500)
    assert conn.table("fundamentals") == "acct.fundamentals"
    assert conn.reader_properties() == {"user": "u", "fetchsize": "500"}
