"""Scalar helpers: IEEE division, null-skipping sums, finiteness, publication dates."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from finpanel.functions import finite_or_null, null_skipping_sum, publication_date, ratio_divide

INF = float("inf")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratio_divide_follows_ieee_with_null_for_undefined(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [(1.0, 0.0), (-1.0, 0.0), (1.0, -0.0), (0.0, 0.0), (1.0, INF), (INF, INF), (None, 0.0),
                (3.0, 2.0), (2.0, None)]
        df = spark.createDataFrame(rows, "n double, d double")
        out = [r["q"] for r in df.select(ratio_divide("n", "d").alias("q")).collect()]
        col_out = [r["q"] for r in df.select(ratio_divide(F.col("n"), F.col("d")).alias("q")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert out == [INF, -INF, -INF, None, 0.0, None, None, 1.5, None]
    assert col_out == out


def test_null_skipping_sum_skips_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, None, 2.0), (math.nan, 2.0, None), (None, None, None)], "a double, b double, c double")
    out = [r["s"] for r in df.select(null_skipping_sum("a", "b", "c").alias("s")).collect()]
    assert out == [3.0, 2.0, None]


def test_finite_or_null(spark):
    df = spark.createDataFrame([(1.5,), (INF,), (-INF,), (math.nan,), (None,)], "x double")
    assert [r["y"] for r in df.select(finite_or_null("x").alias("y")).collect()] == [1.5, None, None, None, None]


def test_publication_date_is_month_end_three_months_later(spark):
    dates = [dt.date(2020, 12, 31), dt.date(2019, 11, 30), dt.date(2021, 2, 28), dt.date(2021, 1, 1)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    out = [r["p"] for r in df.select(publication_date("d").alias("p")).collect()]
    assert out == [dt.date(2021, 3, 31), dt.date(2020, 2, 29), dt.date(2021, 5, 31), dt.date(2021, 4, 30)]
