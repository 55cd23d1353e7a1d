"""Streaming ingests: deliveries landing in steps, restarts and replayed batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from finpanel.operators import screens
from finpanel.sources.schemas import FUNDAMENTALS
from finpanel.sources.tables import read_input
from finpanel.streaming import ingest
from finpanel.streaming.ingest import StreamPaths


def land(df, landing: str, name: str) -> None:
    """Drop one delivery of `name` into the landing folder as new files."""
    df.write.mode("append").parquet(os.path.join(landing, f"{name}.parquet"))


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def drop_last_commit(checkpoint: str) -> None:
    """Forget that the last micro-batch committed, as if the driver died right after its write."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture()
def paths(tmp_path):
    return StreamPaths.under(str(tmp_path / "out"))


def test_price_ingest_restart_and_replay(spark, small_dir, landing, paths):
    prices = read_input(spark, small_dir, "security_month")
    first = prices.where(F.col("mthcaldt") < F.lit("2022-01-01"))
    second = prices.where(F.col("mthcaldt") >= F.lit("2022-01-01"))
    # Exact repeats of the first delivery, and a made-up late price correction.
    repeats = first.limit(50)
    corrected = first.where(F.col("mthprc").isNotNull()).limit(5).withColumn("mthprc", F.col("mthprc") + 1.0)

    def expected(*parts):
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        return screens.common_stock_prices(union, 2020, 2025).distinct()

    land(first, landing, "security_month")
    ingest.ingest_prices(ingest.read_stream(spark, landing, "security_month"), paths)
    assert same_rows(ingest.read_ingested_prices(spark, paths), expected(first))

    land(second, landing, "security_month")
    land(repeats, landing, "security_month")
    land(corrected, landing, "security_month")
    ingest.ingest_prices(ingest.read_stream(spark, landing, "security_month"), paths)
    want = expected(first, second, repeats, corrected)
    got = ingest.read_ingested_prices(spark, paths)
    assert got.count() == want.count()
    assert same_rows(got, want)

    drop_last_commit(paths.checkpoint)
    ingest.ingest_prices(ingest.read_stream(spark, landing, "security_month"), paths)
    assert same_rows(ingest.read_ingested_prices(spark, paths), want)

    months = [d for d in os.listdir(paths.table) if d.startswith("month=")]
    assert months and all(d[len("month="):].endswith("-01") for d in months)


def test_published_ingest_keeps_rows_that_differ(spark, small_dir, landing, paths):
    published = read_input(spark, small_dir, "published_ratios")
    # A made-up second version of some rows: same security and date, other bm.
    revised = published.limit(20).withColumn("bm", F.coalesce(F.col("bm"), F.lit(0.0)) + 0.5)
    land(published, landing, "published_ratios")
    land(published.limit(100), landing, "published_ratios")
    ingest.ingest_published(ingest.read_stream(spark, landing, "published_ratios", max_files_per_trigger=1), paths)
    land(revised, landing, "published_ratios")
    ingest.ingest_published(ingest.read_stream(spark, landing, "published_ratios"), paths)
    want = published.unionByName(revised).distinct()
    assert same_rows(ingest.read_ingested_published(spark, paths), want)


def test_dividend_totals_count_each_row_once(spark, small_dir, landing, paths):
    cols = ["gvkey", "iid", "datadate", "curcddvm", "dvrate"]
    dividends = read_input(spark, small_dir, "dividends", cols)
    first = dividends.where(F.col("datadate") < F.lit("2015-01-01"))
    second = dividends.where(F.col("datadate") >= F.lit("2015-01-01"))
    repeated = dividends.where(F.col("curcddvm") == "USD").limit(30)

    land(first, landing, "dividends")
    ingest.maintain_dividend_rates(ingest.read_stream(spark, landing, "dividends", cols), paths)
    assert same_rows(ingest.current_dividend_rates(spark, paths), screens.usd_dividend_rates(first))

    land(second, landing, "dividends")
    land(repeated, landing, "dividends")
    ingest.maintain_dividend_rates(ingest.read_stream(spark, landing, "dividends", cols), paths)
    want = screens.usd_dividend_rates(first.unionByName(second).unionByName(repeated))
    assert same_rows(ingest.current_dividend_rates(spark, paths), want)

    drop_last_commit(paths.checkpoint)
    ingest.maintain_dividend_rates(ingest.read_stream(spark, landing, "dividends", cols), paths)
    assert same_rows(ingest.current_dividend_rates(spark, paths), want)


def test_statement_upsert_takes_latest_version(spark, small_dir, landing, paths, tmp_path):
    statements = read_input(spark, small_dir, "fundamentals")
    keys = ingest.STATEMENT_KEY
    # Made-up restatements of a few reports: total assets raised by 1000.
    # Written once, so the comparison sees exactly the rows that landed.
    (
        statements.dropDuplicates(keys).orderBy(*keys).limit(10)
        .withColumn("at", F.coalesce(F.col("at"), F.lit(0.0)) + 1000.0)
        .write.parquet(str(tmp_path / "restated"))
    )
    restated = spark.read.parquet(str(tmp_path / "restated"))
    land(statements, landing, "fundamentals")
    ingest.upsert_statements(ingest.read_stream(spark, landing, "fundamentals", with_arrival=True), paths)
    land(restated, landing, "fundamentals")
    ingest.upsert_statements(ingest.read_stream(spark, landing, "fundamentals", with_arrival=True), paths)

    current = ingest.current_statements(spark, paths, FUNDAMENTALS)
    assert current.columns == FUNDAMENTALS.fieldNames()
    assert current.count() == statements.select(*keys).distinct().count()
    assert current.groupBy(*keys).count().where("count > 1").count() == 0
    got = current.join(restated.select(*keys), keys, "left_semi").select(*current.columns)
    assert same_rows(got, restated)


def test_statement_versions_in_one_file_keep_the_last_row(spark, small_dir, landing, paths, tmp_path):
    statements = read_input(spark, small_dir, "fundamentals").where("gvkey IS NOT NULL")
    first = statements.orderBy(*ingest.STATEMENT_KEY).limit(1).withColumn("at", F.lit(9.0))
    # Made-up versions of one report in one file: the last one has the smallest amount.
    later = [first.withColumn("at", F.lit(amount)) for amount in (12.0, 3.0)]
    land(first.union(later[0]).union(later[1]).coalesce(1), landing, "fundamentals")
    ingest.upsert_statements(ingest.read_stream(spark, landing, "fundamentals", with_arrival=True), paths)
    assert [r["at"] for r in ingest.current_statements(spark, paths, FUNDAMENTALS).collect()] == [3.0]
