"""Named streaming jobs over a folder of input tables: (spark, folder) -> DataFrame.

Each job treats `<folder>/<table>.parquet` as a landing location, runs its
stream until every file present has been processed (an available-now
trigger), and returns the committed result read back as a batch table.
Checkpoints and tables live in the session's shared output folder, keyed by
the landing location, so running a job again resumes from its checkpoint:
files already processed are not read again and no row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finpanel.constants import DEFAULT_BEG_YR as BEG, DEFAULT_END_YR as END
from finpanel.sources.schemas import FUNDAMENTALS
from finpanel.streaming import ingest
from finpanel.streaming.ingest import StreamPaths


def price_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Screened common-stock prices ingested as they land, exact repeats collapsed."""
    paths = StreamPaths.for_source(spark, "price_stream_ingest", folder)
    ingest.ingest_prices(ingest.read_stream(spark, folder, "security_month"), paths, BEG, END)
    return ingest.read_ingested_prices(spark, paths)


def published_ratio_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Published ratio rows ingested as they land, exact repeats collapsed."""
    paths = StreamPaths.for_source(spark, "published_ratio_stream_ingest", folder)
    ingest.ingest_published(ingest.read_stream(spark, folder, "published_ratios"), paths)
    return ingest.read_ingested_published(spark, paths)


def dividend_rate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running US-dollar dividend rate per company and date, kept current as rows land."""
    paths = StreamPaths.for_source(spark, "dividend_rate_stream", folder)
    ingest.maintain_dividend_rates(
        ingest.read_stream(spark, folder, "dividends", ["gvkey", "datadate", "curcddvm", "dvrate"]), paths
    )
    return ingest.current_dividend_rates(spark, paths)


def statement_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current statement store after merging every arrived statement version."""
    paths = StreamPaths.for_source(spark, "statement_stream_upsert", folder)
    ingest.upsert_statements(ingest.read_stream(spark, folder, "fundamentals", with_arrival=True), paths)
    return ingest.current_statements(spark, paths, FUNDAMENTALS)
