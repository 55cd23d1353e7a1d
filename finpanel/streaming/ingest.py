"""Structured Streaming ingestion of the inputs as they arrive.

Each job reads a landing location as a file stream (new Parquet files are
picked up as they appear), applies the same declared schema, casts and
screens as the batch pipeline, and writes through a checkpointed query, so
that a restart resumes from the last committed micro-batch.

* `ingest_prices`      screened common-stock prices without exact repeats,
                       appended to a table partitioned by month.
* `ingest_published`   published ratios without exact repeats (NULL equal to
                       NULL), partitioned by year of the publication date.
* `maintain_dividend_rates`  running US-dollar totals per company and date in
                       the state store; each micro-batch logs the changed
                       totals, and the latest entry per key is the current
                       value (`current_dividend_rates`).
* `upsert_statements`  arriving and restated statements appended to a
                       batch-keyed log; the current store keeps the latest
                       version per company, date and reporting format
                       (`current_statements`).

Replay safety.  The deduplicating ingests use Spark's file sink, whose log
of committed files makes each micro-batch appear exactly once.  The change
logs are written by `foreachBatch` under the batch id; a replayed batch
writes the same rows again and readers keep one latest entry per key, so the
result is unchanged.  Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from finpanel.constants import DEFAULT_BEG_YR, DEFAULT_END_YR, PRICE_COLUMNS
from finpanel.operators import screens
from finpanel.sources.schemas import INPUT_SCHEMAS, PRICE_TABLE
from finpanel.sources.store import default_output_dir
from finpanel.sources.tables import conform, table_path

STATEMENT_KEY = ["gvkey", "datadate", "indfmt", "datafmt", "popsrc", "consol"]
BATCH_COL = "batch_id"
MONTH_COL = "month"
YEAR_COL = "year"



@dataclass(frozen=True)
class StreamPaths:
    """Output table and checkpoint folder of one streaming job."""

    table: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        root = root.rstrip("/")
        return cls(table=f"{root}/table", checkpoint=f"{root}/_checkpoint")

    @classmethod
    def for_source(cls, spark: SparkSession, job: str, source: str) -> "StreamPaths":
        """Paths in the shared output folder for `job` fed from landing location `source`.

        The same source always maps to the same checkpoint, so a rerun
        resumes where the last run stopped; another source gets its own.
        """
        tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
        return cls.under(f"{default_output_dir(spark, job)}/{tag}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stream(spark: SparkSession, folder: str, name: str, columns=None,
                max_files_per_trigger: int | None = None, with_arrival: bool = False) -> DataFrame:
    """Stream input table `name` from a folder, conformed to its declared schema.

    `<folder>/<name>.parquet` may be a directory that receives new files, or
    a single file inside `folder` (then the folder is watched for files of
    that name).  With `with_arrival`, the file's modification time and path
    and the row's place in it come along as `_arrived`, `_file` and `_row`
    (the order in which versions landed).
    """
    path = table_path(folder, name)
    physical = spark.read.parquet(path).schema
    reader = spark.readStream.schema(physical)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        raw = reader.parquet(path)
    else:
        raw = reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    keep = ()
    if with_arrival:
        raw = raw.withColumn("_arrived", F.col("_metadata.file_modification_time")).withColumn(
            "_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))
        keep = ("_arrived", "_file", "_row")
    return conform(raw, INPUT_SCHEMAS[name], columns, source=name, keep=keep)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# ------------------------------------------------------------ distinct ingest

def _file_sink(stream: DataFrame, paths: StreamPaths, partition_col: str, available_now: bool, wait: bool,
               interval: str) -> StreamingQuery:
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(partition_col)
        .option("path", paths.table)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
    return _run(_trigger(writer, available_now, interval).start(), wait and available_now)


def distinct_rows(stream: DataFrame) -> DataFrame:
    """Exact repeats dropped across the whole stream, NULL equal to NULL.

    The state store keeps one entry per distinct row, spread over the
    shuffle partitions; with the RocksDB state store provider it lives on
    local disk and is checkpointed incrementally.  No watermark: a repeat
    arriving any time later is still recognised.
    """
    return stream.dropDuplicates()


def ingest_prices(prices_stream: DataFrame, paths: StreamPaths, beg_yr: int = DEFAULT_BEG_YR,
                  end_yr: int = DEFAULT_END_YR, available_now: bool = True, wait: bool = True,
                  interval: str = "1 minute") -> StreamingQuery:
    """Screened common-stock prices without exact repeats, appended to a table partitioned by month.

    A late correction (same security and date, other values) is a new
    distinct row and is kept.  The file sink records each micro-batch's
    files in its log, so readers see only committed batches and a restart
    neither loses nor repeats rows.
    """
    screened = distinct_rows(screens.common_stock_prices(prices_stream, beg_yr, end_yr))
    return _file_sink(screened.withColumn(MONTH_COL, F.trunc("mthcaldt", "month")), paths, MONTH_COL,
                      available_now, wait, interval)


def read_ingested_prices(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.table).select(*PRICE_TABLE.fieldNames())


def ingest_published(published_stream: DataFrame, paths: StreamPaths, available_now: bool = True,
                     wait: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Published ratio rows without exact repeats (NULL equal to NULL), partitioned by year.

    Rows of one (permno, public_date) that differ elsewhere all stay.
    """
    rows = distinct_rows(published_stream)
    return _file_sink(rows.withColumn(YEAR_COL, F.year("public_date")), paths, YEAR_COL,
                      available_now, wait, interval)


def read_ingested_published(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.table).select(*INPUT_SCHEMAS["published_ratios"].fieldNames())


# ------------------------------------------------------------ logs of changes

def _start_foreach(stream: DataFrame, fn, paths: StreamPaths, available_now: bool, wait: bool,
                   interval: str, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(fn).option("checkpointLocation", paths.checkpoint)
    return _run(_trigger(writer, available_now, interval).start(), wait and available_now)


def batch_log_writer(log_path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function: append the batch to the log under `<log>/batch_id=<id>`.

    A batch replayed after a failure carries the same id and, from the same
    input offsets and restored state, the same rows; readers keep the
    latest entry per key, so a second copy changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare is not None else batch
        out.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
            BATCH_COL).parquet(log_path)

    return write


def latest_per_key(log: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Latest log entry per key by `order` (a partial, mergeable max of a struct)."""
    payload = [c for c in log.columns if c not in keys and c not in order]
    best = log.groupBy(*keys).agg(F.max(F.struct(*order, *payload)).alias("_last"))
    return best.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in payload])


def maintain_dividend_rates(dividends_stream: DataFrame, paths: StreamPaths, available_now: bool = True,
                            wait: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Running sum of US-dollar dividend rates per company and date.

    Totals live in the state store, checkpointed with the stream's offsets,
    so a restart continues from the last committed totals and no row is
    counted twice.  Every micro-batch logs the keys whose totals changed.
    The state holds one total per key: the size of the output itself.
    """
    totals = screens.usd_dividend_rates(dividends_stream)
    return _start_foreach(totals, batch_log_writer(paths.table), paths, available_now, wait, interval,
                          output_mode="update")


def current_dividend_rates(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current totals: the latest logged value of each (gvkey, datadate)."""
    log = spark.read.schema("gvkey STRING, datadate DATE, dvrate DOUBLE, batch_id LONG").parquet(paths.table)
    return latest_per_key(log, ["gvkey", "datadate"], [BATCH_COL])


def upsert_statements(statements_stream: DataFrame, paths: StreamPaths, available_now: bool = True,
                      wait: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Append arriving statement versions to a batch-keyed log (see `current_statements`).

    The stream must carry `_arrived`, `_file` and `_row` (see `read_stream`).
    """
    return _start_foreach(statements_stream, batch_log_writer(paths.table), paths, available_now, wait, interval)


def current_statements(spark: SparkSession, paths: StreamPaths, schema: T.StructType) -> DataFrame:
    """Current statement store: the latest arrived version per company, date and format.

    Arrival order is the micro-batch, then the landing file's modification
    time and path, then the row's place in the file.
    """
    log_schema = T.StructType(
        list(schema.fields)
        + [T.StructField("_arrived", T.TimestampType()), T.StructField("_file", T.StringType()),
           T.StructField("_row", T.LongType()), T.StructField(BATCH_COL, T.LongType())]
    )
    log = spark.read.schema(log_schema).parquet(paths.table)
    values = [c for c in schema.fieldNames() if c not in STATEMENT_KEY]
    best = log.groupBy(*STATEMENT_KEY).agg(
        F.max(F.struct(BATCH_COL, "_arrived", "_file", "_row", *values)).alias("_last")
    )
    return best.select(*[F.col(c) if c in STATEMENT_KEY else F.col(f"_last.{c}").alias(c)
                         for c in schema.fieldNames()])
