"""Reading the five accounting and price inputs from a relational database.

Each table is read over JDBC in parallel slices: one Spark task per slice,
each sending its own `SELECT ... WHERE <slice>` to the database.  Slices
are half-open ranges of one column per table, chosen so that they spread
the rows and line up with the screens' own range filters; the first slice
also takes the NULLs, so every row is read exactly once.  Column selection
and the screens' filters are pushed into each slice's query by Spark, and
the driver fetches rows in batches of `fetch_size` instead of whole result
sets.  Values are cast to the declared schemas at the boundary, exactly as
for Parquet inputs, so the rest of the pipeline does not know the source.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from finpanel.plans.panel_build import RAW_INPUT_COLUMNS, PanelInputs
from finpanel.sources.tables import conform
from finpanel.sources.schemas import INPUT_SCHEMAS

# Slice column per input, and the default number of slices (about the
# relative sizes of the tables; link histories are small enough for one).
SLICE_COLUMNS = {
    "fundamentals": "fyear",
    "security_month": "mthcaldt",
    "link_history": None,
    "pension": "datadate",
    "dividends": "datadate",
}
DEFAULT_SLICES = {"fundamentals": 32, "security_month": 256, "link_history": 1, "pension": 8, "dividends": 256}


@dataclass(frozen=True)
class JdbcConnection:
    """Where the tables live: JDBC URL, driver properties (user, password, driver, SSL) and schema."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    schema: str | None = None
    fetch_size: int = 10_000

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}" if self.schema else name

    def reader_properties(self) -> dict[str, str]:
        return {**self.properties, "fetchsize": str(self.fetch_size)}


def _literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    return str(int(value))


def range_predicates(column: str, boundaries: list) -> list[str]:
    """WHERE fragments that cover every row exactly once.

    With boundaries b1 < ... < bk: `col < b1 OR col IS NULL`, then
    `b(i) <= col < b(i+1)`, then `col >= bk`.
    """
    bounds = sorted(set(boundaries))
    if not bounds:
        return ["1 = 1"]
    out = [f"({column} < {_literal(bounds[0])} OR {column} IS NULL)"]
    for lo, hi in zip(bounds, bounds[1:]):
        out.append(f"({column} >= {_literal(lo)} AND {column} < {_literal(hi)})")
    out.append(f"({column} >= {_literal(bounds[-1])})")
    return out


def equal_width_boundaries(lo, hi, slices: int) -> list:
    """Inner boundaries splitting [lo, hi] into `slices` ranges of equal width (ints or dates)."""
    if lo is None or hi is None or slices <= 1 or lo == hi:
        return []
    if isinstance(lo, dt.date):
        span = (hi - lo).days
        step = max(1, span // slices)
        return [lo + dt.timedelta(days=step * i) for i in range(1, slices) if step * i < span]
    span = int(hi) - int(lo)
    step = max(1, span // slices)
    return [int(lo) + step * i for i in range(1, slices) if step * i < span]


def column_bounds(spark: SparkSession, conn: JdbcConnection, name: str, column: str):
    """(min, max) of one column, by a one-row query the database answers from its index or a scan."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {conn.table(name)}) bounds"
    row = spark.read.jdbc(conn.url, query, properties=conn.reader_properties()).first()
    return row["lo"], row["hi"]


def read_jdbc_table(spark: SparkSession, conn: JdbcConnection, name: str, columns=None,
                    slices: int | None = None, boundaries: list | None = None) -> DataFrame:
    """Read input table `name` in parallel slices, conformed to its declared schema.

    `boundaries` fixes the slice edges (for example one per year); without
    it the column's range is split into `slices` equal-width ranges.
    """
    column = SLICE_COLUMNS[name]
    slices = slices or DEFAULT_SLICES[name]
    if column and boundaries is None and slices > 1:
        lo, hi = column_bounds(spark, conn, name, column)
        boundaries = equal_width_boundaries(lo, hi, slices)
    props = conn.reader_properties()
    if column and boundaries:
        df = spark.read.jdbc(conn.url, conn.table(name), predicates=range_predicates(column, boundaries),
                             properties=props)
    else:
        df = spark.read.jdbc(conn.url, conn.table(name), properties=props)
    return conform(df, INPUT_SCHEMAS[name], columns, source=name)


def read_jdbc_inputs(spark: SparkSession, conn: JdbcConnection, slices: dict[str, int] | None = None) -> PanelInputs:
    """The five inputs of the firm panel, each read in parallel slices."""
    slices = {**DEFAULT_SLICES, **(slices or {})}
    return PanelInputs(**{
        name: read_jdbc_table(spark, conn, name, cols, slices[name]) for name, cols in RAW_INPUT_COLUMNS.items()
    })
