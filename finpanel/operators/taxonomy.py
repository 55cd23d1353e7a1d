"""Industry taxonomy: parse code-range text, expand it to a code lookup, classify firms.

A taxonomy file lists headings (`<number> <abbreviation> [description]`)
each followed by inclusive four-digit code ranges (`0100-0199 ...`).  The
first listed range that covers a code decides its industry.

Scale: the parser is a line-level projection plus one window per file (a
file is a few hundred lines); the lookup has at most 10,000 rows per file
because codes have four digits, so it is broadcast with a proven bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.constants import DEFAULT_INDUSTRY, DEFAULT_INDUSTRY_ABBR, DEFAULT_INDUSTRY_DESC

# A range line: optional leading whitespace, then two four-digit codes.
RANGE_PATTERN = r"^[ \t\r]*([0-9]{4})-([0-9]{4})"
# A heading line: number, abbreviation, optional description.
HEADING_PATTERN = r"(?s)^[ \t\r]*([0-9]+)[ \t\r]+([^ \t\r]+)[ \t\r]*(.*)\z"
# Largest number of distinct codes a lookup can hold (four-digit codes).
MAX_LOOKUP_ROWS = 10_000


def _strip_ws(col):
    return F.regexp_replace(F.regexp_replace(col, r"^[ \t\r]+", ""), r"[ \t\r]+\z", "")


def parse_ranges(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) text -> one row per range line, in file order.

    Output: file_name, range_order (= line_no), ff49, ff49_abbr, ff49_desc,
    sic_lo, sic_hi.  Bounds are kept as written (a reversed range stays
    reversed).  A range before any heading has NULL industry columns.
    Copies of a (file_name, line_no) row count once.
    """
    text = (
        lines.dropDuplicates(["file_name", "line_no"])
        .withColumn("_line", F.regexp_replace(F.col("line"), r"\r\z", ""))
        .where(~F.col("_line").rlike(r"^[ \t\r]*\z"))
    )
    is_range = F.col("_line").rlike(RANGE_PATTERN)
    is_heading = ~is_range & F.col("_line").rlike(HEADING_PATTERN)
    heading = F.when(
        is_heading,
        F.struct(
            F.regexp_extract("_line", HEADING_PATTERN, 1).try_cast("int").alias("ff49"),
            F.regexp_extract("_line", HEADING_PATTERN, 2).alias("ff49_abbr"),
            _strip_ws(F.regexp_extract("_line", HEADING_PATTERN, 3)).alias("ff49_desc"),
        ),
    )
    per_file = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    tagged = (
        text.where(is_range | is_heading)
        .select(
            "file_name", "line_no", is_range.alias("_is_range"),
            F.regexp_extract("_line", RANGE_PATTERN, 1).try_cast("int").alias("sic_lo"),
            F.regexp_extract("_line", RANGE_PATTERN, 2).try_cast("int").alias("sic_hi"),
            heading.alias("_heading"),
        )
        .withColumn("_current", F.last("_heading", ignorenulls=True).over(per_file))
    )
    return tagged.where("_is_range").select(
        "file_name",
        F.col("line_no").alias("range_order"),
        F.col("_current.ff49").alias("ff49"),
        F.col("_current.ff49_abbr").alias("ff49_abbr"),
        F.col("_current.ff49_desc").alias("ff49_desc"),
        F.col("sic_lo").alias("sic_lo"),
        F.col("sic_hi").alias("sic_hi"),
    )


def covered_codes(ranges: DataFrame) -> DataFrame:
    """One row per (range, covered code); bounds inclusive in either order."""
    return ranges.withColumn("sic", F.explode(F.sequence("sic_lo", "sic_hi")))


def code_lookup(ranges: DataFrame) -> DataFrame:
    """One row per covered code of one taxonomy: the first listed covering range wins.

    A winner without a heading gets the default industry (49, Other,
    Almost Nothing).  An empty description stays ''.  At most 10,000 rows.
    """
    first = (
        covered_codes(ranges)
        .groupBy("sic")
        .agg(F.min(F.struct("range_order", "ff49", "ff49_abbr", "ff49_desc")).alias("_w"))
    )
    headless = F.col("_w.ff49").isNull()
    return first.select(
        "sic",
        F.coalesce(F.col("_w.ff49"), F.lit(DEFAULT_INDUSTRY)).alias("ff49"),
        F.when(headless, F.lit(DEFAULT_INDUSTRY_ABBR)).otherwise(F.col("_w.ff49_abbr")).alias("ff49_abbr"),
        F.when(headless, F.lit(DEFAULT_INDUSTRY_DESC)).otherwise(F.col("_w.ff49_desc")).alias("ff49_desc"),
    )


def industry_code(sich_col: str = "sich", siccd_col: str = "siccd"):
    """Code used for classification: historical code, else the market-data code."""
    return F.coalesce(F.col(sich_col), F.col(siccd_col)).cast("int")


def assign_industry(df: DataFrame, lookup: DataFrame, code_col: str = "_code") -> DataFrame:
    """Attach ff49, ff49_abbr, ff49_desc by an equi-join of `code_col` to the lookup.

    A NULL code gets no industry; a code without a lookup row gets the
    default industry.  Row count is unchanged: the lookup has one row per
    code, at most 10,000 rows, so it is broadcast.
    """
    looked = df.join(F.broadcast(lookup.withColumnRenamed("sic", code_col)), on=code_col, how="left")
    has_code = F.col(code_col).isNotNull()
    return looked.withColumns({
        "ff49": F.when(has_code, F.coalesce(F.col("ff49"), F.lit(DEFAULT_INDUSTRY))),
        "ff49_abbr": F.when(has_code, F.coalesce(F.col("ff49_abbr"), F.lit(DEFAULT_INDUSTRY_ABBR))),
        "ff49_desc": F.when(has_code, F.coalesce(F.col("ff49_desc"), F.lit(DEFAULT_INDUSTRY_DESC))),
    })


def zero_code_to_null(col_name: str):
    """Industry code 0 means missing; the result is a double."""
    col = F.col(col_name).cast("double")
    return F.when(col != 0, col)
