"""Arithmetic with the missing-value rules of the ratio method.

Spark's `/` returns NULL (or raises under ANSI mode) when the divisor is
zero.  Financial ratios must instead follow IEEE: a nonzero amount over a
zero gives an infinity whose sign follows both operands (including the sign
of a negative zero), while 0/0 and Inf/Inf are undefined and become NULL.
Infinities stay in the firm panel and are cleaned only after aggregation.

Each helper exists in two forms: `*_sql` returns Spark SQL text over SQL
operands (column names or expressions), and the Column form wraps that text
in one `F.expr`.  Wide projections are built from the text form so that a
plan of many ratios costs one JVM call per output column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_DOUBLE_SQL = "CAST(NULL AS DOUBLE)"


def _sql(x) -> str:
    if isinstance(x, str):
        return f"`{x}`" if x.isidentifier() else f"({x})"
    raise TypeError("SQL operands are column names or SQL expression strings")


def nan_to_null_sql(x: str) -> str:
    """NaN becomes NULL; every other value, NULL included, passes unchanged."""
    return f"nanvl(CAST({_sql(x)} AS DOUBLE), {NULL_DOUBLE_SQL})"


def ratio_divide_sql(numerator: str, denominator: str) -> str:
    """IEEE division with NULL for undefined results (see `ratio_divide`)."""
    n, d = _sql(numerator), _sql(denominator)
    return (
        f"nanvl(CASE WHEN {d} = 0 THEN {n} * power({d}, -1.0) ELSE try_divide({n}, {d}) END, "
        f"{NULL_DOUBLE_SQL})"
    )


def null_skipping_sum_sql(*terms: str) -> str:
    """Row-wise sum skipping missing (NULL or NaN) terms; NULL when all are missing."""
    cleaned = [nan_to_null_sql(t) for t in terms]
    total = " + ".join(f"coalesce({c}, 0.0D)" for c in cleaned)
    return f"CASE WHEN coalesce({', '.join(cleaned)}) IS NOT NULL THEN {total} END"


def finite_or_null_sql(x: str) -> str:
    """NaN, +Inf and -Inf become NULL."""
    v = _sql(x)
    return f"CASE WHEN NOT isnan({v}) AND abs({v}) != double('inf') THEN {v} END"


def nan_to_null(x) -> Column:
    """Column form of `nan_to_null_sql`; accepts a Column or a column name."""
    if isinstance(x, str):
        return F.expr(nan_to_null_sql(x))
    return F.nanvl(x.cast("double"), F.lit(None).cast("double"))


def ratio_divide(numerator, denominator) -> Column:
    """IEEE division with NULL for undefined results.

    NULL if either side is NULL; x/0 is +Inf or -Inf by the signs of x and
    of the zero; 0/0 and Inf/Inf are NULL; otherwise the double quotient.
    Safe under ANSI mode: a zero divisor goes through power(d, -1), which is
    +Inf for 0.0 and -Inf for -0.0.  Operands are column names, SQL text or
    Columns.
    """
    if isinstance(numerator, str) and isinstance(denominator, str):
        return F.expr(ratio_divide_sql(numerator, denominator))
    n = (F.expr(numerator) if isinstance(numerator, str) else numerator).cast("double")
    d = (F.expr(denominator) if isinstance(denominator, str) else denominator).cast("double")
    quotient = F.when(d == 0, n * F.pow(d, F.lit(-1.0))).otherwise(F.try_divide(n, d))
    return F.nanvl(quotient, F.lit(None).cast("double"))


def null_skipping_sum(*terms) -> Column:
    """Column form of `null_skipping_sum_sql`; terms are column names or SQL text."""
    return F.expr(null_skipping_sum_sql(*terms))


def finite_or_null(x) -> Column:
    """NaN, +Inf and -Inf become NULL; accepts a Column or a column name."""
    if isinstance(x, str):
        return F.expr(finite_or_null_sql(x))
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
