"""Exact quantiles per group, whatever its size.

Equal values are counted first, inside every scan task.  `ranks.ranked_values`
then ranks the distinct values, and the order statistics that a quantile lies
between are picked by their ranks.  The result is that of Spark's `percentile`,
which would gather all distinct values of a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.operators.ranks import ranked_values


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles of `value` per group of `keys`: keys, n, q0 .. q(k-1).

    One row per group present in `df`; NULL values are skipped, and a group
    whose values are all NULL has n = 0 and NULL quantiles.  Infinite
    values count (they sort first or last).  A quantile p lies at position
    p(n-1) between the ordered values.  For several value columns, unpivot
    them into `keys + [name]` groups first.  The input is scanned once.
    """
    if not keys:
        return exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, probs).drop("_all")
    rows = df.select(*keys, F.col(value).cast("double").alias("_v"))
    ranked = ranked_values(rows.groupBy(*keys, "_v").agg(F.count("_v").alias("_n")), keys, "_v", "_n")
    first, last = F.col("smaller"), F.col("smaller") + F.col("_n") - 1

    def place(p: float):
        return F.lit(p) * (F.col("total") - 1)

    def at(rank):
        return F.max(F.when((first <= rank) & (rank <= last), F.col("_v")))

    picked = ranked.groupBy(*keys).agg(
        F.max("total").alias("total"),
        *[at(F.floor(place(p))).alias(f"_low{i}") for i, p in enumerate(probs)],
        *[at(F.ceil(place(p))).alias(f"_high{i}") for i, p in enumerate(probs)],
    )
    out = []
    for i, p in enumerate(probs):
        low, high, share = F.col(f"_low{i}"), F.col(f"_high{i}"), place(p) - F.floor(place(p))
        out.append(F.when(low == high, low).otherwise((1 - share) * low + share * high).alias(f"q{i}"))
    return picked.select(*keys, F.col("total").alias("n"), *out)
