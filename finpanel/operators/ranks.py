"""Exact ranks within groups of any size.

`ranked_values` takes one row per group and distinct value, with the number of
rows that hold it, and tells for each value how many rows of its group are
smaller.  All values are sorted once over all partitions, so a group may span
many of them.  The rows that earlier partitions hold of a group are counted per
partition; only the rest is ordered within a partition.  No task ever holds
more than its range of the sorted values, however large a group is or how often
a value repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on `keys` (at least one) with NULL matching NULL; the right side's keys are left out."""
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_rk_{k}" for k in keys])


def ranked_values(values: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """`values` with `smaller`, the rows of the group below the value, and `total`, all its rows.

    `values` has one row for each group of `keys` and each `value`, and `count`
    is the number of rows that it stands for.  A NULL value comes first; give it
    the count 0 unless it shall count.  The sorted values are checkpointed into
    the session's checkpoint folder.
    """
    dealt = values.repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)
    before = F.sum("_held").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = dealt.groupBy(*keys, "_part").agg(F.sum(count).alias("_held")).select(
        *keys, "_part", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_held").over(group).alias("total"))
    in_part = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    within = dealt.withColumn("_within", F.coalesce(F.sum(count).over(in_part), F.lit(0)))
    return null_safe_join(within, parts, [*keys, "_part"]).withColumn(
        "smaller", F.col("_before") + F.col("_within")).drop("_part", "_before", "_within")


def equal_share(classes: int) -> Column:
    """Class from 1 to `classes` of a ranked value: 1 + floor(classes * smaller / total); equal values share one."""
    return (F.floor(F.lit(classes) * F.col("smaller") / F.col("total")) + 1).cast("int")


def class_bounds(rows: DataFrame, keys: list[str], value: str, classes: int) -> DataFrame:
    """Per group of `keys` (never NULL) the columns `bound_1` to `bound_{classes - 1}` between equal shares of its values.

    A value has the class 1 plus the number of bounds below it, as `equal_share` gives it. `rows` are read
    twice. Values are first counted in bands, in every scan task; only those in a band that holds
    a bound are ranked. Bounds and their bands are few, so they are broadcast.
    """
    # Grows with the value; 32 bands lie between a value and its double.
    size = F.rint(32 * F.log2(F.abs(value))) + 40_000
    banded = rows.where(F.col(value).isNotNull()).select(*keys, value, F.coalesce(F.signum(value) * size, F.lit(0.0)).alias("_band"))
    group = Window.partitionBy(*keys)
    lower = F.sum("_held").over(group.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1))
    bands = banded.groupBy(*keys, "_band").agg(F.count(F.lit(1)).alias("_held")).select(
        "*", F.coalesce(lower, F.lit(0)).alias("_lower"), F.sum("_held").over(group).alias("_all"))

    def lies(k: int, first: Column, count: Column) -> Column:
        """Whether the k-th bound, the last value of the first k shares, is among `count` values from place `first` on."""
        place = F.ceil(k * F.col("_all") / classes) - 1
        return (first <= place) & (place < first + count)

    inner = range(1, classes)
    holds = reduce(lambda a, b: a | b, [lies(k, F.col("_lower"), F.col("_held")) for k in inner])
    wanted = F.broadcast(bands.where(holds).drop("_held").checkpoint())
    band = [*keys, "_band"]
    counted = banded.join(wanted.select(*band), band).groupBy(*band, value).agg(F.count(F.lit(1)).alias("_n"))
    first = F.col("_lower") + F.col("smaller")
    return ranked_values(counted, band, value, "_n").join(wanted, band).groupBy(*keys).agg(
        *[F.max(F.when(lies(k, first, F.col("_n")), F.col(value))).alias(f"bound_{k}") for k in inner])
