"""Control companies: for every company-year the closest one of its industry, year and size.

Companies of an industry-year are placed in order of size, so that those of a
fitting size are a run of places.  Runs of 1, 2, 4 .. places, each ordered by
book-to-market, are looked through instead of single companies: every wanted run
consists of a few of them, and the closest book-to-market in each is the row
before or after.  The work grows with n log n, not with all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.operators.ranks import ranked_values

SMALLEST, LARGEST = 0.7, 1.3  # size of a control company as a share of the company's own
TOP_LEVEL = 20  # runs are at most 2 ** TOP_LEVEL places long, which bounds what one task orders

GROUP = ["fyear", "ff49"]
ROW = ["gvkey", "datadate"]


def eligible_rows(firm: DataFrame, beg_yr: int, end_yr: int) -> DataFrame:
    """Classified company-years with a finite book-to-market and a finite size other than 0."""
    infinite = float("inf")
    size = F.abs("mcap")
    usable = F.col("ff49").isNotNull() & (F.abs("bm") < infinite) & (size > 0) & (size < infinite)
    return firm.where(F.col("fyear").between(beg_yr, end_yr) & usable).select(*ROW, *GROUP, size.alias("size"), "bm")


def _placed(rows: DataFrame) -> DataFrame:
    """`place` of each row by size in its group, and the run `from` .. `to` (exclusive) of fitting sizes."""
    wanted = [("place", 1.0, 1), ("from", SMALLEST, 0), ("to", LARGEST, 0)]
    ends = rows.select(*ROW, *GROUP, F.inline(F.array(*[
        F.struct(F.lit(what).alias("what"), (F.col("size") * share).alias("value"), F.lit(n).alias("n"))
        for what, share, n in wanted])))
    ranked = ranked_values(ends.groupBy(*GROUP, "value").agg(F.sum("n").alias("n")), GROUP, "value", "n")
    at = F.when(F.col("what") == "to", F.col("smaller") + F.col("n")).otherwise(F.col("smaller"))
    found = ends.drop("n").join(ranked, [*GROUP, "value"]).groupBy(*ROW).agg(
        *[F.max(F.when(F.col("what") == what, at)).alias(what) for what, _, _ in wanted])
    equal = Window.partitionBy(*GROUP, "size").orderBy(*ROW)
    return rows.join(found, ROW).withColumn("place", F.col("place") + F.row_number().over(equal) - 1)


def _runs_between(start: Column, end: Column) -> Column:
    """Runs (level, number) that together hold the places from `start` to before `end`.

    Run k of a level holds places k * 2^level and on.  A level gives its run at
    either end that the next level cannot join with a neighbour.
    """
    top = F.least(F.lit(TOP_LEVEL), F.floor(F.log2(F.greatest(end - start, F.lit(1)))).cast("int"))

    def of_level(level: Column) -> Column:
        width = F.pow(F.lit(2.0), level)
        first, last = F.ceil(start / width), F.floor(end / width) - 1
        some = F.array_distinct(F.filter(
            F.array(F.when(first % 2 == 1, first), F.when(last % 2 == 0, last)), lambda k: k.isNotNull()))
        every = F.when(level == TOP_LEVEL, F.sequence(first, last)).otherwise(some)
        return F.transform(F.when(first <= last, every).otherwise(F.array().cast("array<bigint>")),
                           lambda k: F.struct(level.alias("level"), k.alias("run")))

    return F.flatten(F.transform(F.sequence(F.lit(0), top), of_level))


def control_firms(firm: DataFrame, beg_yr: int, end_yr: int) -> DataFrame:
    """One row per eligible company-year with its control company; the control columns are NULL without one.

    A control is another company's eligible row of the same fiscal year and
    industry, of 0.7 to 1.3 times the size, with the smallest difference in
    book-to-market; ties go to the smallest gvkey, then the earliest datadate.
    """
    placed = _placed(eligible_rows(firm, beg_yr, end_yr)).checkpoint()
    # A company has at most one report a month, so few places are its own; the fitting run is cut there.
    own = F.array_sort(F.collect_list("place").over(Window.partitionBy(*GROUP, "gvkey")))
    stops = F.concat(F.array(F.col("from") - 1), F.filter("own", lambda p: (p >= F.col("from")) & (p < F.col("to"))))
    cuts = F.arrays_zip(stops.alias("a"), F.concat(F.slice(stops, 2, F.size(stops)), F.array("to")).alias("b"))
    asking = placed.withColumn("own", own).select(*ROW, *GROUP, "bm", F.explode(cuts).alias("cut")).where(
        "cut.a + 1 < cut.b").select(*ROW, *GROUP, "bm", F.inline(_runs_between(F.col("cut.a") + 1, F.col("cut.b"))))

    largest = F.max("place").over(Window.partitionBy(*GROUP))
    levels = F.sequence(F.lit(0), F.least(F.lit(TOP_LEVEL), F.floor(F.log2(F.greatest(largest, F.lit(1)))).cast("int")))
    held = placed.select(*ROW, *GROUP, "size", "bm", "place", levels.alias("levels")).select(
        *ROW, *GROUP, "size", "bm", F.inline(F.transform("levels", lambda k: F.struct(
            k.alias("level"), F.floor(F.col("place") / F.pow(F.lit(2.0), k)).alias("run")))))

    both = held.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    run = Window.partitionBy(*GROUP, "level", "run")
    ties = [F.desc("gvkey"), F.desc("datadate")]  # the last row seen then has the smallest gvkey
    below = run.orderBy("bm", F.desc("asks"), *ties).rowsBetween(Window.unboundedPreceding, 0)
    above = run.orderBy(F.desc("bm"), "asks", *ties).rowsBetween(Window.unboundedPreceding, 0)
    company = F.when(~F.col("asks"), F.struct(*ROW, "size", "bm"))
    near = both.withColumns({name: F.last(company, ignorenulls=True).over(w) for name, w in
                             (("below", below), ("above", above))}).where("asks")
    distance = [F.when(F.col(c).isNotNull(), F.struct(
        F.abs(F.col(f"{c}.bm") - F.col("bm")).alias("apart"), F.col(c).alias("control"))) for c in ("below", "above")]
    # Structs compare field by field: distance first, then gvkey and datadate.
    closest = near.groupBy(*ROW).agg(F.min(F.least(*distance)).alias("best")).select(*ROW, "best.control")
    return placed.join(closest, ROW, "left").select(
        *ROW, *GROUP, F.col("control.gvkey").alias("control_gvkey"), F.col("control.datadate").alias("control_datadate"),
        (F.col("control.size") / F.col("size")).alias("size_ratio"), (F.col("control.bm") - F.col("bm")).alias("bm_diff"))
