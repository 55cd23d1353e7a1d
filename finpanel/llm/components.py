"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or other) neighbours, and so the node, to its smallest neighbour."""
    if larger:
        links = links.union(links.select("b", "a"))
    smallest = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.join(smallest, "a")
    if larger:
        moved = moved.where("b > a")
    own = smallest.select(F.col("a"), F.col("least"))
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (out if larger else out.union(own)).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns `node` and `component` (its smallest node) of every node in links (a, b), save the smallest ones.

    Links may repeat, point either way or join a node to itself. Rounds go on until no link changes,
    which takes about the logarithm of the longest path; each round is checkpointed.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        links = _to_smallest(_to_smallest(links, larger=True).checkpoint(), larger=False).checkpoint()
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
