"""Nearest vectors by inner product with a permutation index.

A vector is represented by the order of its nearest pivots. For every block of vectors each pivot has
an inverted file of the ranks it has among them; summing the files of a query's own nearest pivots
gives the footrule distance between orders. The closest share of each block is ranked again by exact
inner products in double precision. Queries and vectors meet block by block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS = 256
NEAREST_PIVOTS = 64  # pivots that represent a vector
RERANKED = 0.15  # share of a block ranked by inner product, and at least:
LEAST_RERANKED = 200
BLOCK_VECTORS = 10_000
BLOCK_QUERIES = 1_000


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Inverted files: for each pivot (row) its rank in the order of each vector, cut off at NEAREST_PIVOTS."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    ranks = np.empty(order.shape, np.int16)
    np.put_along_axis(ranks, order, np.arange(order.shape[1], dtype=np.int16)[None], axis=1)
    return np.minimum(ranks, NEAREST_PIVOTS).T.copy()


def _first_copies(vectors: np.ndarray, copies: int) -> np.ndarray:
    """Rows without those that equal at least `copies` rows before them."""
    _, which = np.unique(vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel(), return_inverse=True)
    order = np.argsort(which, kind="stable")
    nth = np.arange(len(order)) - np.searchsorted(which[order], which[order])
    return np.sort(order[nth < copies])


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, count: int) -> pd.DataFrame:
    """The `count` best vectors of a block for each query, found by footrule distance."""
    order = np.argsort(ids, kind="stable")
    order = order[_first_copies(vectors[order], count + 1)]  # later copies can't be among the nearest
    ids, vectors = ids[order], vectors[order]
    files = pivot_ranks(vectors, pivots)
    nearest = np.argsort(-(queries @ pivots.T), axis=1, kind="stable")[:, :NEAREST_PIVOTS]
    wanted = min(len(ids), max(LEAST_RERANKED, int(RERANKED * len(ids))))
    exact = vectors.astype(np.float64)
    out = []
    for query_id, query, own in zip(query_ids, queries.astype(np.float64), nearest):
        # Footrule distance but for a constant: pivots that only one order holds count as just beyond the other.
        distance = np.zeros(len(ids), np.int32)
        for rank, pivot in enumerate(own):
            distance += np.abs(files[pivot] - np.int16(rank)) + files[pivot]
        close = np.arange(len(ids))
        if wanted < len(ids):
            close = np.argpartition(distance.astype(np.int64) * len(ids) + close, wanted - 1)[:wanted]
        close = close[ids[close] != query_id]
        score = (exact[close] * query).sum(axis=1)
        best = np.lexsort((ids[close], -score))[:count]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[close[best]], "score": score[best]}))
    return pd.concat(out)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score` of the `count` vectors found nearest to each query.

    Both tables hold whole-number ids and arrays of numbers; a vector isn't its own neighbour, and ties
    go to the smaller id. Null and zero vectors, those with null or non-finite components and those of
    another length than most take no part, nor do rows without an id. Of rows with equal ids one counts.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{embedding}`").cast("array<float>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0)).groupBy("id").agg(F.min("v").alias("v"))

    rows, asked = usable(vectors), usable(queries)
    total, length = rows.agg(F.count("*"), F.mode(F.size("v"), True)).first()
    same_length = F.size("v") == F.lit(length or 0)
    rows, asked = rows.where(same_length), asked.where(same_length)
    sample = np.array([r.v for r in rows.orderBy(F.xxhash64("id")).limit(4 * PIVOTS).collect()], np.float32)
    if not len(sample):
        return asked.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).where("false")
    distinct = np.sort(np.unique(sample, axis=0, return_index=True)[1])
    pivots = vectors.sparkSession.sparkContext.broadcast(sample[distinct][:PIVOTS])

    blocks = -(-total // BLOCK_VECTORS)
    groups = -(-asked.count() // BLOCK_QUERIES) or 1

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = rows.select("id", "v", part(blocks).alias("block"), every(groups).alias("group"))
    asking = asked.select("id", "v", part(groups).alias("group"), every(blocks).alias("block"))

    def search(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(held["id"].to_numpy(), np.stack(held["v"]), asking["id"].to_numpy(), np.stack(asking["v"]), pivots.value, count)

    found = held.groupBy("block", "group").cogroup(asking.groupBy("block", "group")).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors found nearest to every twentieth embedding of the folder."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(rows, rows.where("vec_id % 20 = 0"))
