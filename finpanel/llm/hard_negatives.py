"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

Scores are inner products. Vectors are kept in buckets of similar length, each with a sorted list of
values for every coordinate of their directions. What an anchor still needs to score bounds the angle
to it, and so the values that a vector may have in the anchor's largest coordinates. Only vectors that
lie in all of these ranges are multiplied out. Anchors and vectors meet block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256  # vectors become whole numbers: floor(SCALE * x)
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80  # of the positive's score that a hard negative reaches
BUCKET_VECTORS = 2_000
BLOCK_VECTORS = 20_000
BLOCK_ANCHORS = 1_000
FOCUS = 6  # coordinates of an anchor whose lists are looked up
USEFUL = 0.7  # share of a bucket above which a range is not worth intersecting
ROUNDING = 1e-9


class LengthBucket:
    """Vectors of similar length, and for every coordinate the order of their directions' values."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        self.rows, self.vectors = rows, vectors
        self.longest, self.shortest = lengths.max(), lengths.min()
        directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self._order = np.argsort(directions, axis=0)
        self._values = np.take_along_axis(directions, self._order, axis=0)

    def candidates(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray:
        """Places in the bucket of all vectors that can have an inner product of `least` with the anchor, and some others."""
        everything = np.arange(len(self.rows))
        reached = length * (self.longest if least > 0 else self.shortest)
        if not reached or least <= -reached:
            return everything if least <= 0 else everything[:0]
        if least > reached * (1 + ROUNDING):
            return everything[:0]
        reach = np.arccos(min(least / reached, 1.0))
        focus = np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]
        angle = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low = np.cos(np.minimum(angle + reach, np.pi)) - ROUNDING
        high = np.cos(np.maximum(angle - reach, 0)) + ROUNDING
        found = []
        for k, a, b in zip(focus, low, high):
            values = self._values[:, k]
            start, end = np.searchsorted(values, a), np.searchsorted(values, b, side="right")
            if end - start <= USEFUL * len(values):
                found.append(self._order[start:end, k])
        return np.flatnonzero(np.bincount(np.concatenate(found), minlength=len(everything)) == len(found)) if found else everything


def length_buckets(vectors: np.ndarray) -> list[LengthBucket]:
    """The vectors in buckets of BUCKET_VECTORS, the longest first."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    parts = [order[k : k + BUCKET_VECTORS] for k in range(0, len(order), BUCKET_VECTORS)]
    return [LengthBucket(rows, vectors[rows], lengths[rows]) for rows in parts]


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores; ties go to the smaller id."""
    return np.lexsort((ids, -scores))[:count]


def best_of_label(buckets: list[LengthBucket], ids: np.ndarray, labels: np.ndarray, anchor: np.ndarray, anchor_id: int, label: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the `count` other rows of the anchor's label that score highest."""
    length, least = np.sqrt(anchor @ anchor), -np.inf
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    for bucket in buckets:
        near = bucket.candidates(anchor, length, least)
        rows = bucket.rows[near]
        near = near[(labels[rows] == label) & (ids[rows] != anchor_id)]
        best_ids = np.concatenate([best_ids, ids[bucket.rows[near]]])
        best = np.concatenate([best, bucket.vectors[near] @ anchor])
        first = _first(best, best_ids, count)
        best_ids, best = best_ids[first], best[first]
        if len(best) == count:
            least = best[-1]
    return best_ids, best


def hard_of_others(buckets: list[LengthBucket], ids: np.ndarray, labels: np.ndarray, anchor: np.ndarray, label: int, positives: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each positive's score the ids and scores of the first `count` hard negatives."""
    length = np.sqrt(anchor @ anchor)
    floor = -(-LEAST_PERCENT * positives // 100)
    least = floor.copy()
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    firsts = [np.zeros(0, np.int64)] * len(positives)
    for bucket in buckets:
        near = bucket.candidates(anchor, length, least.min())
        near = near[labels[bucket.rows[near]] != label]
        score = bucket.vectors[near] @ anchor
        fits = (score >= least.min()) & (score <= positives.max())
        kept = np.unique(np.concatenate(firsts)).astype(np.int64)
        best_ids = np.concatenate([best_ids[kept], ids[bucket.rows[near[fits]]]])
        best = np.concatenate([best[kept], score[fits]])
        for k, positive in enumerate(positives):
            within = np.flatnonzero((best <= positive) & (best >= floor[k]))
            firsts[k] = within[_first(best[within], best_ids[within], count)]
            if len(firsts[k]) == count:
                least[k] = best[firsts[k][-1]]
    return ((best_ids[first], best[first]) for first in firsts)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _in_blocks(rows: DataFrame, asking: DataFrame, blocks: int, groups: int, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """search(vectors, anchors) for every block of vectors and of anchors."""

    def part(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = rows.select("*", part(blocks).alias("block")).select("*", every(groups).alias("group"))
    met = asking.select("*", part(groups).alias("group")).select("*", every(blocks).alias("block"))
    return held.groupBy("block", "group").cogroup(met.groupBy("block", "group")).applyInArrow(search, schema)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
    vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`.

    Vectors become whole numbers, floor(SCALE * x). An anchor's positives are the other rows of its label
    with the highest scores. For each, the first rows of other labels are returned that score no more
    than the positive and at least LEAST_PERCENT of it; a positive with a score below 0 has none. Ties go
    to the smaller id. Rows with a null id, label or vector, with null or non-finite components or with
    another length than most take no part. Of rows with equal ids one counts. Other columns are not read.
    Scores must stay below 2^53.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), F.col(f"`{embedding}`").cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        whole = F.transform("v", lambda x: F.floor(x * SCALE).cast("double"))
        one = df.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).groupBy("id").agg(F.min(F.struct("label", whole.alias("v"))).alias("row"))
        return one.select("id", "row.*")

    rows, asked = usable(vectors), usable(anchors)
    total, size = rows.agg(F.count("*"), F.mode(F.size("v"), True)).first()
    same_size = F.size("v") == F.lit(size or 0)
    rows, asked = rows.where(same_size), asked.where(same_size)
    shape = -(-total // BLOCK_VECTORS) or 1, -(-asked.count() // BLOCK_ANCHORS) or 1

    def search_positives(held: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if len(held) and len(asking):
            ids, labels, buckets = held["id"].to_numpy(), held["label"].to_numpy(), length_buckets(_matrix(held["v"]))
            for anchor_id, own, anchor in zip(asking["id"].to_numpy(), asking["label"].to_numpy(), _matrix(asking["v"])):
                near, score = best_of_label(buckets, ids, labels, anchor, anchor_id, own, positives)
                found.append((np.full(len(near), anchor_id), near, score.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), columns)))

    near = _in_blocks(rows, asked, *shape, search_positives, "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    best = near.withColumn("place", place).where(F.col("place") <= positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("scores"))

    def search_negatives(held: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if len(held) and len(asking):
            ids, labels, buckets = held["id"].to_numpy(), held["label"].to_numpy(), length_buckets(_matrix(held["v"]))
            own = zip(asking["id"].to_pylist(), asking["label"].to_pylist(), _matrix(asking["v"]), asking["positive_ids"].to_pylist(), asking["scores"].to_pylist())
            for anchor_id, label_, anchor, positive_ids, scores in own:
                hard = hard_of_others(buckets, ids, labels, anchor, label_, np.array(scores, np.float64), negatives)
                for positive_id, positive, (near, score) in zip(positive_ids, scores, hard):
                    found.append((np.full(len(near), anchor_id), np.full(len(near), positive_id), near, np.full(len(near), positive), score.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
        return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), columns)))

    fields = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = _in_blocks(rows, asked.join(best, "id"), *shape, search_negatives, fields)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return hard.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
