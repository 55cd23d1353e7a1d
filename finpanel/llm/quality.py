"""Score documents for quality with an additive model over measures of their whole text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finpanel.llm.additive_model import AdditiveModel
from finpanel.llm.text_scan import mix, plain_words, scan_texts

SAMPLE_ROWS = 20_000  # labelled documents that the model is fitted to, chosen by a hash of their id
KEEP_FROM = 0.3  # least score of a document that is kept
_MARKS = [ord(c) for c in "!|#$%&*.,"]


def text_measures(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Measures (columns) of each text: length, words, repetition, case, digits, marks and lines."""
    words = plain_words(data, bounds)
    n = np.maximum(words.counts, 1)
    size = np.maximum(np.diff(bounds), 1)

    def share(mask: np.ndarray, of: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return (total[at[1:]] - total[at[:-1]]) / of

    text = words.text
    distinct = np.unique(mix(words.hash + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    same = np.zeros(len(words.hash), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (text[1:] == text[:-1])
    columns = [
        np.log1p(words.counts),
        share(words.end - words.start, n, words.first),
        np.bincount(text[distinct], minlength=len(n)) / np.sqrt(n),
        share(same, n, words.first),
        share((data >= 65) & (data <= 90), size, bounds),
        share((data >= 48) & (data <= 57), size, bounds),
        share(data >= 128, size, bounds),
        share(data == 10, n, bounds),
        *(share(data == mark, n, bounds) for mark in _MARKS),
    ]
    return np.stack(columns, axis=1).astype(np.float64)


MEASURES = 8 + len(_MARKS)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Model of `labels.quality` (doc_id, quality 0 or 1) from at most `sample_rows` labelled documents.

    Labels that are null, or have a null id or no document, are left out.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    fields = T.StructType([T.StructField(f"m{k}", T.DoubleType()) for k in range(MEASURES)])
    rows = scan_texts(labelled, "text", fields, lambda d, b: list(text_measures(d, b).T), ["doc_id", "quality"])
    rows = rows.toPandas().sort_values(["doc_id", "quality"])
    return AdditiveModel.fit(rows[fields.names].to_numpy(np.float64), rows["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: AdditiveModel, keep: Sequence[str] | None = None) -> DataFrame:
    """docs with `score`, the probability of good quality; null texts score as empty ones.

    `keep` names the columns of docs to return, by default all; a column named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = T.StructType([T.StructField("score", T.DoubleType())])
    return scan_texts(docs, "text", fields, lambda d, b: [shared.value.score(text_measures(d, b))], keep or docs.columns)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with their own columns, that score KEEP_FROM or more under a model fitted to the labels."""
    packed = docs.select(F.struct("*").alias("document"), "text")
    return score_quality(packed, fit_quality_model(docs, labels)).where(F.col("score") >= KEEP_FROM).select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document of the folder; a fifth of the documents is never learned from."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(docs, fit_quality_model(docs, labels.where(~held_out)), ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
