"""Find benchmark passages in documents by multi-pattern search over words.

A pattern is a window of consecutive words of a benchmark item. The search follows Wu and Manber: a
shift table over blocks of two words tells how far the next possible window end lies ahead, so most
words are never looked at; a block with shift 0 selects the patterns that end with it, and comparing
all their words confirms an occurrence. Many stretches of text are searched side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from finpanel.llm.text_scan import Words, int_lists, plain_words, scan_texts, text_bytes

WINDOW_WORDS = 10
STRETCH = 256  # window ends that one search pointer passes over
PATTERN_TEXT_BYTES = 4 << 20  # benchmark text whose patterns are searched for in one pass


def _blocks(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the block of `size` words that ends at each word."""
    if size == 1:
        return words
    out = words * np.uint64(0x9FB21C651E98DF25)
    out[1:] ^= words[:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    return out ^ (out >> np.uint64(32))


@dataclass
class Patterns:
    """Windows of one length: their words' hashes in order of the last block, items, and the shift table."""

    words: np.ndarray
    items: np.ndarray
    last: np.ndarray
    shift: np.ndarray
    block: int

    @classmethod
    def build(cls, words: np.ndarray, items: np.ndarray) -> Patterns:
        size = words.shape[1]
        block = min(2, size)
        ends = np.stack([_blocks(w, block) for w in words])
        order = np.argsort(ends[:, -1], kind="stable")
        shift = np.full(1 << max(16, words.size.bit_length() + 3), size - block + 1, np.uint8)
        for at in range(block - 1, size):
            slot = (ends[:, at] & np.uint64(len(shift) - 1)).astype(np.int64)
            np.minimum.at(shift, slot, size - 1 - at)
        return cls(words[order], items[order], ends[order, -1], shift, block)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Last word (as an index) and pattern of every occurrence in the texts."""
        size = self.words.shape[1]
        begin, stop = words.first[:-1] + size - 1, words.first[1:]
        stretches = np.maximum(-(-(stop - begin) // STRETCH), 0)
        nth = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = np.repeat(begin, stretches) + nth * STRETCH
        end = np.minimum(at + STRETCH, np.repeat(stop, stretches))
        blocks = _blocks(words.hash, self.block)
        slots = (blocks & np.uint64(len(self.shift) - 1)).astype(np.int64)
        possible = []
        while len(at):
            step = self.shift[slots[at]]
            possible.append(at[step == 0])
            at = at + np.maximum(step, 1)
            inside = at < end
            at, end = at[inside], end[inside]
        ends = np.concatenate([np.zeros(0, np.int64), *possible])
        low, high = np.searchsorted(self.last, blocks[ends], "left"), np.searchsorted(self.last, blocks[ends], "right")
        ends, low, high = ends[high > low], low[high > low], high[high > low]
        found = []
        while len(ends):  # one pattern of each bucket at a time
            same = np.ones(len(ends), bool)
            for k in range(size):
                same[same] = self.words[low[same], k] == words.hash[ends[same] - size + 1 + k]
            found.append((ends[same], low[same]))
            low = low + 1
            left = low < high
            ends, low, high = ends[left], low[left], high[left]
        return tuple(np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (0, 1))


def compile_patterns(texts: Sequence[str | None], window: int = WINDOW_WORDS) -> list[Patterns]:
    """Patterns of all windows of the texts; a text with fewer words than a window is one window."""
    words = plain_words(*text_bytes(pa.array(texts, pa.string())))
    counts = words.counts
    out = []
    for size in np.unique(np.minimum(counts[counts > 0], window)).tolist():
        items = np.flatnonzero(counts >= window if size == window else counts == size)
        runs = counts[items] - size + 1
        item = np.repeat(items, runs)
        begin = words.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs)
        out.append(Patterns.build(words.hash[begin[:, None] + np.arange(size)], item))
    return out


def _search(patterns: list[Patterns], ids: pa.Array, data: np.ndarray, bounds: np.ndarray) -> list[pa.Array | np.ndarray]:
    """Of each text: the number of words, the words inside an occurrence, and the ids of the items found."""
    words = plain_words(data, bounds)
    change = np.zeros(len(words.hash) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    for p in patterns:
        ends, which = p.find(words)
        np.add.at(change, ends - p.words.shape[1] + 1, 1)
        np.add.at(change, ends + 1, -1)
        pairs.append(np.stack([np.searchsorted(words.first, ends, "right") - 1, p.items[which]], axis=1))
    hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    found = np.unique(np.concatenate(pairs), axis=0)
    item_bounds = np.searchsorted(found[:, 0], np.arange(len(bounds)))
    items = pa.ListArray.from_arrays(pa.array(item_bounds, pa.int32()), ids.take(pa.array(found[:, 1])))
    return [words.counts, int_lists(hit, np.searchsorted(hit, words.first)), items]


def _benchmark_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the benchmark, in blocks of about PATTERN_TEXT_BYTES; rows arrive partition by partition."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(item_id, text).where(F.col(text).isNotNull()).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= PATTERN_TEXT_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """docs with `n_words`, `n_hit` (words inside an occurrence of a window) and `item_ids` (items found).

    Words are runs of ASCII letters, digits and characters beyond ASCII, case of ASCII letters ignored.
    Null and empty texts have no words and no hits; items without words are never found; items with
    equal ids count once, and items without an id add hits but no id. `keep` names the columns of docs
    to return, by default all; columns named like the new ones are replaced. A long benchmark is
    searched for in several passes, each over patterns of a bounded amount of text, within one scan.
    """
    keep = list(docs.columns if keep is None else keep)
    found, passes, item_type = docs, 0, benchmark.schema[item_id].dataType
    for ids, texts in _benchmark_blocks(benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast((compile_patterns(texts, window), pa.array(ids, to_arrow_type(item_type))))
        names = [f"_{x}_{passes}" for x in ("words", "hit", "items")]
        kinds = [T.LongType(), T.ArrayType(T.LongType()), T.ArrayType(item_type)]
        fields = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds)])
        carried = [*keep, text, *found.columns[-3 * passes :]] if passes else [*keep, text]
        found = scan_texts(found, text, fields, lambda data, bounds, shared=shared: _search(*shared.value, data, bounds), [*dict.fromkeys(carried)])
        passes += 1
    hit, items = (F.array_distinct(F.flatten(F.array(*[f"_{x}_{k}" for k in range(passes)]))) for x in ("hit", "items"))
    new = {"n_words": F.col("_words_0"), "n_hit": F.size(hit).cast("long"), "item_ids": F.array_compact(items)}
    return found.select(*[f"`{c}`" for c in keep if c.lower() not in new], *[c.alias(n) for n, c in new.items()])


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with their own columns, in which no benchmark window occurs."""
    found = find_benchmark_passages(docs.select(F.struct("*").alias("document"), F.col("text")), benchmark)
    return found.where("n_hit = 0").select("document.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document of the folder with 10-word passages of its benchmark table."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = find_benchmark_passages(docs, benchmark, keep=["doc_id"])
    items = F.concat_ws(",", F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
