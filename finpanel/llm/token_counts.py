"""Token counts of documents that are kept up to date under edits.

A document's words are gathered in leaves of a segment tree whose nodes hold token counts. An edit
re-encodes the leaves that it touches, up to the blanks around them, and updates the sums above them;
the rest of the text is not encoded again.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finpanel.llm.personal_data import KINDS, find_personal_data
from finpanel.llm.text_scan import int_lists, scan_texts, text_bytes
from finpanel.llm.word_tokens import WordTokens, tokenizer_path

LEAF_BYTES = 512  # a leaf ends at the first word that begins this far on
STATE = T.StructType([T.StructField("leaf_ends", T.ArrayType(T.IntegerType())), T.StructField("tree", T.ArrayType(T.IntegerType()))])


def _width(leaves: int) -> int:
    return 1 << max(leaves - 1, 0).bit_length()


def sum_tree(leaves: np.ndarray) -> np.ndarray:
    """Segment tree: node 1 is the root, node k has the nodes 2k and 2k + 1, leaves fill the last level."""
    level = np.zeros(_width(len(leaves)), np.int64)
    level[: len(leaves)] = leaves
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).sum(axis=1))
    return np.concatenate([np.zeros(1, np.int64), *levels[::-1]]).astype(np.int32)


class _Counter:
    """Token counts by one tokenizer; made anew in each process."""

    def __init__(self, path: str) -> None:
        self._path, self._words = path, None

    def __reduce__(self) -> tuple:
        return _Counter, (self._path,)

    def leaves(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End (in characters of its text) and token count of every leaf, and the leaves' bounds by text."""
        self._words = self._words or WordTokens(self._path)
        lengths, first, start = self._words.lengths(data, bounds)
        total = np.concatenate([[0], np.cumsum(lengths)])
        after_blank = start[(start > 0) & np.isin(data[start - 1], (10, 32))]
        _, nth = np.unique(after_blank // LEAF_BYTES, return_index=True)
        cuts = np.unique(np.concatenate([bounds, after_blank[nth]]))
        counts = np.diff(total[np.searchsorted(start, cuts)])
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        text = np.searchsorted(bounds, cuts[:-1], side="right") - 1
        return characters[cuts[1:]] - characters[bounds[text]], counts, np.searchsorted(text, np.arange(len(bounds)))

    def count(self, text: str) -> int:
        self._words = self._words or WordTokens(self._path)
        return int(self._words.lengths(*text_bytes(pa.array([text])))[0].sum())


def build_token_trees(docs: DataFrame, text: str = "text", tokenizer: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """docs with `leaf_ends` (characters) and `tree` (token counts; the total is its second entry).

    Null and empty texts have no leaves and a tree of zeros. `keep` names the columns to return, by
    default all; columns named like the new ones are replaced.
    """
    counter = _Counter(tokenizer_path(tokenizer))

    def scan(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        ends, counts, first = counter.leaves(data, bounds)
        trees = [sum_tree(counts[a:b]) for a, b in zip(first[:-1], first[1:])]
        sizes = np.cumsum([0, *map(len, trees)])
        return [int_lists(ends.astype(np.int32), first), int_lists(np.concatenate(trees), sizes)]

    return scan_texts(docs, text, STATE, scan, keep or docs.columns)


def edit_tree(text: str, ends: list[int], tree: list[int], edits: list[dict], counter: _Counter) -> tuple[str, list[int], list[int], int]:
    """Text, leaf ends and tree after the edits, and how many characters were encoded again.

    Edits (start, end, replacement) count in the text before any of them and don't overlap.
    """
    encoded = 0
    ends, tree = (list(ends), list(tree)) if ends else ([0], [0, 0])
    width = len(tree) // 2
    for edit in sorted(edits, key=lambda e: (e["start"], e["end"]), reverse=True):
        start, end = edit["start"], edit["end"]
        first = min(bisect_right(ends, start), len(ends) - 1)
        last = max(first, min(bisect_right(ends, end), len(ends) - 1))  # a leaf whose blank goes joins the next one
        begin = ends[first - 1] if first else 0
        region = text[begin:start] + edit["replacement"] + text[end : ends[last]]
        text = text[:begin] + region + text[ends[last] :]
        encoded += len(region)
        moved = begin + len(region) - ends[last]
        ends = ends[:first] + [begin + len(region)] * (last - first + 1) + [e + moved for e in ends[last + 1 :]]
        for leaf in range(first, last + 1):
            node = width + leaf
            change = (counter.count(region) if leaf == first else 0) - tree[node]
            while node:
                tree[node] += change
                node //= 2
    return text, ends, tree, encoded


def apply_edits(trees: DataFrame, text: str = "text", edits: str = "edits", tokenizer: str | None = None) -> DataFrame:
    """trees with text, `leaf_ends` and `tree` brought up to date, and `encoded`: characters encoded again.

    `edits` is an array of (start, end, replacement) in characters; rows where it is null or empty stay
    as they are.
    """
    counter = _Counter(tokenizer_path(tokenizer))
    schema = T.StructType([*(f for f in trees.schema if f.name != "encoded"), T.StructField("encoded", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {n: batch[n] for n in schema.names if n != "encoded"}
            state = [columns[c].to_pylist() for c in (text, "leaf_ends", "tree")]
            encoded = [0] * batch.num_rows
            for k, changes in enumerate(columns[edits].to_pylist()):
                if changes:
                    state[0][k], state[1][k], state[2][k], encoded[k] = edit_tree(state[0][k] or "", state[1][k], state[2][k], changes, counter)
            columns |= {c: pa.array(s, columns[c].type) for c, s in zip((text, "leaf_ends", "tree"), state)}
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(encoded, pa.int64())], names=schema.names)

    edited = F.size(F.coalesce(edits, F.array())) > 0
    changed = trees.where(edited).drop("encoded").mapInArrow(run, schema)
    return changed.union(trees.where(~edited).drop("encoded").withColumn("encoded", F.lit(0).cast("long")))


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document before and after its e-mail addresses and phone numbers are masked."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    masks = [k for k in KINDS if k.name in ("email", "phone")]
    found = find_personal_data(docs, kinds=tuple(masks))
    mask = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("["), s["kind"], F.lit("]")).alias("replacement")))
    trees = build_token_trees(found.select("doc_id", "text", mask.alias("edits")))
    trees = trees.withColumn("tokens_before", F.element_at("tree", 2))
    edited = apply_edits(trees)
    return edited.select("doc_id", "tokens_before", F.element_at("tree", 2).alias("tokens"), F.size("edits").alias("edits"), "encoded")
