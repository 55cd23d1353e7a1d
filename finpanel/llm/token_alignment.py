"""Tokens of two tokenizers aligned over the same text, and how often token ids meet in a corpus.

Both tokenizers cut a text's bytes into runs. Every token points to the overlapping token of the other
side that reaches farthest to the right; following these pointers twice as far in every step leads all
tokens of a group to its last one. Tokens of a text that overlap are linked. Texts are aligned in one
pass, which stores each text's distinct links. A second pass counts in how many documents a pair of ids
is linked, and a third one looks these counts up, a slice of the pairs at a time: slices have a fixed
size, and the vocabularies bound their number.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from finpanel.llm.text_scan import slices
from finpanel.sources.store import stored

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# The split of texts before byte pairs are merged, as the tokenizer file's byte-level pre-tokenizer does it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PAIRS_AT_ONCE = 4_000_000  # pairs of ids whose counts are broadcast together: 13 bytes each
COUNTED_AT_ONCE = 8_000_000  # links that a task gathers before it counts them


def tokenizer_file(name: str, path: str | None) -> str:
    """`path`, or the file of this name in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class ByteTokens:
    """A byte-level vocabulary whose ids follow the order of its merges, without special tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        # Printable bytes stand for themselves in the file, the others for characters from 256 on, in order.
        own = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in own)
        character = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {token["content"] for token in vocabulary["added_tokens"]}
        ranks = {bytes(character[c] for c in token): n for token, n in vocabulary["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, n in ranks.items():
            self.bytes[n] = token

    def ids(self, texts: list[str]) -> list[list[int]]:
        """Ids of a blank and each text."""
        return [self._encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A vocabulary of pieces that puts a blank before every text."""

    def __init__(self, path: str) -> None:
        self._pieces = SentencePieceProcessor(model_file=path)
        names = [self._pieces.id_to_piece(n) for n in range(self._pieces.get_piece_size())]
        self.bytes = [bytes([int(name[3:5], 16)]) if self._pieces.is_byte(n) else name.replace("▁", " ").encode() for n, name in enumerate(names)]

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self._pieces.encode(texts, num_threads=1)


# ---------------------------------------------------------------- alignment of token ends

def _ends_before(ends: np.ndarray) -> np.ndarray:
    """For every byte up to the last end, how many ends lie before it: the index of the token that holds it."""
    count = np.zeros(ends[-1] + 2, np.int32)
    count[ends + 1] = 1
    return np.cumsum(count, out=count)


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of both sides the last first-side token of its group.

    Ends are ascending, and both sides end at the same byte.
    """
    farthest_b, farthest_a = _ends_before(b_ends)[a_ends], _ends_before(a_ends)[b_ends]
    last = b_ends[farthest_b] == a_ends
    points_to = np.concatenate([np.where(last, np.arange(len(a_ends)), len(a_ends) + farthest_b), farthest_a])
    while True:
        further = points_to[points_to]
        if np.array_equal(further, points_to):
            return points_to[: len(a_ends)], points_to[len(a_ends) :]
        points_to = further


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all overlapping pairs: each lies between two neighbouring ends of either side."""
    end = np.zeros(a_ends[-1] + 1, bool)
    end[a_ends] = end[b_ends] = True
    ends = np.flatnonzero(end)
    return _ends_before(a_ends)[ends], _ends_before(b_ends)[ends]


def _decimals(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Digits of 0 to size - 1, right-aligned before a free place, and which places are used."""
    width = len(str(size - 1))
    number = np.arange(size)[:, None]
    power = 10 ** np.arange(width - 1, -1, -1)
    used = (number >= power) | (power == 1)
    digits = (number // power % 10 + ord("0")).astype(np.uint8)
    return np.pad(digits, ((0, 0), (0, 1))), np.pad(used, ((0, 0), (0, 1)), constant_values=True)


class Aligner:
    """Aligns texts; keeps both vocabularies."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.sides = [ByteTokens(byte_file), PieceTokens(piece_file)]
        self.lengths = [np.array([len(b) for b in side.bytes]) for side in self.sides]
        self.piece_count = len(self.sides[1].bytes)
        self._digits, self._used = _decimals(max(len(side.bytes) for side in self.sides))

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids and number of tokens of each text, by side. Texts that the pieces don't restore have none."""
        given = [text or "" for text in texts]
        found = [side.ids(given) for side in self.sides]
        restored = self.sides[1].bytes.__getitem__  # byte-level tokens restore every text
        for k, text in enumerate(given):
            if not text or b"".join(map(restored, found[1][k])) != (" " + text).encode():
                found[0][k], found[1][k] = [], []
        counts = [np.array([len(x) for x in ids], np.int64) for ids in found]
        return [np.fromiter(chain.from_iterable(ids), np.int64, int(c.sum())) for ids, c in zip(found, counts)], counts

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """n_a, n_b, n_groups, n_links, groups_sha256, and the bounds, pairs and repeats of each text's distinct links."""
        (a, b), (n_a, n_b) = self.tokens(texts)
        n = len(texts)
        if not len(a):
            zeros = np.zeros(n, np.int64)
            return zeros, zeros, zeros, zeros, [""] * n, np.zeros(n + 1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        a_ends, b_ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        a_last, b_last = last_of_group(a_ends, b_ends)
        is_last = a_last == np.arange(len(a))
        text_of_a = np.repeat(np.arange(n), n_a)
        n_groups = np.bincount(text_of_a[is_last], minlength=n)

        a_at, b_at = overlaps(a_ends, b_ends)
        text = text_of_a[a_at]
        # Text above pair: sorting puts equal links of a text together.
        links = np.sort(text << 40 | a[a_at] * self.piece_count + b[b_at])
        first = np.flatnonzero(np.concatenate([[True], links[1:] != links[:-1]]))
        repeats = np.diff(np.append(first, len(links)))
        bounds = np.searchsorted(links[first] >> 40, np.arange(n + 1))
        number = np.cumsum(is_last) - 1
        groups = self._group_digests(a, b, number[a_last], number[b_last], n_a + n_b)
        return n_a, n_b, n_groups, np.bincount(text, minlength=n), groups, bounds, links[first] & (1 << 40) - 1, repeats

    def _group_digests(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, counts: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as a1,a2|b1;a3|b2,b3."""
        a_after, b_after = np.cumsum(np.bincount(a_group)), np.cumsum(np.bincount(b_group))
        b_before = np.concatenate([[0], b_after[:-1]])
        ids = np.empty(len(a) + len(b), np.int64)
        mark = np.full(len(ids), ord(","), np.uint8)
        ids[np.arange(len(a)) + b_before[a_group]] = a
        ids[np.arange(len(b)) + a_after[b_group]] = b
        mark[a_after + b_before - 1] = ord("|")
        mark[a_after + b_after - 1] = ord(";")
        digits, used = self._digits[ids], self._used[ids]
        digits[:, -1] = mark
        ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[np.concatenate([[0], np.cumsum(counts)])]
        written = digits[used]
        return [hashlib.sha256(written[low : high - 1]).hexdigest() if high > low else "" for low, high in zip(ends[:-1], ends[1:])]


# ---------------------------------------------------------------- the corpus

def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary column whose row i holds values[bounds[i]:bounds[i+1]]."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _values(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """What `_lists` stored: all values, and the bounds of the rows."""
    sizes = np.array([len(x.as_buffer()) for x in column], np.int64)
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, kind), np.concatenate([[0], np.cumsum(sizes)]) // np.dtype(kind).itemsize


def _aligned(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "repeats"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_file, piece_file)
        for batch in batches:
            for rows, _, _ in slices(batch, "text"):
                *numbers, groups, bounds, pairs, repeats = aligner(rows["text"].to_pylist())
                lists = [_lists(pairs.astype(np.uint32), bounds), _lists(repeats.astype(np.uint32), bounds)]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *map(pa.array, numbers), pa.array(groups, pa.string()), *lists], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, repeats binary")


def _pair_counts(aligned: DataFrame, piece_count: int) -> DataFrame:
    """`pair`, `n` (documents that hold it linked), and whether no pair of its first id has a higher `n`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            waiting.append(_values(batch["pairs"], np.uint32)[0])
            if sum(map(len, waiting)) >= COUNTED_AT_ONCE:
                yield counted(waiting)
                waiting = []
        if waiting:
            yield counted(waiting)

    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], names=["pair", "n"])

    counts = stored(aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "linked-tokens")
    first_id = F.floor(F.col("pair") / piece_count)
    highest = counts.groupBy(first_id.alias("first_id")).agg(F.max("n").alias("highest"))
    return counts.join(highest, first_id == F.col("first_id")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def _with_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds to `n_best` and `count_sum` what the links of these pairs contribute."""
    table = counts.toArrow().sort_by("pair")
    known = aligned.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy().astype(np.uint32), table["n"].to_numpy(), table["best"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = known.value
        for batch in batches:
            pairs, bounds = _values(batch["pairs"], np.uint32)
            repeats = _values(batch["repeats"], np.uint32)[0].astype(np.int64)
            at = np.minimum(np.searchsorted(pair, pairs), len(pair) - 1)
            repeats = np.where(pair[at] == pairs, repeats, 0)
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[bounds]) for x in (repeats * best[at], repeats * n[at])]
            for name, added in zip(("n_best", "count_sum"), sums):
                place = batch.schema.get_field_index(name)
                batch = batch.set_column(place, name, pa.array(batch[name].to_numpy() + added))
            yield batch

    return aligned.mapInArrow(run, aligned.schema)


def align_tokens(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """One row per row of docs: numbers of tokens, groups and links, and how usual its links are in the corpus.

    `n_a`, `n_b`: tokens of the byte-level and of the piece vocabulary; `n_groups`: runs of bytes between
    places where both have an end; `n_links`: overlapping pairs of tokens. A pair of ids counts once for
    every row that holds it linked. `n_best`: links whose pair has the highest count of its first id;
    `count_sum`: sum of the counts over all links; `groups_sha256`: checksum of the ids by group. Null and
    empty texts, and texts that a tokenizer doesn't restore byte by byte, have no tokens. Each row counts
    for itself, also with an id that repeats or is null. Other columns are not read.
    """
    files = tokenizer_file(BYTE_FILE, byte_file), tokenizer_file(PIECE_FILE, piece_file)
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    aligned = stored(_aligned(docs, *files), "aligned-tokens")
    counts = stored(_pair_counts(aligned, SentencePieceProcessor(model_file=files[1]).get_piece_size()), "linked-tokens")
    parts = -(-counts.count() // PAIRS_AT_ONCE)
    zero = F.lit(0).cast("long")
    rows = aligned.withColumns({"n_best": zero, "count_sum": zero})
    for part in range(parts):
        rows = _with_counts(rows, counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part))
        if part + 1 < parts:
            rows = stored(rows, "aligned-tokens")
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder in the byte-level and the piece vocabulary, aligned."""
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
