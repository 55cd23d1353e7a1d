"""Words of Arrow text columns as numpy arrays.

Texts are read straight from the column's byte buffer. Every word gets a 64-bit hash, so later steps
compare numbers instead of strings. A slice of a batch is worked on at a time, which bounds memory by
the slice size (or by one text, where a text is longer).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts: byte range and hash of each; text i holds words first[i] to first[i+1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


class WordScanner:
    """Finds runs of word bytes; bytes that fold to the same value count as equal.

    `kind` also cuts a run between neighbouring bytes whose kinds are 1 and 2, in either order.
    """

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, word_bytes: np.ndarray, fold: np.ndarray | None = None, kind: np.ndarray | None = None) -> None:
        self._is_word = word_bytes
        self._kind = kind
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(self._BASE))
        self._value = values if fold is None else values[fold]
        self._power = self._inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._power) < n:
            n = max(n, 2 * len(self._power))
            for name, base in (("_power", self._BASE), ("_inverse", pow(self._BASE, -1, 1 << 64))):
                factors = np.full(n, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        """Words of the texts data[bounds[i]:bounds[i+1]]; bounds start at 0 and end at len(data)."""
        n = len(data)
        self._grow(n + 1)
        edge = np.zeros(n + 1, bool)
        if self._kind is not None:
            kind = self._kind[data]
            np.equal(kind[1:] + kind[:-1], 3, out=edge[1:-1])
        edge[bounds] = True
        word = np.zeros(n + 2, bool)
        word[1:-1] = self._is_word[data]
        start = np.flatnonzero(word[1:-1] & (edge[:-1] | ~word[:-2]))
        end = np.flatnonzero(word[1:-1] & (edge[1:] | ~word[2:])) + 1
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self._value[data] * self._power[:n], out=total[1:])
        return Words(start, end, mix((total[end] - total[start]) * self._inverse[start]), np.searchsorted(start, bounds))


def ascii_lower() -> np.ndarray:
    """For each byte its value with A-Z lower-cased."""
    code = np.arange(256)
    return np.where((code >= 65) & (code <= 90), code + 32, code)


def _letters_and_digits() -> WordScanner:
    """Words of ASCII letters (case ignored), digits and all characters beyond ASCII."""
    fold = ascii_lower()
    return WordScanner(((fold >= 48) & (fold <= 57)) | ((fold >= 97) & (fold <= 122)) | (fold >= 128), fold)


plain_words = _letters_and_digits()


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words and the text of each; a text with fewer words gives one run."""
    counts = words.counts
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), runs)
    first = words.first[:-1][text] + np.arange(len(text)) - (np.cumsum(runs) - runs)[text]
    last = words.first[1:][text]
    padded = np.append(words.hash, np.zeros(size, np.uint64))
    out = np.zeros(len(text), np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + np.where(first + k < last, padded[first + k], np.uint64(k + 1))
    return mix(out), text


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the bounds of its texts in them; null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows of about `size` bytes of text, with their text bytes and bounds."""
    data, bounds = text_bytes(batch[text])
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
        yield batch.slice(row, end - row), data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """df without columns of these names, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def scan_texts(
    df: DataFrame,
    text: str,
    fields: T.StructType,
    scan: Callable[[np.ndarray, np.ndarray], Sequence[pa.Array | np.ndarray]],
    keep: Sequence[str],
) -> DataFrame:
    """df's columns `keep` and the columns `fields` that scan(text bytes, bounds) returns for a run of rows.

    A kept column that has the name of a new one is left out.
    """
    new = {f.name.lower() for f in fields}
    keep = [c for c in keep if c.lower() not in new]
    schema = T.StructType([*(df.schema[c] for c in keep), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in slices(batch, text):
                found = scan(data, bounds)
                columns = [rows[c] for c in keep] + [x if isinstance(x, pa.Array) else pa.array(x) for x in found]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)


def int_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """List column whose row i is values[bounds[i]:bounds[i+1]]."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
