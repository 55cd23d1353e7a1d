"""Pack tokenised documents into training sequences of even attention cost.

A document's cost in a sequence is estimated as LINEAR_COST * n + n * n / capacity for a piece of n
tokens. Pieces are assigned in descending order to the cheapest sequence that still has room. Each
task packs the documents it reads, a block at a time: nothing is shuffled, a block bounds memory, and
a task that runs again gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finpanel.llm.text_scan import slices
from finpanel.llm.word_tokens import WordTokens, tokenizer_path

CAPACITY = 2048
LINEAR_COST = 1.0
BLOCK_TOKENS = 1 << 20
END_ID = 1


def assign(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """Places for pieces shorter than `capacity`: (piece, start in it, length, sequence), in sequence order.

    As few sequences as the tokens fill, the last one as short a power of two as holds the rest. A
    piece that no sequence has room for is cut over those with the most room.
    """
    total = int(lengths.sum())
    sizes = [capacity] * (total // capacity)
    if total % capacity:
        sizes.append(1 << (total % capacity - 1).bit_length())
    room = np.minimum(np.array(sizes, np.int64), capacity)
    cost = np.zeros(len(room))
    placed = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[piece])
        while left:
            fits = room >= left
            at = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            n = min(left, int(room[at]))
            placed.append((piece, start, n, at))
            room[at] -= n
            cost[at] += LINEAR_COST * n + n * n / capacity
            start, left = start + n, left - n
    return placed


def _pack_block(ids: np.ndarray, bounds: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Document, start, length, sequence and offset of every piece of a block, in the order of its ids."""
    total = np.diff(bounds)
    whole = total // capacity
    doc = np.repeat(np.arange(len(total)), whole)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)
    rest = np.flatnonzero(total % capacity)
    placed = np.array(assign(total[rest] % capacity, capacity), np.int64).reshape(-1, 4)
    document = np.concatenate([doc, rest[placed[:, 0]]])
    start = np.concatenate([nth * capacity, (whole * capacity)[rest[placed[:, 0]]] + placed[:, 1]])
    length = np.concatenate([np.full(len(doc), capacity), placed[:, 2]])
    sequence = np.concatenate([np.arange(len(doc)), len(doc) + placed[:, 3]])
    by_sequence = np.argsort(sequence, kind="stable")
    stop = np.cumsum(length[by_sequence])
    before = stop - length[by_sequence]
    first = np.searchsorted(sequence[by_sequence], sequence[by_sequence])
    offset = np.empty(len(length), np.int64)
    offset[by_sequence] = before - before[first]
    order = np.lexsort((start, document))
    return tuple(x[order] for x in (document, start, length, sequence, offset))


def pack_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of at most `capacity` tokens.

    Every document ends with token END_ID; a null or empty text is that token alone. Documents with
    equal ids are packed each for itself. Columns: the id column, `start` and `length` of the piece in
    its document's tokens, `tokens` (little-endian unsigned 32-bit ids), `doc_tokens`, `sequence_id`
    and `offset`. `tokenizer` is the tokenizer file, by default the one in TOKENIZER_DIR. Other columns
    are not read; an empty table gives no pieces.
    """
    path = tokenizer_path(tokenizer)
    long = T.LongType()
    fields = [("start", long), ("length", long), ("tokens", T.BinaryType()), ("doc_tokens", long), ("sequence_id", long), ("offset", long)]
    schema = T.StructType([T.StructField("packed_id", docs.schema[doc_id].dataType)] + [T.StructField(n, t) for n, t in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(path)
        next_sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            nonlocal next_sequence
            names = pa.concat_arrays([h[0] for h in held])
            ids = np.concatenate([h[1] for h in held])
            bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(h[2]) for h in held]))])
            held.clear()
            document, start, length, sequence, offset = _pack_block(ids, bounds, capacity)
            data_bounds = np.concatenate([[0], np.cumsum(length)]) * 4
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(data_bounds), pa.py_buffer(ids.astype("<u4"))])
            columns = [names.take(pa.array(document)), start, length, data.cast(pa.binary()), np.diff(bounds)[document], next_sequence + sequence, offset]
            next_sequence += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=schema.names)

        for batch in batches:
            for rows, data, bounds in slices(batch, text):
                held.append((rows[doc_id], *tokens.ids(data, bounds, END_ID)))
                if sum(len(h[1]) for h in held) >= BLOCK_TOKENS:
                    yield flush()
        if held:
            yield flush()

    return docs.select(doc_id, text).mapInArrow(run, schema).withColumnRenamed("packed_id", doc_id)


def packed_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder packed into sequences of 2048 tokens; tokens as a checksum."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
