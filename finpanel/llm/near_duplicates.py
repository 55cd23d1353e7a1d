"""Near-duplicate documents by BagMinHash signatures of their five-word shingles.

A document is a multiset of shingles. Every shingle and weight level has its own random points in
time, drawn from Poisson processes over ranges of levels that double in size, so a signature costs
little however often a shingle repeats. The earliest point of each of the signature's positions
agrees between two documents with a probability equal to their weighted Jaccard similarity.

Documents that agree on a band of positions share a bucket. A tree of likely links through each bucket
is verified on the texts first, which connects most of what is similar. Texts that are still apart from
others of their bucket are then compared with all of these exactly, in cells of bounded size, and each
cell passes on no more links than it takes to connect its texts. Connected documents form a class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finpanel.llm.components import connected_components
from finpanel.llm.text_scan import int_lists, mix, plain_words, scan_texts, shingles, text_bytes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 28
BAND_ROWS = 7  # similar texts share a band in 99.9 of 100 cases or more, texts half alike in 20
PART_SIZE = 1000  # documents that are compared with each other, or with as many others, at a time
LONG_TEXT = 10_000  # bytes of text that count as one more document there
BROADCAST_ENDS = 500_000  # most ends of links that are sent to the texts instead of the texts to them
LEAST_AGREEMENT = 0.65  # share of equal positions below which texts aren't compared: 5 standard errors under SIMILARITY
COLUMNS_AT_ONCE = 4096  # shingles that are counted at a time when a cell's texts are compared

_STEP = np.uint64(0x9E3779B97F4A7C15)


def bag_minhash(hashes: np.ndarray, weights: np.ndarray, document: np.ndarray, documents: int, size: int) -> np.ndarray:
    """Signatures (documents x size) of multisets given as distinct (document, hash) with whole weights."""
    # Level range 0 is [0, 1); range k is [2^(k-1), 2^k).
    ranges = 1 + np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64)
    element = np.repeat(np.arange(len(hashes)), ranges)
    level = np.arange(len(element)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    stream = mix(hashes[element] + level.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    weight, owner = weights[element], document[element]
    signature = np.full(documents * size, np.inf, np.float32)
    total = np.bincount(document, weights, documents)
    until = (np.log(size) + 4) / np.maximum(total, 1)
    todo = total > 0
    while todo.any():
        active = np.flatnonzero(todo[owner])
        time, drawn, block = np.zeros(len(active)), 0, 2
        while len(active):
            # The same blocks of draws for every shingle, so that equal shingles get equal times.
            draws = np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * _STEP
            random = mix(stream[active][:, None] + draws)
            waits = -np.log1p(-(random >> np.uint64(11)).astype(np.float64) * 2.0**-53)
            times = time[:, None] + np.cumsum(waits, axis=1) / (size * width[active])[:, None]
            row, _ = early = np.nonzero(times <= until[owner[active]][:, None])
            place = mix(random[early] ^ _STEP)
            point, which = times[early], active[row]
            held = low[which] + (place & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32 * width[which] < weight[which]
            position = ((place >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(signature, (owner[which] * size + position)[held], point[held].astype(np.float32))
            going = times[:, -1] <= until[owner[active]]
            active, time = active[going], times[going, -1]
            drawn, block = drawn + block, min(2 * block, 256)
        todo &= np.isinf(signature.reshape(documents, size)).any(axis=1)
        until = until * 4
    return signature.reshape(documents, size)


def _bags(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return shingles(plain_words(data, bounds), SHINGLE_WORDS)


def _sign(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Content key (two numbers, equal for equal multisets), band keys and one byte of each position.

    A text without words has the key of its bytes and no bands.
    """
    hashes, document = _bags(data, bounds)
    n = len(bounds) - 1
    first = np.searchsorted(document, np.arange(n + 1))
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
    content = np.stack([s[first[1:]] - s[first[:-1]] for s in sums])
    worded = first[1:] > first[:-1]
    for k in np.flatnonzero(~worded):
        content[:, k] = np.frombuffer(hashlib.blake2b(data[bounds[k] : bounds[k + 1]].tobytes(), digest_size=16).digest(), np.uint64)
    _, at, times = np.unique(mix(hashes + document.astype(np.uint64) * _STEP), return_index=True, return_counts=True)
    signature = bag_minhash(hashes[at], times, document[at], n, BANDS * BAND_ROWS)
    positions = mix(signature.view(np.uint32).astype(np.uint64))
    bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], n, axis=0)
    for k in range(BAND_ROWS):
        bands = mix(bands * _STEP + positions[:, k::BAND_ROWS])
    keys = int_lists(bands[worded].view(np.int64).ravel(), np.concatenate([[0], np.cumsum(worded * BANDS)]))
    sketch = pa.array([row.tobytes() for row in (positions & np.uint64(255)).astype(np.uint8)], pa.binary())
    return [*content.view(np.int64), keys, sketch]


def spanning_links(sketches: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Links of a tree through all rows along the largest shares of equal positions."""
    rest = np.arange(1, len(sketches))
    best, parent = (sketches[1:] == sketches[0]).mean(axis=1), np.zeros(len(rest), np.int64)
    while len(rest):
        k = int(best.argmax())
        added = int(rest[k])
        yield int(parent[k]), added, float(best[k])
        keep = np.arange(len(rest)) != k
        rest, best, parent = rest[keep], best[keep], parent[keep]
        share = (sketches[rest] == sketches[added]).mean(axis=1)
        closer = share > best
        best, parent = np.where(closer, share, best), np.where(closer, added, parent)


def similarities(data: np.ndarray, bounds: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of the texts `rows` (down) and `others` (across).

    Shingles that only one text has are left out early, so the value of a text with itself means nothing.
    """
    hashes, text = _bags(data, bounds)
    total = np.bincount(text, minlength=len(bounds) - 1)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.arange(len(hashes))
    # The k-th occurrence of a shingle in one text meets the k-th in another, so multisets compare like sets.
    occurrence = (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)
    _, which, times = np.unique(mix(hashes + occurrence * _STEP), return_inverse=True, return_counts=True)
    column = (np.cumsum(times > 1) - 1)[which]
    order = np.argsort(column, kind="stable")
    order = order[times[which[order]] > 1]
    column, text = column[order], text[order]
    both = np.zeros((len(rows), len(others)))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS_AT_ONCE]))
        held = np.zeros((len(total), int(column[part.stop - 1]) - low + 1), np.float32)
        held[text[part], column[part] - low] = 1
        both += held[rows] @ held[others].T
    return both / np.maximum(total[rows][:, None] + total[others] - both, 1)


def connecting_links(similar: np.ndarray, rows: np.ndarray, others: np.ndarray, component: np.ndarray) -> Iterator[tuple[int, int]]:
    """As few links between similar `rows` and `others` as connect all components that similar texts connect."""
    component = component.copy()
    for row, near in zip(rows.tolist(), similar):
        reached, at = np.unique(component[others[near]], return_index=True)
        apart = reached != component[row]
        if apart.any():
            for k in at[apart]:
                yield row, int(others[near][k])
            component[np.isin(component, reached)] = component[row]


def _by_part(rows: DataFrame, found: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """What `found` makes of the rows of each key and part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, current = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, part = batch["key"].to_numpy(), batch["part"].to_numpy()
            cuts = [0, *(np.flatnonzero((np.diff(key) != 0) | (np.diff(part) != 0)) + 1).tolist(), batch.num_rows]
            for low, high in zip(cuts, cuts[1:]):
                if waiting and (key[low], part[low]) != current:
                    yield found(pa.Table.from_batches(waiting))
                    waiting = []
                current = key[low], part[low]
                waiting.append(batch.slice(low, high - low))
        if waiting:
            yield found(pa.Table.from_batches(waiting))

    return rows.repartition("key", "part").sortWithinPartitions("key", "part").mapInArrow(run, schema)


def _links(node: np.ndarray, pairs: Iterator[tuple[int, int]]) -> pa.RecordBatch:
    ends = node[np.array(list(pairs), np.int64).reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(ends.min(axis=1)), pa.array(ends.max(axis=1))], names=["a", "b"])


def _sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(table), -1)


def _dealt(size: str) -> tuple[Column, Column]:
    """The part of its bucket that a document is dealt into, and the number of parts, for documents of `size` in all."""
    parts = F.ceil(F.col(size) / PART_SIZE).cast("long")
    return F.pmod(F.xxhash64("node", "key"), parts), parts


def _likely_links(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links of a tree through every part of each bucket whose signatures are as alike as similar texts."""

    def tree(table: pa.Table) -> pa.RecordBatch:
        links = spanning_links(_sketches(table))
        return _links(table["node"].to_numpy(), ((a, b) for a, b, share in links if share >= SIMILARITY))

    part, _ = _dealt("size")
    rows = members.select("node", "key", part.alias("part")).join(sketches, "node")
    return _by_part(rows, tree, "a long, b long").distinct()


def _cells(members: DataFrame, components: DataFrame) -> DataFrame:
    """`key`, `part`, `node`, `component`, `seeks` and `sought` of documents in buckets of several components.

    Documents outside the bucket's largest component seek others, all of the bucket: every part of those
    that seek meets every part of the bucket in a cell of its own.
    """
    placed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counted = placed.groupBy("key", "component").agg(F.sum("weight").alias("weight")).groupBy("key")
    largest = counted.agg(F.max(F.struct("weight", "component")).alias("main"), F.sum("weight").alias("all")).where("main.weight < all")
    largest = largest.select("key", F.col("main.component").alias("main"), (F.col("all") - F.col("main.weight")).alias("outside"))
    apart = placed.join(largest, "key")
    seeks = F.col("component") != F.col("main")
    (own, parts), (seeking_part, seeking_parts) = _dealt("size"), _dealt("outside")

    def cells(count: Column, cell: Callable[[Column], Column], seeks: bool, sought: bool) -> Column:
        every = F.sequence(F.lit(0).cast("long"), count - 1)
        return F.transform(every, lambda k: F.struct(cell(k).alias("part"), F.lit(seeks).alias("seeks"), F.lit(sought).alias("sought")))

    seeking = cells(parts, lambda k: seeking_part * parts + k, True, False)
    sought = cells(seeking_parts, lambda k: k * parts + own, False, True)
    alone = cells(parts, lambda k: k, True, True)  # a bucket of one part
    placed_in = F.when(~seeks, sought).when(parts == 1, alone).otherwise(F.concat(seeking, sought))
    return apart.select("key", "node", "component", F.inline(placed_in))


def _links_apart(members: DataFrame, sketches: DataFrame, texts: DataFrame, components: DataFrame) -> DataFrame:
    """Links that connect all components with similar texts in a common bucket."""
    columns = ["key", "part", "node", "component", "seeks", "sought"]

    def likely(table: pa.Table) -> pa.RecordBatch:
        """The rows of which another component has a likely match."""
        sketch, component = _sketches(table), table["component"].to_numpy()
        others = np.flatnonzero(table["sought"].to_numpy())
        matched = np.zeros(len(table), bool)
        for row in np.flatnonzero(table["seeks"].to_numpy()):
            apart = others[component[others] != component[row]]
            near = apart[(sketch[apart] == sketch[row]).mean(axis=1) >= LEAST_AGREEMENT]
            matched[near] = True
            matched[row] |= len(near) > 0
        return pa.RecordBatch.from_arrays([table[c].combine_chunks().filter(pa.array(matched)) for c in columns], names=columns)

    def similar(table: pa.Table) -> pa.RecordBatch:
        rows, others = (np.flatnonzero(table[c].to_numpy()) for c in ("seeks", "sought"))
        alike = similarities(*text_bytes(table["text"].combine_chunks()), rows, others) >= SIMILARITY
        return _links(table["node"].to_numpy(), connecting_links(alike, rows, others, table["component"].to_numpy()))

    schema = "key long, part long, node long, component long, seeks boolean, sought boolean"
    rows = _by_part(_cells(members, components).join(sketches, "node"), likely, schema).checkpoint()
    wanted = texts.join(rows.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    return _by_part(rows.join(wanted, "node"), similar, "a long, b long").distinct()


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of texts a[i] and b[i] (bytes and bounds each)."""
    (left, of_left), (right, of_right) = _bags(*a), _bags(*b)
    pair = np.concatenate([of_left, of_right])
    _, at, which = np.unique(mix(np.concatenate([left, right]) + pair.astype(np.uint64) * _STEP), return_index=True, return_inverse=True)
    n_left = np.bincount(which[: len(left)], minlength=len(at))
    n_right = np.bincount(which[len(left) :], minlength=len(at))
    n = len(a[1]) - 1
    return np.bincount(pair[at], np.minimum(n_left, n_right), n) / np.maximum(np.bincount(pair[at], np.maximum(n_left, n_right), n), 1)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, batch.num_rows, 200):
            part = batch.slice(row, 200)
            similar = weighted_jaccard(text_bytes(part["text_a"]), text_bytes(part["text_b"])) >= SIMILARITY
            yield part.select(["a", "b"]).filter(pa.array(similar))


def _verified(links: DataFrame, docs: DataFrame) -> DataFrame:
    """The links (stored) whose texts are similar."""
    ends = links.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    if 2 * links.count() <= BROADCAST_ENDS:
        ends = F.broadcast(ends)
    ends = docs.join(ends, "doc_id")
    texts = ends.groupBy("a", "b").agg(*[F.min(F.when(F.col("doc_id") == F.col(x), F.col("text"))).alias(f"text_{x}") for x in "ab"])
    return texts.mapInArrow(_verify, "a long, b long").checkpoint()


def _components(members: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """`node` and `component` of the documents that similar ones of their buckets connect with a smaller id."""
    likely = _verified(_likely_links(members, sketches).checkpoint(), docs)
    components = connected_components(likely)
    further = _links_apart(members, sketches, docs.withColumnRenamed("doc_id", "node"), components).checkpoint()
    return components if further.isEmpty() else connected_components(further.union(components.toDF("a", "b")))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id` and `class_id` of every row of docs; a class is named by its smallest id.

    Texts of one class are connected by weighted Jaccard similarities of at least SIMILARITY over runs
    of SHINGLE_WORDS words (a shorter text is one run). Case of ASCII letters and marks between words
    don't count. Texts without words are of one class if they are equal; null counts as empty. Rows with equal ids count as one
    document; a row without an id takes no part and gets no class. The id column holds whole numbers.
    Other columns are not read.
    """
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    fields = T.StructType(
        [T.StructField("content_1", T.LongType()), T.StructField("content_2", T.LongType())]
        + [T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType())]
    )
    weight = 1 + F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / LONG_TEXT)
    signed = scan_texts(docs.withColumn("weight", weight), "text", fields, _sign, ["doc_id", "weight"]).checkpoint()
    content = ["content_1", "content_2"]
    known = signed.where("doc_id IS NOT NULL")
    nodes = known.groupBy(*content).agg(F.min("doc_id").alias("node"))

    distinct_texts = known.join(nodes.withColumn("doc_id", F.col("node")), [*content, "doc_id"]).dropDuplicates([*content, "node"])
    rows = distinct_texts.select("node", "weight", F.explode("bands").alias("key"))
    shared = rows.groupBy("key").agg(F.sum("weight").alias("size"), F.count("*").alias("texts")).where("texts > 1")
    members = rows.join(shared.drop("texts"), "key").checkpoint()
    sketches = distinct_texts.join(members.select("node").distinct(), "node", "left_semi").select("node", "sketch").checkpoint()
    components = _components(members, sketches, docs)

    named = nodes.join(components, "node", "left").select(*content, F.coalesce("component", "node").alias("class_id"))
    return signed.join(named, content, "left").select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of docs, with their own columns, whose doc_id names its class; a repeated row stays once.

    Rows without an id stay.
    """
    first = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document of the folder."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
