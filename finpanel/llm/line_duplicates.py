"""Link lines of all documents that match exactly or nearly, and remove those that repeat an earlier one.

Lines are sets of words, and two match from a Jaccard similarity of SIMILARITY on. Lines of equal words
form a class, and only the first line of each class is compared. Sorting each line's words by rarity
makes a short prefix enough: matching lines share a word of it. The places of the words, the lengths of
the lines and bitmaps of each line's words rule out most pairs that share one. The few lines that are
left in some pair are compared on all their words, where they meet, so that links are counted and
never written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.llm.text_scan import int_lists, mix, plain_words, slices
from finpanel.sources.store import new_run_dir

SIMILARITY = 0.8
LEAST_NEAR = 4  # distinct words from which on a line can match one with other words: 4 of 5 are SIMILARITY
COUNTERS = 1 << 18  # word counters: words are ranked by the counter that their hash selects
HASH_BITS = 58  # of a word's hash in its code
BROADCAST_VALUES = 1 << 20  # most line numbers that are broadcast to pick out lines; more are joined by a shuffle
CELL_LINES = 20_000  # lines that look for others, and lines looked through, in one cell of a word
PAIRS_AT_ONCE = 1 << 20
WORDS_AT_ONCE = 1 << 21
CELL = ["cell", "n", "place", "doc_id", "line_no", "bits_1", "bits_2", "seeks", "sought"]
CELL_TYPES = "cell long, n int, place int, doc_id long, line_no int, bits_1 long, bits_2 long, seeks boolean, sought boolean"


def _stored(rows: DataFrame) -> DataFrame:
    """rows, computed once and read back from a new folder under the shared output folder."""
    path = new_run_dir(rows.sparkSession, "repeated-lines")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _rarity(docs: DataFrame) -> np.ndarray:
    """For each counter, the size class (0 to 63, by logarithm) of the number of words that fall to it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, data, bounds in slices(batch, "text"):
                total += np.bincount((plain_words(data, bounds).hash % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    counts = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    classes = np.zeros(COUNTERS, np.uint8)
    classes[counts["counter"].to_numpy()] = np.minimum(1.5 * np.log2(counts["n"].to_numpy()), 63)
    return classes


def line_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte of every line (and the end of the data), the text it is in and its number there."""
    breaks = np.flatnonzero(data == 10)
    texts = np.arange(len(bounds) - 1)
    text = np.concatenate([texts, np.searchsorted(bounds, breaks, side="right") - 1])
    order = np.argsort(text, kind="stable")
    text = text[order]
    starts = np.concatenate([bounds[:-1], breaks + 1])[order]
    return np.append(starts, len(data)), text, np.arange(len(text)) - np.searchsorted(text, texts)[text]


def code_order(line: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Order of the words by line, then code.

    One number with the line above the first bits of the code sorts much faster than two do. Where it
    can't tell a line's codes apart, both are sorted by.
    """
    bits = np.uint64(max(1, int(line.max(initial=0)).bit_length()))
    order = np.argsort(line.astype(np.uint64) << (np.uint64(64) - bits) | code >> bits)
    first, then = order[:-1], order[1:]
    if ((line[first] == line[then]) & (code[first] > code[then])).any():
        return np.lexsort((code, line))
    return order


def line_codes(data: np.ndarray, bounds: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every line with a word its text, its number there and its number of distinct words, and all their codes in order.

    A word's code has its rarity class above bits of its hash, so that codes sort by rarity.
    """
    starts, text, number = line_bounds(data, bounds)
    words = plain_words(data, starts)
    rank = rarity[(words.hash % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
    code, line = rank << np.uint64(HASH_BITS) | words.hash >> np.uint64(64 - HASH_BITS), words.text
    order = code_order(line, code)
    code, line = code[order], line[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (line[1:] != line[:-1])
    n = np.bincount(line[new], minlength=len(text))
    return text[n > 0], number[n > 0], n[n > 0], code[new]


def line_sets(data: np.ndarray, bounds: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """For every line with a word: its text, and the columns line_no, n, content_1, content_2, bits_1, bits_2 and prefix.

    Every word flips one bit of one bitmap, so two lines differ in at least as many words as bits.
    """
    text, number, n, code = line_codes(data, bounds, rarity)
    if not len(n):
        return text, [pa.array([], t) for t in (*[pa.int32()] * 2, *[pa.int64()] * 4, pa.list_(pa.int64()))]
    first = np.cumsum(n) - n
    # The seventh bit of a code names the bitmap, the six below it the place there.
    bit, second = np.uint64(1) << (code & np.uint64(63)), code & np.uint64(64) > 0
    content = [np.add.reduceat(mix(code ^ np.uint64(k)), first) for k in (1, 2)]
    bits = [np.bitwise_xor.reduceat(np.where(chosen, bit, np.uint64(0)), first) for chosen in (~second, second)]
    length = n - np.ceil(SIMILARITY * n - 1e-9).astype(np.int64) + 1
    prefix = code[np.arange(len(code)) - np.repeat(first, n) < np.repeat(length, n)]
    numbers = [pa.array(x.astype(np.int32)) for x in (number, n)] + [pa.array(x.view(np.int64)) for x in (*content, *bits)]
    return text, [*numbers, int_lists(prefix.view(np.int64), np.concatenate([[0], np.cumsum(length)]))]


def _prefixed_lines(docs: DataFrame, rarity: Broadcast[np.ndarray]) -> DataFrame:
    """Lines with a word, and what `line_sets` tells of them."""
    names = ["doc_id", "line_no", "n", "content_1", "content_2", "bits_1", "bits_2", "prefix"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in slices(batch, "text"):
                text, columns = line_sets(data, bounds, rarity.value)
                yield pa.RecordBatch.from_arrays([rows["doc_id"].take(pa.array(text)), *columns], names=names)

    return docs.mapInArrow(run, "doc_id long, line_no int, n int, content_1 long, content_2 long, bits_1 long, bits_2 long, prefix array<long>")


def _in_cells(coded: DataFrame) -> DataFrame:
    """coded with `cell`, `seeks` and `sought`: each pair of a word's lines meets in one cell, the later line seeking the earlier.

    The lines of a word lie in one cell. Where they are more than CELL_LINES, they are dealt into parts,
    and each pair of parts has a cell. Words are counted by COUNTERS counters. `cell` is a hash of the word
    and the pair of parts: one number sorts faster than two columns.
    """
    counter = F.pmod(F.xxhash64("code"), F.lit(COUNTERS))
    large = coded.groupBy(counter.alias("counter")).count().where(F.col("count") > CELL_LINES)
    large = large.select("counter", F.ceil(F.col("count") / CELL_LINES).cast("int").alias("parts"))
    dealt = coded.join(F.broadcast(large), counter == F.col("counter"), "left").drop("counter")
    part = F.pmod(F.xxhash64("doc_id", "line_no"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    seeking = F.transform(every, lambda k: F.struct((part * F.col("parts") + k).alias("cell"), F.lit(True).alias("seeks"), F.lit(False).alias("sought")))
    found = F.transform(every, lambda k: F.struct((k * F.col("parts") + part).alias("cell"), F.lit(False).alias("seeks"), F.lit(True).alias("sought")))
    whole = dealt.where("parts IS NULL").select(*coded.columns, F.lit(0).alias("cell"), F.lit(True).alias("seeks"), F.lit(True).alias("sought"))
    cells = whole.union(dealt.where("parts IS NOT NULL").select(*coded.columns, F.inline(F.concat(seeking, found))))
    return cells.withColumn("cell", F.xxhash64("code", "cell")).select(*CELL)


def _by_cell(rows: DataFrame, work: Callable[[pa.Table], pa.RecordBatch | pa.Table], schema: str) -> DataFrame:
    """What `work` returns for tables of whole cells, whose rows are sorted by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cell = batch["cell"].to_numpy()
            last = int(np.searchsorted(cell, cell[-1]))
            # All before the batch's last cell is complete, unless the batch lies within one cell.
            if last or waiting and waiting[-1]["cell"][-1].as_py() != cell[0]:
                yield from work(pa.Table.from_batches([*waiting, batch.slice(0, last)])).to_batches()
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from work(pa.Table.from_batches(waiting)).to_batches()

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema)


def _fitting(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the later and the earlier line of the pairs in a cell that may match; rows are sorted by cell.

    A match needs a number of shared words, which follows from both lengths. It must be left from the
    place of the first shared word on, and bounds the words, and so the bits, in which the lines differ.
    """
    c = {name: table[name].to_numpy() for name in CELL}
    c |= {name: c[name].view(np.uint64) for name in ("bits_1", "bits_2")}  # the sign bit counts too
    cell = np.concatenate([[0], np.cumsum(c["cell"][1:] != c["cell"][:-1])])
    n, place = c["n"].astype(np.int64), c["place"].astype(np.int64)
    seeking, sought = np.flatnonzero(c["seeks"]), np.flatnonzero(c["sought"])
    at = (cell << 32) + n
    sought = sought[np.argsort(at[sought])]
    low = np.searchsorted(at[sought], (cell[seeking] << 32) + np.ceil(SIMILARITY * n[seeking] - 1e-9).astype(np.int64))
    high = np.searchsorted(at[sought], (cell[seeking] << 32) + np.floor(n[seeking] / SIMILARITY + 1e-9).astype(np.int64), side="right")
    bits_1, bits_2 = c["bits_1"][sought], c["bits_2"][sought]
    total = np.concatenate([[0], np.cumsum(high - low)])
    row = 0
    while row < len(seeking):
        end = max(row + 1, int(np.searchsorted(total, total[row] + PAIRS_AT_ONCE, side="right")) - 1)
        count = (high - low)[row:end]
        b = np.repeat(seeking[row:end], count)
        a = np.arange(total[end] - total[row]) + np.repeat(low[row:end] - (total[row:end] - total[row]), count)
        differ = np.bitwise_count(np.repeat(c["bits_1"][seeking[row:end]], count) ^ bits_1[a])
        near = np.flatnonzero(differ <= np.repeat(n[seeking[row:end]] // 4 + n[seeking[row:end]] // 16 + 1, count))
        a, b, differ = a[near], b[near], differ[near].astype(np.int64)
        differ += np.bitwise_count(bits_2[a] ^ c["bits_2"][b])
        a = sought[a]
        needed = np.ceil(SIMILARITY / (1 + SIMILARITY) * (n[a] + n[b]) - 1e-9).astype(np.int64)
        fits = (differ <= n[a] + n[b] - 2 * needed) & (n[a] - place[a] >= needed) & (n[b] - place[b] >= needed)
        fits &= (c["doc_id"][a] < c["doc_id"][b]) | (c["doc_id"][a] == c["doc_id"][b]) & (c["line_no"][a] < c["line_no"][b])
        yield b[fits], a[fits]
        row = end


def _with_partners(table: pa.Table) -> pa.Table:
    """The rows that may match another one of their cell."""
    kept = np.zeros(table.num_rows, bool)
    for later, earlier in _fitting(table):
        kept[later] = kept[earlier] = True
    return table.filter(pa.array(kept))


def _link_counts(table: pa.Table) -> pa.RecordBatch:
    """For every row its line and how many lines, and how many earlier ones, match it by `codes`.

    Lines that share several words meet in several cells. A link counts in that of the first word they share.
    """
    n, place = table["n"].to_numpy().astype(np.int64), table["place"].to_numpy().astype(np.int64)
    distinct, word = np.unique(np.concatenate([c.flatten().to_numpy() for c in table["codes"].chunks]), return_inverse=True)
    first, held = np.cumsum(n) - n, np.repeat(np.arange(len(n)) * len(distinct), n)
    # Codes sort as unsigned numbers within a line, the numbers of distinct words as signed ones.
    held = np.sort(held + word)

    def shared(a: np.ndarray, b: np.ndarray, of: np.ndarray) -> np.ndarray:
        """How many of the first `of` words of each line a line b has too."""
        end = np.cumsum(of)
        sought = np.repeat(b * len(distinct), of) + word[np.arange(of.sum()) + np.repeat(first[a] - (end - of), of)]
        found = np.concatenate([[0], np.cumsum(held[np.minimum(np.searchsorted(held, sought), len(held) - 1)] == sought)])
        return found[end] - found[end - of]

    links, before = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
    for later, earlier in _fitting(table):
        words = np.cumsum(n[earlier])
        cuts = np.searchsorted(words, np.arange(WORDS_AT_ONCE, words[-1], WORDS_AT_ONCE)) if len(words) else []
        for b, a in zip(np.split(later, cuts), np.split(earlier, cuts)):
            new = shared(a, b, place[a]) == 0
            a, b = a[new], b[new]
            both = shared(a, b, n[a])
            match = both >= SIMILARITY * (n[a] + n[b] - both) - 1e-9
            before += np.bincount(b[match], minlength=len(n))
            links += np.bincount(a[match], minlength=len(n))
    found = pa.table([table["doc_id"], table["line_no"], pa.array(links + before), pa.array(before)], names=["doc_id", "line_no", "links", "before"])
    return found.filter(pa.array(links + before > 0))


def _codes_of(docs: DataFrame, lines: DataFrame, rarity: Broadcast[np.ndarray]) -> DataFrame:
    """`doc_id`, `line_no` and the `codes` of all words of the given lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in slices(batch, "text"):
                text, _, n, code = line_codes(data, bounds, rarity.value)
                rows = rows.take(pa.array(text))
                codes = int_lists(code.view(np.int64), np.concatenate([[0], np.cumsum(n)]))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["line_no"], codes], names=["doc_id", "line_no", "codes"])

    wanted = lines.groupBy("doc_id").agg(F.collect_set("line_no").alias("numbers"))
    few = lines.count() <= BROADCAST_VALUES
    # The array of one text binds its lines to a name, so that they are split once.
    picked = F.transform(F.array(F.split("text", "\n")), lambda text: F.transform(
        "numbers", lambda k: F.struct(k.alias("line_no"), F.get(text, k).alias("text"))))[0]
    texts = docs.join(F.broadcast(wanted) if few else wanted, "doc_id").select("doc_id", F.inline(picked))
    return texts.mapInArrow(run, "doc_id long, line_no int, codes array<long>").dropDuplicates(["doc_id", "line_no"])


def linked_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word, its class and the number of links to lines of other words.

    `doc_id` and `line_no` (from 0) name the line, `class_doc_id` and `class_line_no` the first line of the
    same words. `n_links` is the number of other classes that match, and `repeated` tells whether any
    earlier line matches, of its own class or another. Earlier is a smaller doc_id, or a smaller
    line_no in the same document. Null and empty texts have no lines; rows without an id take no part; rows
    with equal ids count as one document.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(docs))
    lines = _stored(_prefixed_lines(docs, rarity))
    content, line = ["content_1", "content_2", "n"], ["doc_id", "line_no"]
    first = _stored(lines.groupBy(*content).agg(F.min(F.struct(*line, "bits_1", "bits_2", "prefix")).alias("first")).select(*content, "first.*"))

    coded = first.where(F.col("n") >= LEAST_NEAR).select(*line, "n", "bits_1", "bits_2", F.posexplode("prefix").alias("place", "code"))
    near = _stored(_by_cell(_in_cells(coded), _with_partners, CELL_TYPES))
    codes = _codes_of(docs, _stored(near.select(*line).distinct()), rarity)
    counts = _by_cell(near.join(codes, line), _link_counts, "doc_id long, line_no int, links long, before long")
    counts = _stored(counts.groupBy(*line).agg(F.sum("links").alias("links"), F.sum("before").alias("before")))

    classes = first.select(*content, *line).join(counts, line, "left").select(
        *content, F.col("doc_id").alias("class_doc_id"), F.col("line_no").alias("class_line_no"),
        F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce(F.col("before") > 0, F.lit(False)).alias("near"))
    is_first = (F.col("doc_id") == F.col("class_doc_id")) & (F.col("line_no") == F.col("class_line_no"))
    out = [*line, "class_doc_id", "class_line_no", "n_links", "repeated"]
    # Distinct by content too: the join has dealt the lines by it, so they need not be dealt again.
    return lines.select(*content, *line).join(classes, content).withColumn("repeated", F.col("near") | ~is_first).select(*content, *out).distinct().select(*out)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """`doc_id` and `line_no` of every line that matches an earlier one (see `linked_lines`)."""
    return linked_lines(docs).where("repeated").select("doc_id", "line_no").distinct()


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs with `text` freed of the lines that match an earlier one; `n_chars`, where there is one, follows.

    All rows stay, also those whose text becomes empty.
    """
    name = "gone"
    while name in [c.lower() for c in docs.columns]:
        name += "_"
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list("line_no")).alias(name))

    def kept(lines: Column) -> Column:
        """The runs of lines after each removed one (and after the text's start), joined."""
        before = F.concat(F.array(F.lit(-1)), F.col(name))
        runs = F.transform(before, lambda k, i: F.slice(lines, k + 2, F.coalesce(F.get(name, i), F.size(lines)) - k - 1))
        return F.array_join(F.flatten(runs), "\n")

    # The array of one text binds its lines to a name, so that they are split once.
    freed = F.transform(F.array(F.split("text", "\n")), kept)[0]
    out = docs.join(gone, "doc_id", "left").withColumn("text", F.when(F.col(name).isNull(), F.col("text")).otherwise(freed))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*[f"`{c}`" for c in docs.columns])


def document_linked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the folder's documents with its class and number of links."""
    return linked_lines(spark.read.parquet(f"{folder}/documents.parquet"))
