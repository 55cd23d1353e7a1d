"""Aligned tokens against a walk through both token lists. Texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from finpanel.llm import token_alignment as ta

DOCS = "doc_id long, text string, n_a string, pairs string"  # the last two clash with new columns


@pytest.fixture(scope="module")
def vocabularies():
    """Functions from a text to (id, bytes) of each token, as the tokenizers' own libraries give them."""
    byte_level = Tokenizer.from_file(ta.tokenizer_file(ta.BYTE_FILE, None))
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=ta.tokenizer_file(ta.PIECE_FILE, None))

    def of_pieces(text):
        ids = pieces.encode(text)
        return [(n, bytes([int(p[3:5], 16)]) if pieces.is_byte(n) else p.replace("▁", " ").encode()) for n, p in zip(ids, map(pieces.id_to_piece, ids))]

    token_bytes = ta.ByteTokens(ta.tokenizer_file(ta.BYTE_FILE, None)).bytes

    def of_bytes(text):
        return [(n, token_bytes[n]) for n in byte_level.encode(" " + text, add_special_tokens=False).ids]

    return of_bytes, of_pieces


def walk(text: str | None, vocabularies) -> tuple[list, list[tuple[int, int]]]:
    """Numbers of tokens, groups and links and the checksum of one text, and its links."""
    a, b = [v(text) if text else [] for v in vocabularies]
    if text and any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        a, b = [], []
    links, groups, own = [], [], ([], [])
    i = j = a_end = b_end = 0
    a_new = b_new = True
    while i < len(a):
        links.append((a[i][0], b[j][0]))
        own[0].extend([str(a[i][0])] * a_new)
        own[1].extend([str(b[j][0])] * b_new)
        ends = a_end + len(a[i][1]), b_end + len(b[j][1])
        a_new, b_new = ends[0] <= ends[1], ends[1] <= ends[0]
        if a_new:
            i, a_end = i + 1, ends[0]
        if b_new:
            j, b_end = j + 1, ends[1]
        if a_new and b_new:
            groups.append("|".join(",".join(side) for side in own))
            own = ([], [])
    digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [len(a), len(b), len(groups), len(links), digest], links


def texts() -> list[str | None]:
    pick = random.Random(3)
    words = ["the", "tokenizer", "straße", "日本語", "naïve", "don't", "1234567", "x" * 40, "🙂🙂", "İstanbul", "▁", "<|endoftext|>", "</s>", "<0x41>"]
    prose = [" ".join(pick.choices(words, k=n)) for n in (1, 2, 3, 10, 50, 50, 300, 20_000)]
    return [*prose, prose[3], None, "", " ", "\n\n", "a\x00b", "  two  blanks ", "tab\tand\r\nlines\n", "é ﬁ ①", "﻿mark", "end "]


@pytest.mark.parametrize("pairs_at_once", [4_000_000, 40])
def test_same_as_walking_through_both(spark, monkeypatch, vocabularies, pairs_at_once):
    monkeypatch.setattr(ta, "PAIRS_AT_ONCE", pairs_at_once)
    rows = [(k if k % 7 else None, text, "own", "own") for k, text in enumerate(texts())]
    got = ta.align_tokens(spark.createDataFrame(rows, DOCS).repartition(3))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    walked = [walk(text, vocabularies) for text in texts()]
    counts = Counter(pair for _, links in walked for pair in set(links))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    want = [(row[0], *found[:4], sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), found[4])
            for row, (found, links) in zip(rows, walked)]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert sum(r[1] > 0 for r in want) > 8 and sum(r[1] == 0 for r in want) > 2


def test_empty_table(spark):
    assert ta.align_tokens(spark.createDataFrame([], DOCS)).count() == 0
    nothing = spark.createDataFrame([(1, None, "", ""), (2, "", "", "")], DOCS)
    assert [tuple(r)[1:] for r in ta.align_tokens(nothing).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 2


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.booleans()), min_size=1, max_size=60))
def test_groups_end_where_both_sides_end(cuts):
    a = np.array([k + 1 for k, (x, _) in enumerate(cuts) if x or k == len(cuts) - 1])
    b = np.array([k + 1 for k, (_, y) in enumerate(cuts) if y or k == len(cuts) - 1])
    both = np.intersect1d(a, b)
    of_a, of_b = ta.last_of_group(a, b)
    assert (a[of_a] == both[np.searchsorted(both, a)]).all() and (a[of_b] == both[np.searchsorted(both, b)]).all()
    starts = [np.concatenate([[0], x[:-1]]) for x in (a, b)]
    want = {(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]}
    found = list(zip(*ta.overlaps(a, b)))
    assert len(found) == len(want) and set(found) == want


def test_file_names_come_from_the_environment():
    assert ta.tokenizer_file("x", "given") == "given"
    assert ta.tokenizer_file("x", None) == os.path.join(os.environ["TOKENIZER_DIR"], "x")
