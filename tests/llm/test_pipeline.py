"""The whole run from raw documents to packed sequences. All texts here are made up for the test."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

import corpus_pipeline
from finpanel.llm.word_tokens import tokenizer_path


def prose(seed: int, n: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(5000)}" for _ in range(n))


def test_each_stage_takes_effect(spark, tmp_path):
    good = {k: prose(k) for k in range(60)}
    poor = {k: " ".join(f"{w}!!" for w in prose(k).upper().split()) for k in range(100, 160)}
    copy = good[1].split()
    copy[40] = "edited"
    special = {
        200: "\n".join(" ".join(copy[k : k + 8]) for k in range(0, 80, 8)),  # nearly document 1, in other lines
        201: f"{prose(201)}\n{good[2]}",  # ends with the only line of document 2
        202: f"{prose(202)} {prose(900, 30)} {prose(203)}",  # holds a benchmark passage
    }
    rows = [(k, t, "own") for k, t in (good | poor | special).items()]
    spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, gone string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 100)) for k in good | poor]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", prose(900, 30))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = {r.doc_id: r.doc_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(packed) == {*good, 201}
    assert packed[201] == len(Tokenizer.from_file(tokenizer_path()).encode(prose(201), add_special_tokens=False).ids) + 1
