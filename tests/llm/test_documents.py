"""Document operators against brute force on small tables with odd rows. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from finpanel.llm import decontamination, licences, line_duplicates, near_duplicates, packing, personal_data, quality, token_counts
from finpanel.llm.word_tokens import tokenizer_path

DOCS = "doc_id long, text string, score double, n_words string"  # the last two clash with new columns


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def prose(seed: int, n: int, vocabulary: int = 4000) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}é" if pick.random() < 0.1 else f"w{pick.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1, 120).split()
    edited = {10 + k: " ".join(["zz%d" % k if i % 60 == k else w for i, w in enumerate(base)]) for k in range(6)}
    lines = prose(2, 30)
    return edited | {
        1: " ".join(base),
        2: " ".join(base).upper(),
        3: None,
        4: "",
        5: " \n\n!!",
        6: "one",
        7: "One!",
        20: f"{lines}\n{prose(3, 25)}\nshort line here",
        21: f"{prose(4, 25)}\n{lines} more\nshort line here",
        22: f"{lines}\n{lines}",
        30: prose(5, 9000),
        31: "x" * 70_000,
        32: "same same same " * 50,
        33: "it's <|endoftext|> İstanbul Σας\t½\x85q !'s a'b, 12\u0301",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, 1.0, "own") for k, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def bag(text: str | None) -> Counter:
    w = words(text)
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def test_near_duplicates_are_the_components_of_all_similar_pairs(docs, empty, texts):
    parent = {k: k for k in texts}

    def root(k: int) -> int:
        return k if parent[k] == k else root(parent[k])

    bags = {k: bag(t) for k, t in texts.items()}
    for a in texts:
        for b in texts:
            either = sum((bags[a] | bags[b]).values())
            alike = sum((bags[a] & bags[b]).values()) / either >= 0.8 if either else (texts[a] or "") == (texts[b] or "")
            if a < b and alike:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs.union(docs)).collect()}
    assert got == {k: root(k) for k in texts}
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    kept = near_duplicates.one_of_each_class(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({root(k) for k in texts})
    assert kept.columns == docs.columns


def test_exact_copies_leave_one_emptied_text(spark):
    text = f"{prose(13, 20)}\n{prose(14, 20)}"
    docs = spark.createDataFrame([(k, text) for k in range(30)], "doc_id long, text string")
    freed = line_duplicates.without_repeated_lines(docs)
    assert sorted(tuple(r) for r in near_duplicates.one_of_each_class(freed).collect()) == [(0, text), (1, "")]


def test_a_failed_link_is_replaced_by_the_next_likeliest(spark):
    # Texts made up for the test: the signature of the last looks closer to the first, but only the second is similar enough.
    pick = random.Random(785)
    second = [f"w{pick.randrange(10**6)}" for _ in range(300)]
    first = [*second[:297], *(f"a785x{k}" for k in range(3))]
    last = [*(f"x785x{k}" for k in range(32)), *second[32:]]
    rows = [(k, " ".join(t)) for k, t in enumerate((first, second, last))]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.class_id for r in found.collect()} == {0}


def test_thousands_of_near_copies_form_one_class(spark):
    # Near copies of one text, made up for the test: each has one word of its own, at its own place.
    base = prose(11, 200).split()
    rows = [(k, " ".join([*base[: k % 200], f"own{k}", *base[k % 200 + 1 :]])) for k in range(3000)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.class_id for r in found.collect()} == {0}


def test_all_parts_of_a_bucket_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_SIZE", 2)
    base = prose(12, 200).split()
    # A chain of texts, made up for the test: only neighbours are similar enough.
    chain = [" ".join([*(f"n{k}" for k in range(i * 15)), *base[i * 15 :]]) for i in range(9)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string"))
    assert {r.class_id for r in found.collect()} == {0}


def test_texts_that_share_buckets_but_are_not_similar_stay_apart(spark):
    # Pairs made up for the test, from half alike to nearly equal, so that buckets with and without likely matches mix.
    pairs, want = [], {}
    for k in range(60):
        base = prose(1000 + k, 200).split()
        other = [*(f"p{k}x{i}" for i in range(k)), *base[k:]]
        pairs += [(2 * k, " ".join(base)), (2 * k + 1, " ".join(other))]
        a, b = bag(pairs[-2][1]), bag(pairs[-1][1])
        want |= {2 * k: 2 * k, 2 * k + 1: 2 * k + (sum((a & b).values()) / sum((a | b).values()) < 0.8)}
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(pairs, "doc_id long, text string").coalesce(1))
    assert {r.doc_id: r.class_id for r in found.collect()} == want


def test_similarities_of_a_cell_equal_those_of_multisets(texts):
    some = [t or "" for t in texts.values()]
    raw = [t.encode() for t in some]
    data, bounds = np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])])
    bags = [bag(t) for t in some]
    rows = np.arange(0, len(some), 2)
    want = [[sum((bags[a] & b).values()) / max(1, sum((bags[a] | b).values())) for b in bags] for a in rows]
    found = near_duplicates.similarities(data, bounds, rows, np.arange(len(some)))
    different = rows[:, None] != np.arange(len(some))
    assert np.allclose(found[different], np.array(want)[different])


def test_signatures_agree_as_often_as_multisets_overlap():
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 2**63, 300).astype(np.uint64)
    left, right = rng.integers(1, 9, 300), rng.integers(1, 9, 300)
    one, two = (near_duplicates.bag_minhash(hashes, w, np.zeros(300, np.int64), 1, 4000)[0] for w in (left, right))
    assert abs((one == two).mean() - np.minimum(left, right).sum() / np.maximum(left, right).sum()) < 0.04


def test_repeated_lines_match_an_earlier_line(docs, empty, texts):
    lines = [(k, i, set(words(x))) for k in sorted(texts) if texts[k] for i, x in enumerate(texts[k].split("\n"))]
    lines = [x for x in lines if x[2]]
    want = {(a, i) for n, (a, i, w) in enumerate(lines) if any(len(w & v) / len(w | v) >= 0.8 for _, _, v in lines[:n])}
    assert {tuple(r) for r in line_duplicates.repeated_lines(docs).collect()} == want
    assert line_duplicates.repeated_lines(empty).count() == 0
    freed = {r.doc_id: r.text for r in line_duplicates.without_repeated_lines(docs).collect()}
    assert freed[22] == "" and freed[3] is None and freed[21] == texts[21].split("\n")[0] and freed[20] == texts[20]


def test_many_lines_of_one_text_are_removed_in_one_pass(spark):
    # A long text made up for the test, in which every second line repeats the first.
    text = "\n".join("menu of the site" if k % 2 == 0 else f"own{k}" for k in range(100_001))
    docs = spark.createDataFrame([(1, text, "own")], "doc_id long, text string, gone string")
    row = line_duplicates.without_repeated_lines(docs).first()
    assert row.text.split("\n") == ["menu of the site", *(f"own{k}" for k in range(1, 100_001, 2))] and row.gone == "own"


def test_large_sets_of_wanted_lines_give_the_same_matches(spark, docs, monkeypatch):
    few = sorted(line_duplicates.repeated_lines(docs).collect())
    monkeypatch.setattr(line_duplicates, "BROADCAST_VALUES", 0)
    assert few and sorted(line_duplicates.repeated_lines(docs).collect()) == few


def test_benchmark_windows_are_found_wherever_they_occur(spark, docs, empty, texts):
    items = [("a", " ".join(texts[1].split()[20:45])), ("b", "ONE"), ("c", None), ("d", " ".join(texts[30].split()[-10:])), (None, "same same same"), ("b", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    for row in decontamination.find_benchmark_passages(docs, benchmark).collect():
        w, hit, found = words(texts[row.doc_id]), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= owners
        assert (row.n_words, row.n_hit, set(row.item_ids)) == (len(w), len(hit), found - {None})
    assert decontamination.find_benchmark_passages(empty, benchmark).count() == 0
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_packing_gives_back_every_token(docs, empty, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = packing.pack_documents(docs).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        want = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(own.tokens), "<u4").tolist() == want
        assert (own.doc_tokens == len(want)).all() and (own.start == own.length.cumsum() - own.length).all()
    placed = pieces.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (placed.offset == ends - placed.length).all() and ends.max() <= 2048
    assert packing.pack_documents(empty).count() == 0


def test_packing_balances_cost_and_leaves_little_room():
    lengths = np.random.default_rng(1).integers(1, 2048, 500)
    placed = np.array(packing.assign(lengths, 2048))
    filled = np.bincount(placed[:, 3], placed[:, 2])
    assert filled.max() <= 2048 and placed[:, 2].sum() == lengths.sum()
    assert len(filled) == -(-lengths.sum() // 2048)


def test_quality_is_learned_from_labels(spark, empty):
    pick = random.Random(4)
    rows = [(k, prose(k, 60) if k % 3 else " ".join(f"{w}!!" for w in prose(k, 60).upper().split())) for k in range(400)]
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model, ["doc_id"]).collect()}
    held_out = pick.sample(range(300, 400), 60)
    assert np.mean([(scores[k] >= 0.5) == (k % 3 > 0) for k in held_out]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001]
    assert quality.score_quality(empty, model).count() == 0


def test_personal_data_spans_equal_those_of_plain_expressions(spark):
    # Invented addresses and numbers; the card and account numbers are the usual published samples.
    hard = [
        "a@b.com_x@y.com a@b.c._x@y.z é 😀 +1 (234) 567-8901- 1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.4",
        "4111 1111 1111 1111 5 4111-1111-1111-1111, 4111111111111112 iban DE89 3704 0044 0532 0130 00",
        None,
        "",
        "9" * 5000 + " " + "a" * 20_000 + "." * 50 + "1." * 500,
    ]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def good(kind: str, value: str) -> bool:
        n = re.sub("[^0-9]", "", value)
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(n))) % 10 == 0
        return {"email": True, "ip": all(int(p) < 256 for p in value.split(".")) if kind == "ip" else True, "card": 16 <= len(n) <= 19 and luhn, "phone": 8 <= len(n) <= 15}[kind]

    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(hard)), "doc_id int, text string")).collect()
    for row in found:
        text = hard[row.doc_id] or ""
        want = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if good(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in patterns] == want
        assert all(text[s.start : s.end] == s.value for s in row.spans)
    assert [s.value for s in found[1].spans if s.kind == "iban"] == ["DE89 3704 0044 0532 0130 00"]


def test_licence_notices(spark, empty):
    notice = licences.TEMPLATES["GPL-3.0"]
    rows = [(1, f"{prose(1, 40)}\n{notice.upper()}\n\n{prose(2, 40)}"), (2, notice), (3, None), (4, ""), (5, "Licensed to thrill"), (6, f"\n{licences.TEMPLATES['MIT']}")]
    found = {r.doc_id: [(x.licence, x.line) for x in r.licences] for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: [("GPL-3.0", 1)], 2: [("GPL-3.0", -1), ("GPL-3.0", 0)], 3: [], 4: [], 5: [], 6: [("MIT", -1), ("MIT", 1)]}
    assert licences.find_licences(empty).count() == 0


def test_licence_texts_and_headers_within_longer_documents(spark):
    known = licences.all_templates()
    rows = [(k, f"{prose(1, 40)}\n{known[name][-1]}\n{prose(2, 40)}") for k, name in enumerate(("MIT", "BSD-3-Clause", "GPL-3.0"))]
    rows += [(3, f"{prose(3, 40)}\n{known['Apache-2.0'][-2]}\n{prose(4, 40)}"), (4, f"{prose(5, 40)}\nLicensed under the MIT License.")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [{x.licence for x in r.licences} for r in sorted(found)] == [{"MIT"}, {"BSD-3-Clause"}, {"GPL-3.0"}, {"Apache-2.0"}, {"MIT"}]


def test_token_counts_after_edits_equal_a_new_count(spark, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pick = random.Random(5)
    rows, after = [], {}
    for k, text in texts.items():
        cuts = sorted(pick.sample(range(len(text or "") + 1), min(len(text or "") + 1, 8)))
        edits = [(a, b, pick.choice(["", " ", "'s x", "é", "ab cd", "\n"])) for a, b in zip(cuts[::2], cuts[1::2])]
        rows.append((k, text, edits))
        after[k] = text or ""
        for a, b, new in reversed(edits):
            after[k] = after[k][:a] + new + after[k][b:]
    edited = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,replacement:string>>")
    for row in token_counts.apply_edits(token_counts.build_token_trees(edited)).collect():
        assert (row.text or "") == after[row.doc_id]
        assert row.tree[1] == len(tokenizer.encode(after[row.doc_id], add_special_tokens=False).ids)


def test_digest_columns_of_contamination(spark, tmp_path):
    text = prose(9, 30)
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, text), (9, text)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in decontamination.document_contamination(spark, str(tmp_path)).collect()}
    assert (rows[1].n_hit, rows[1].n_items, rows[1].contaminated) == (30, 2, True)
    assert rows[1].items_sha256 == hashlib.sha256(b"10,9").hexdigest() and not rows[2].contaminated
