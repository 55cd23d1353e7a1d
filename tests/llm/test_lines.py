import random

import numpy as np

from finpanel.llm import line_duplicates


def test_words_of_many_lines_are_dealt_into_cells(spark, monkeypatch):
    monkeypatch.setattr(line_duplicates, "CELL_LINES", 10)
    draw = random.Random(5)
    base = [f"w{k}" for k in range(20)]
    # Near copies of one line, made up for the test: each has up to three words of its own.
    lines = [" ".join([*base[: 20 - k % 4], *(f"x{draw.randrange(10**6)}" for _ in range(k % 4))]) for k in range(60)]
    docs = spark.createDataFrame([(k, line) for k, line in enumerate(lines)], "doc_id long, text string")
    sets = [set(line.split()) for line in lines]
    want = {k for k, a in enumerate(sets) if any(len(a & b) >= 0.8 * len(a | b) for b in sets[:k])}
    assert {r.doc_id for r in line_duplicates.repeated_lines(docs).collect()} == want


def test_each_pair_of_lines_meets_in_one_cell_of_a_word(spark, monkeypatch):
    monkeypatch.setattr(line_duplicates, "CELL_LINES", 10)
    lines = [(code, k, 0, 5, 0, 0, 0) for code, size in ((7, 35), (8, 6), (9, 3)) for k in range(100 * code, 100 * code + size)]
    coded = spark.createDataFrame(lines, "code long, doc_id long, line_no int, n int, place int, bits_1 long, bits_2 long")
    rows = line_duplicates._in_cells(coded).collect()
    met = sorted((b.doc_id, a.doc_id) for b in rows if b.seeks for a in rows if a.sought and a.cell == b.cell)
    assert met == sorted((b[1], a[1]) for b in lines for a in lines if a[0] == b[0])


def test_words_are_ordered_by_line_and_code():
    rng = np.random.default_rng(4)
    line = np.sort(rng.integers(0, 300, 5000))
    # The second codes differ in their last bits only.
    for code in (rng.integers(0, 1 << 64, 5000, np.uint64), rng.integers(0, 50, 5000).astype(np.uint64)):
        order = line_duplicates.code_order(line, code)
        assert list(zip(line[order], code[order])) == sorted(zip(line, code))
    assert len(line_duplicates.code_order(line[:0], code[:0])) == 0


def test_every_link_between_different_lines_is_counted(spark, monkeypatch):
    draw = random.Random(6)
    # Lines made up for the test: near copies of three lines, exact copies in other orders, and short lines.
    bases = [[f"w{k}x{i}" for i in range(size)] for k, size in enumerate((5, 12, 40))]
    lines = []
    for k in range(150):
        words = list(bases[k % 3])
        for _ in range(draw.randrange(len(words) // 5 + 2)):
            words[draw.randrange(len(words))] = f"own{draw.randrange(30)}"
        lines.append(" ".join(draw.sample(words, len(words))))
    lines += ["menu", "Menu!", "home menu", "...", ""]
    docs = spark.createDataFrame([(k, "\n".join(lines[5 * k : 5 * k + 5])) for k in range(31)], "doc_id long, text string")
    sets = [frozenset(line.lower().replace("!", "").replace(".", "").split()) for line in lines]
    classes = {s: sets.index(s) for s in sets if s}
    links = {a: sum(a != b and len(a & b) >= 0.8 * len(a | b) for b in classes) for a in classes}
    repeated = [any(len(a & b) >= 0.8 * len(a | b) for b in sets[:k]) for k, a in enumerate(sets) if a]
    want = [(*divmod(k, 5), *divmod(classes[a], 5), links[a]) for k, a in enumerate(sets) if a]
    assert sum(links.values()) > 200
    for cell_lines in (line_duplicates.CELL_LINES, 10):
        monkeypatch.setattr(line_duplicates, "CELL_LINES", cell_lines)
        found = sorted(tuple(r) for r in line_duplicates.linked_lines(docs).collect())
        assert [r[:5] for r in found] == want and [r[5] for r in found] == repeated
