"""Taxonomy text parsing, code lookup and the text-file reader."""

from __future__ import annotations

import pytest

from finpanel.operators.reports import taxonomy_overlaps
from finpanel.operators.taxonomy import code_lookup, covered_codes, parse_ranges
from finpanel.sources.taxonomy_text import read_taxonomy_text

from tests.test_worked_example import TAXONOMY_TEXT


def lines_df(spark, lines, name="tax.txt"):
    return spark.createDataFrame([(name, i + 1, l) for i, l in enumerate(lines)],
                                 "file_name string, line_no int, line string")


@pytest.mark.parametrize("ending", ["", "\r"])
def test_parse_ranges(spark, ending):
    ranges = parse_ranges(lines_df(spark, [l + ending for l in TAXONOMY_TEXT])).orderBy("range_order").collect()
    got = [(r["ff49"], r["ff49_abbr"], r["ff49_desc"], r["sic_lo"], r["sic_hi"]) for r in ranges]
    assert got == [
        (None, None, None, 50, 51),
        (1, "Farm", "Farming", 100, 199),
        (1, "Farm", "Farming", 2048, 2048),
        (2, "Meal", "Packaged Meals", 2040, 2049),
        (3, "Tool", "", 3572, 3570),
        (49, "Other", "Almost Nothing", 4950, 4959),
    ]


def test_lookup_first_range_wins_and_headless_defaults(spark):
    ranges = parse_ranges(lines_df(spark, TAXONOMY_TEXT))
    assert covered_codes(ranges).count() == 126
    lookup = {r["sic"]: (r["ff49"], r["ff49_abbr"], r["ff49_desc"]) for r in code_lookup(ranges).collect()}
    assert len(lookup) == 125
    assert lookup[100] == lookup[199] == lookup[2048] == (1, "Farm", "Farming")
    assert lookup[2049] == (2, "Meal", "Packaged Meals")
    assert lookup[3571] == (3, "Tool", "")
    assert lookup[50] == (49, "Other", "Almost Nothing")
    assert 9999 not in lookup


def test_overlap_report(spark):
    ranges = parse_ranges(lines_df(spark, TAXONOMY_TEXT))
    rows = taxonomy_overlaps(ranges).collect()
    assert [(r["sic"], r["n_ranges"], r["winner_order"], r["winner_ff49"]) for r in rows] == [(2048, 2, 4, 1)]


def test_odd_lines(spark):
    # Made-up lines: tabs, trailing blanks, a long note, a heading without description.
    lines = [" 7\tKovra \t Tessel Works  \r", "0100-0199" + "x" * 1200, "x" * 1500, "12 Abc", "  0300-0301"]
    rows = parse_ranges(lines_df(spark, lines)).orderBy("range_order").collect()
    assert [(r["ff49"], r["ff49_abbr"], r["ff49_desc"], r["sic_lo"]) for r in rows] == [
        (7, "Kovra", "Tessel Works", 100), (12, "Abc", "", 300)
    ]


def test_read_text_files(spark, tmp_path):
    crlf = tmp_path / "crlf.txt"
    crlf.write_bytes("\r\n".join(TAXONOMY_TEXT).encode() + b"\r\n")
    lf = tmp_path / "lf.txt"
    lf.write_text("\n".join(TAXONOMY_TEXT) + "\n")
    lines = read_taxonomy_text(spark, [str(crlf), str(lf)])
    ranges = parse_ranges(lines)
    per_file = {r["file_name"]: r["count"] for r in ranges.groupBy("file_name").count().collect()}
    assert per_file == {"crlf.txt": 6, "lf.txt": 6}
    assert ranges.select("ff49_desc").distinct().count() == 5
