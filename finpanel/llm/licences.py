"""Find licence notices in documents by comparing word pairs with licence templates.

Templates are short notices, the usual file headers and whole licence texts. Every line, every run of
lines about as long as a template, and every document as a whole is normalised to lower-case words and
compared with the templates by the Dice coefficient of their sets of neighbouring words. A template is compared only
where the sizes of both sets allow the coefficient asked for.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from finpanel.llm.text_scan import mix, plain_words, scan_texts, shingles, text_bytes

LEAST_DICE = 0.8

# Notices by which works name their licence.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Released under the 3-Clause BSD License.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

_NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["2-Clause BSD License", "BSD 2-Clause License"],
    "BSD-3-Clause": ["3-Clause BSD License", "BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "GPL-2.0": ["GNU General Public License v2.0", "GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License v3.0", "GNU General Public License, version 3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0", "GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
}
_WORDINGS = ["Licensed under the {}", "Released under the {}", "This project is licensed under the {}", "This work is licensed under the {}", "Distributed under the {}"]


def all_templates() -> dict[str, list[str]]:
    """Notices, common wordings, file headers and licence texts by licence."""
    found = {name: [notice] for name, notice in TEMPLATES.items()}
    for name, titles in _NAMES.items():
        found.setdefault(name, []).extend(wording.format(title) for title in titles for wording in _WORDINGS)
    for file in sorted(resources.files("finpanel.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name = file.name.removesuffix(".txt").removesuffix(".header")
        found.setdefault(name, []).append(file.read_text("utf-8"))
    return found


def _pair_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of neighbouring words: hash and text of each, and their number by text."""
    hashes, text = shingles(plain_words(data, bounds), 2)
    _, first = np.unique(mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return hashes[first], text[first], np.bincount(text[first], minlength=len(bounds) - 1)


class Templates:
    """Word pairs of all templates, filed by hash."""

    def __init__(self, templates: Mapping[str, str | Sequence[str]]) -> None:
        filed = [(name, text) for name, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts)]
        self.names = [name for name, _ in filed]
        hashes, template, self.sizes = _pair_sets(*text_bytes(pa.array([text for _, text in filed], pa.string())))
        order = np.argsort(hashes, kind="stable")
        self._hashes, self._template = hashes[order], template[order]

    def best(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts that reach LEAST_DICE with a template: text, its best template (the first of equals) and Dice."""
        hashes, text, sizes = _pair_sets(data, bounds)
        largest = (2 / LEAST_DICE - 1) * self.sizes.max(initial=0)
        fits = sizes[text] <= largest
        hashes, text = hashes[fits], text[fits]
        low, high = np.searchsorted(self._hashes, hashes, "left"), np.searchsorted(self._hashes, hashes, "right")
        times = high - low
        at = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        text, template = np.repeat(text, times), self._template[at]
        ratio = np.minimum(sizes[text], self.sizes[template]) * 2 >= LEAST_DICE * (sizes[text] + self.sizes[template])
        cells, shared = np.unique(text[ratio] * len(self.names) + template[ratio], return_counts=True)
        text, template = np.divmod(cells, max(len(self.names), 1))
        dice = 2 * shared / (sizes[text] + self.sizes[template])
        order = np.lexsort((template, -dice, text))
        order = order[dice[order] >= LEAST_DICE]
        order = order[np.unique(text[order], return_index=True)[1]]
        return text[order], template[order], dice[order]

    def runs(self, data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """Text, first and last line, template and Dice of runs of two lines or more; lines begin at cuts.

        A text is searched for a template only if it has as many of its pairs as any run would need.
        """
        words = plain_words(data, bounds)
        hashes, text = shingles(words, 2)
        start = np.searchsorted(text, np.arange(len(bounds)))
        word = words.first[:-1][text] + np.arange(len(text)) - start[text]
        line = np.searchsorted(cuts, words.start, side="right") - 1
        from_line, to_line = line[word], line[np.minimum(word + 1, words.first[1:][text] - 1)]
        distinct, of_text, _ = _pair_sets(data, bounds)
        low, high = np.searchsorted(self._hashes, distinct, "left"), np.searchsorted(self._hashes, distinct, "right")
        times = high - low
        at = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        cells, shared = np.unique(np.repeat(of_text, times) * len(self.names) + self._template[at], return_counts=True)
        for cell, most in zip(cells.tolist(), shared.tolist()):
            document, template = divmod(cell, len(self.names))
            size = int(self.sizes[template])
            if most * (2 - LEAST_DICE) < LEAST_DICE * size:
                continue
            own = slice(start[document], start[document + 1])
            pairs, first, last = hashes[own], from_line[own], to_line[own]
            hit = np.isin(pairs, self._hashes[self._template == template])
            for begin in np.unique(first[hit]).tolist():
                low_pair, length = int(np.searchsorted(first, begin)), 2 * size
                while True:
                    part = slice(low_pair, low_pair + length)
                    new = np.zeros(len(pairs[part]), bool)
                    new[np.unique(pairs[part], return_index=True)[1]] = True
                    total = np.cumsum(new)
                    if low_pair + length >= len(pairs) or total[-1] > (2 / LEAST_DICE - 1) * size:
                        break
                    length *= 2
                # A run ends with a line: where the next pair reaches into a later one.
                ends = np.flatnonzero(np.append(last[part][1:] > last[part][:-1], low_pair + length >= len(pairs)) & (last[part] > begin))
                if len(ends):
                    dice = 2 * np.cumsum(new & hit[part])[ends] / (total[ends] + size)
                    k = int(dice.argmax())
                    if dice[k] >= LEAST_DICE:
                        yield document, begin, int(last[part][ends[k]]), template, float(dice[k])


def _apart(runs: list[tuple[int, int, int, int, float]], lines: dict[int, tuple[int, float]], sizes: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """The best of overlapping runs, without those that only extend a line's own notice."""
    taken, kept = set(), []
    for run in sorted(runs, key=lambda r: (-r[4], -sizes[r[3]], r[1], r[3])):
        _, begin, end, template, dice = run
        covered = range(begin, end + 1)
        extends = any(k in lines and lines[k][1] >= dice and 2 * sizes[lines[k][0]] >= sizes[template] for k in covered)
        if not extends and taken.isdisjoint(covered):
            taken.update(covered)
            kept.append(run)
    return kept


def find_licences(docs: DataFrame, text: str = "text", templates: Mapping[str, str | Sequence[str]] | None = None, keep: list[str] | None = None) -> DataFrame:
    """docs with `licences`: licence, line (from 0; -1 is the whole text) and dice of each notice found.

    A notice of several lines has the number of its first. By default all_templates() are looked for.
    Null and empty texts have none. `keep` names the columns of docs to return, by default all; a column
    named licences is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Templates(all_templates() if templates is None else templates))
    notice = T.StructType([T.StructField("licence", T.StringType()), T.StructField("line", T.LongType()), T.StructField("dice", T.DoubleType())])
    fields = T.StructType([T.StructField("licences", T.ArrayType(notice))])

    def scan(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        filed = shared.value
        cuts = np.unique(np.concatenate([bounds, np.flatnonzero(data == 10) + 1]))
        first = np.searchsorted(cuts, bounds)  # an empty text begins where the next one does and has no lines
        line, line_template, line_dice = filed.best(data, cuts)
        whole, whole_template, whole_dice = filed.best(data, bounds)
        own = dict(zip(line.tolist(), zip(line_template.tolist(), line_dice.tolist())))
        runs = _apart(list(filed.runs(data, bounds, cuts)), own, filed.sizes)
        line = np.concatenate([line, np.array([r[1] for r in runs], np.int64)])
        line_template = np.concatenate([line_template, np.array([r[3] for r in runs], np.int64)])
        line_dice = np.concatenate([line_dice, np.array([r[4] for r in runs], np.float64)])
        document = np.searchsorted(first, line, side="right") - 1
        document, template = np.concatenate([document, whole]), np.concatenate([line_template, whole_template])
        number = np.concatenate([line - first[document[: len(line)]], np.full(len(whole), -1)])
        dice = np.concatenate([line_dice, whole_dice])
        order = np.lexsort((number, document))
        names = pa.array(filed.names, pa.string()).take(pa.array(template[order]))
        found = pa.StructArray.from_arrays([names, pa.array(number[order]), pa.array(dice[order])], names=["licence", "line", "dice"])
        return [pa.ListArray.from_arrays(pa.array(np.searchsorted(document[order], np.arange(len(bounds))), pa.int32()), found)]

    return scan_texts(docs, text, fields, scan, keep or docs.columns)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document of the folder."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"), keep=["doc_id"])
