"""Token ids of whole texts from a public tokenizer file, looked up by word.

The tokenizer `word_bpe_49k.json` drops white space and never joins characters across it, so a
text's ids are those of its words, in order. Each word is encoded once and then looked up by its
64-bit hash.
"""

from __future__ import annotations

import os
from struct import pack

import numpy as np
import regex
from tokenizers import Tokenizer

from finpanel.llm.text_scan import WordScanner, Words, ascii_lower

TOKENIZER_FILE = "word_bpe_49k.json"
KEPT_WORDS = 1_500_000  # words looked up by hash in one process; beyond it the table starts anew


def tokenizer_path(path: str | None = None) -> str:
    """The file given, or the standard file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _scanner(fold_case: bool) -> WordScanner:
    """Cuts at blanks, and between an ASCII letter and a digit or mark, where the tokenizer always cuts.

    An apostrophe (it's) and a bar (control tokens are written with bars) stay with their neighbours.
    """
    code = np.arange(256)
    letter = ((code | 32) >= 97) & ((code | 32) <= 122) & (code < 128)
    kind = np.where(letter, 1, 2).astype(np.uint8)
    kind[[9, 10, 11, 12, 13, 32, 39, 124, *range(28, 32), *range(128, 256)]] = 4
    return WordScanner((code != 10) & (code != 32), ascii_lower() if fold_case else None, kind)


def _byte_letters() -> dict[int, str]:
    """Characters up to U+017F in the letters that byte-level vocabularies write for their UTF-8 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    letter = [chr(b) if b in shown else chr(next(spare)) for b in range(256)]
    return {c: "".join(letter[b] for b in chr(c).encode()) for c in range(33, 0x180)}


class WordTokens:
    """Encodes texts word by word. One object per process; tables are bounded."""

    # Words of these characters can be lower-cased and cut here just as the tokenizer does it.
    _PLAIN = regex.compile(r"[!-~¡-įı-ſ]+")
    # How the tokenizer cuts text before it merges letters.
    _PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    _LETTERS = _byte_letters()

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._scan, self._scan_case = _scanner(True), _scanner(False)
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._at = np.zeros(0, np.int64)
        self._length = np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.uint32)

    def _encode(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = [t.id for t in self._model.tokenize(word.lower())]
        elif self._PLAIN.fullmatch(word) and "<|" not in word:
            parts = self._PARTS.findall(word.lower())
            ids = [t.id for p in parts for t in self._model.tokenize(p.translate(self._LETTERS))]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Add words (keys sorted, none known yet) to the tables."""
        found = [self._encode(w) for w in words]
        length = np.fromiter(map(len, found), np.int64, len(found)) // 4
        at = len(self._pool) + np.cumsum(length) - length
        self._pool = np.concatenate([self._pool, np.frombuffer(b"".join(found), "<u4")])
        place = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, place, keys)
        self._at = np.insert(self._at, place, at)
        self._length = np.insert(self._length, place, length)

    def _look_up(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, Words]:
        """Row in the tables of each word of the texts, and the words."""
        if len(self._keys) > KEPT_WORDS:
            self._forget()
        raw = data.tobytes()
        words = (self._scan_case if b"<|" in raw else self._scan)(data, bounds)
        keys, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        rows = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = rows < len(self._keys)
        known[inside] = self._keys[rows[inside]] == keys[inside]
        if not known.all():
            new = first[~known]
            self._learn(keys[~known], [raw[s:e].decode() for s, e in zip(words.start[new].tolist(), words.end[new].tolist())])
            rows = np.searchsorted(self._keys, keys)
        return rows[which], words

    def lengths(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of ids of every word, the words' bounds by text, and their first bytes."""
        rows, words = self._look_up(data, bounds)
        return self._length[rows], words.first, words.start

    def ids(self, data: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, `end_id` after each text, and their bounds by text."""
        rows, words = self._look_up(data, bounds)
        first = words.first
        at, length = self._at[rows], self._length[rows]
        at = np.insert(at, first[1:], len(self._pool))
        length = np.insert(length, first[1:], 1)
        stop = np.cumsum(length)
        pool = np.append(self._pool, np.uint32(end_id))
        ids = pool[np.repeat(at - (stop - length), length) + np.arange(stop[-1] if len(stop) else 0)]
        ends = stop[first[1:] + np.arange(len(first) - 1)]
        return ids, np.concatenate([[0], ends])
