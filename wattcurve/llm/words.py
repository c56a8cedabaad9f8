"""Vectorized tokenization and word hashing for batches of texts, with no per-word Python loop.

A word is a lowercased run of letters and digits in any script. In scripts written without spaces
between words, such a run would be a whole clause, so each letter is treated as a word.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattcurve.functions.hashing import GOLDEN_GAMMA, mix64
from wattcurve.llm.batches import offsets

# The base of the polynomial hash. It is odd, so its powers are invertible modulo 2**64.
_HASH_BASE = GOLDEN_GAMMA
# Character roles: word separator, part of a word, or single-character word.
_SEPARATES, _JOINS, _STANDS_ALONE = range(3)
# First and last code points of the Unicode blocks of scripts that are written without spaces.
_UNSPACED_BLOCKS = {
    "Thai and Lao": (0x0E00, 0x0EFF),
    "Myanmar": (0x1000, 0x109F),
    "Khmer": (0x1780, 0x17FF),
    "hiragana and katakana": (0x3040, 0x30FF),
    "Han ideographs": (0x3400, 0x9FFF),
    "compatibility ideographs": (0xF900, 0xFAFF),
    "halfwidth katakana": (0xFF66, 0xFF9F),
    "supplementary ideographs": (0x20000, 0x3FFFF),
}


def build_character_roles() -> np.ndarray:
    """Build a lookup table from code point to character role. Best computed once per task."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    roles = np.where(
        np.strings.isalnum(characters), np.uint8(_JOINS), np.uint8(_SEPARATES)
    )
    for first, last in _UNSPACED_BLOCKS.values():
        block = roles[first : last + 1]
        block[block == _JOINS] = _STANDS_ALONE
    return roles


def _find_word_spans(roles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each word, given each character's role."""
    padded = np.pad(roles, 1, constant_values=_SEPARATES)
    boundaries = np.flatnonzero(
        (padded[1:] != padded[:-1]) | (padded[1:] == _STANDS_ALONE)
    )
    word_indices = np.flatnonzero(roles.take(boundaries[:-1]) != _SEPARATES)
    starts = boundaries.take(word_indices)
    return starts, boundaries.take(word_indices + 1) - starts


class Words:
    """A tokenized text column: each word's ``row``, ``start`` in its text and length in ``chars``."""

    def __init__(self, texts: pa.Array, roles: np.ndarray) -> None:
        lowercased = pc.utf8_lower(texts).to_pylist()
        code_points = np.frombuffer(" ".join(lowercased).encode("utf-32-le"), "<u4")
        self._begin, self.chars = _find_word_spans(roles.take(code_points))

        text_starts = offsets([len(text) + 1 for text in lowercased])
        self.per_row = np.diff(np.searchsorted(self._begin, text_starts))
        self.row = np.repeat(np.arange(len(lowercased)), self.per_row)
        self.start = self._begin - text_starts[self.row]

        # Prefix sums of a polynomial hash give the hash of any substring with one subtraction.
        powers = np.full(len(code_points), _HASH_BASE, np.uint64).cumprod()
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), (powers * code_points).cumsum()]
        )
        self._rewind = powers[::-1][self._begin] * np.uint64(
            pow(_HASH_BASE, -len(code_points), 2**64)
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, truncated to ``prefix_length`` characters if given."""
        lengths = (
            self.chars
            if prefix_length is None
            else np.minimum(self.chars, prefix_length)
        )
        return mix64(
            (self._sums[self._begin + lengths] - self._sums[self._begin]) * self._rewind
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every ``size``-word shingle within a text."""
        word_hashes = self.hashes()
        num_windows = max(len(word_hashes) - size + 1, 0)
        combined = np.zeros(num_windows, np.uint64)
        for shift in range(size):
            combined = (
                combined * np.uint64(_HASH_BASE)
                + word_hashes[shift : shift + num_windows]
            )
        starts = np.flatnonzero(self.row[:num_windows] == self.row[size - 1 :])
        return starts, mix64(combined[starts])
