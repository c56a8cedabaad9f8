"""Byte-level BPE: pre-tokenisation, pair merging and decoding."""

from __future__ import annotations

import heapq
import json
import re
import sys
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from wattcurve.llm.batches import to_byte_buffer, from_byte_buffer, offsets, ranges

_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)
# English contraction suffixes (after the apostrophe) that are split off as separate words.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_RANK = np.iinfo(np.int32).max
# Words up to this many bytes use the vectorised merge; longer ones are merged one at a time.
SHORT_WORD_BYTES = 48


def _byte_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters. Space and non-printable bytes are remapped from U+0100."""
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


class Vocabulary:
    """The tokens and ranked merges of a ``tokenizers`` file with a plain byte-level BPE model."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config, path)
        vocab = config["model"]["vocab"]
        characters = _byte_to_unicode()
        self.byte_ids = np.array([vocab[character] for character in characters])
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        char_to_byte = {character: byte for byte, character in enumerate(characters)}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self.tokens = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self.merged_ids = np.array([vocab[left + right] for left, right in pairs])
        keys = np.array([vocab[left] << 32 | vocab[right] for left, right in pairs])
        self.rank_of_pair = {key: rank for rank, key in enumerate(keys.tolist())}
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]

    def merge(self, words: pa.Array) -> pa.LargeListArray:
        """Encode each word as token ids, merging its best-ranked, leftmost pair until none applies."""
        data, bounds = to_byte_buffer(words)
        ids, sizes = self.byte_ids[data], np.diff(bounds)
        for token, token_id in self.special_ids.items():
            for word in np.flatnonzero(pc.equal(words, token.encode())):
                ids[bounds[word] : bounds[word + 1]], ids[bounds[word]], sizes[word] = (
                    -1,
                    token_id,
                    0,
                )
        for word in np.flatnonzero(sizes > SHORT_WORD_BYTES):
            span = slice(bounds[word], bounds[word + 1])
            ids[span] = self._merged_long(ids[span].tolist())
        short_words = np.flatnonzero((sizes > 1) & (sizes <= SHORT_WORD_BYTES))
        self._merge_short(
            ids, ranges(bounds[short_words], sizes[short_words]), sizes[short_words]
        )
        return pa.LargeListArray.from_arrays(
            offsets(ids >= 0)[bounds], ids[ids >= 0].astype("i4")
        )

    def decode(self, token_ids: pa.Array) -> list[str]:
        """Decode each id list to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.tokens) - 1
        data, bounds = to_byte_buffer(
            self.tokens.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        )
        sizes = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        texts = from_byte_buffer(data, bounds[offsets(sizes)]).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self.pair_keys, keys).clip(
            max=len(self.pair_keys) - 1
        )
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_RANK
        )

    def _merge_short(
        self, ids: np.ndarray, positions: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge short words in place, applying one merge per word in each iteration.

        A merged token's id is stored at its first byte, and its other bytes are set to -1.
        """
        ranks = self._ranks(ids[positions], ids[np.roll(positions, -1)])
        while len(sizes):
            bounds = offsets(sizes)
            ranks[bounds[1:] - 1] = _NO_RANK
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), bounds[:-1])
            has_merge = best >> 32 != _NO_RANK
            idx = best[has_merge] & 0xFFFFFFFF
            ids[positions[idx]], ids[positions[idx + 1]] = (
                self.merged_ids[ranks[idx]],
                -1,
            )
            ranks[idx - 1] = self._ranks(ids[positions[idx - 1]], ids[positions[idx]])
            ranks[idx] = self._ranks(
                ids[positions[idx]], ids[positions.take(idx + 2, mode="wrap")]
            )
            is_active = np.repeat(has_merge, sizes)
            is_active[idx + 1] = False
            positions = positions[is_active]
            ranks = ranks[is_active]
            sizes = sizes[has_merge] - 1

    def _merged_long(self, ids: list[int]) -> list[int]:
        """Merge one word like :meth:`_merge_short`, using a heap of pairs to scale to any length."""
        size, get_rank = len(ids), self.rank_of_pair.get
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [*(get_rank(left << 32 | right) for left, right in pairwise(ids)), None]
        heap = sorted(
            rank * size + pos for pos, rank in enumerate(ranks) if rank is not None
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if rank != ranks[pos]:
                continue
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = self.merged_ids.item(rank), -1
            ranks[pos] = ranks[removed_pos] = None
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    ranks[left] = get_rank(ids[left] << 32 | ids[next_pos[left]])
                    if ranks[left] is not None:
                        heapq.heappush(heap, ranks[left] * size + left)
        return ids


def _validate_byte_level_bpe(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")


class PreTokenizer:
    """Splits texts into the words within which BPE merges are applied.

    A word is a special token, a contraction, a run of letters, of digits or of symbols with an
    optional leading space, or a run of whitespace, minus its last character if a word follows.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._classes = np.zeros(sys.maxunicode + 1, np.uint8)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words as a flat binary array, and the :func:`offsets` of each text's words."""
        strings = texts.to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        classes = self._classify(code_points)
        text_starts = offsets([len(text) for text in strings])
        special_spans = [
            (start + match.start(), start + match.end())
            for start, text in zip(text_starts.tolist(), strings, strict=False)
            for match in self._special.finditer(text)
        ]
        hard_boundaries = np.zeros(len(code_points) + 1, bool)
        hard_boundaries[text_starts] = hard_boundaries[np.array(special_spans, int)] = (
            True
        )

        is_start = hard_boundaries.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        last_spaces = np.flatnonzero(
            (classes == _SPACE) & is_start[1:] & ~hard_boundaries[1:]
        )
        is_start[last_spaces], is_start[last_spaces + 1] = True, code_points[
            last_spaces
        ] != ord(" ")

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~hard_boundaries[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        data = to_byte_buffer(texts)[0]
        bounds = np.flatnonzero(is_start)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        return from_byte_buffer(data, byte_offsets[bounds]), np.searchsorted(
            bounds, text_starts
        )

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Classes depend on the Unicode version, so each is looked up in ``tokenizers`` and cached.
        """
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        examples = {_LETTER: "a", _NUMBER: "0", _SYMBOL: "!"}
        for code in np.unique(
            code_points[self._classes.take(code_points) == _UNKNOWN]
        ).tolist():
            matches = (
                char_class
                for char_class, char in examples.items()
                if len(split(char + chr(code))) == 1
            )
            self._classes[code] = next(matches, _SPACE)
        return self._classes.take(code_points)
