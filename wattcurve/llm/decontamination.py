"""Benchmark contamination detection using SimHash over item-sized sliding windows.

A window slides over each document for every distinct item size; a shorter document is a single
window. Its fingerprint is looked up in a multi-index of the items' fingerprints (Norouzi, Punjani
and Fleet, 2012), which is guaranteed to return every item within the Hamming radius. Each candidate
is then verified by the exact weighted Jaccard similarity of the shingles. Shingles are weighted by
the character count of their words, so sequences of short, common words contribute little.

A window's similarity is bounded by the fraction of its weight in shingles found in the benchmark.
Windows with too low a bound are pruned before fingerprinting. This does not affect the results and
keeps uncontaminated text cheap to scan.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.functions.hashing import mix64
from wattcurve.llm.batches import apply_text_udf, offsets, ranges
from wattcurve.llm.corpus import DOCUMENT_KEY_COL, document_key
from wattcurve.llm.words import Words, build_character_roles
from wattcurve.session import materialize

FINGERPRINT_BITS = 64
_LEAKS_SCHEMA = "array<struct<item_id long, similarity double, differing_bits int, start long, end long>>"
_PREFILTER_BITS = 24
_WINDOW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds and limits on how much of the benchmark is sent to tasks at once.

    Shingles are short because editing one word changes ``shingle_words`` of them, and items have
    only tens of words. At a similarity of 0.75, fingerprints differ in about eleven bits, and in
    at most ``max_bits`` for seven out of eight windows; overlapping windows improve recall.

    A benchmark that exceeds either per-pass limit is split into shards, each of which takes a pass
    over the documents. Items are never split, so a shard's longest item does not count towards the
    character limit.
    """

    shingle_words: int = 2
    min_similarity: float = 0.75
    max_bits: int = 14
    index_blocks: int = 5
    items_per_pass: int = 20_000
    chars_per_pass: int = 8_000_000


def leaks_per_document(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``: the most similar window for each matched item.

    A leak has ``item_id``, ``similarity``, ``differing_bits``, and the window's ``start`` and
    ``end`` in code points. Ties go to the first window. Case, punctuation and spacing are ignored.

    Documents and items with null text or no words never match. A text shorter than a shingle is
    treated as one shingle, so such an item only matches documents with exactly the same words.
    Texts are never truncated. Each row is matched on its own text, even if its id is duplicated or
    null. Duplicate items count once. Other columns are ignored, and an empty benchmark yields no
    leaks.
    """
    return _with_leaks(documents, benchmark, settings).select("row.doc_id", "leaks")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Explode the output of :func:`leaks_per_document` into one row per leak."""
    return leaks_per_document(documents, benchmark, settings).select(
        "doc_id", F.inline("leaks")
    )


def drop_leaked_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop rows in which :func:`leaks_per_document` finds a leak, preserving all columns."""
    return (
        _with_leaks(documents, benchmark, settings)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its ``leaks``.

    The last shard is searched inline. For earlier shards only the matches are materialised, so a
    task never holds more than one shard and the corpus is never written.
    """

    def search(shard: DataFrame) -> Column:
        return apply_text_udf(
            ItemIndex(shard.toArrow(), settings).search, _LEAKS_SCHEMA
        )

    def materialize_leaks(shard: DataFrame) -> DataFrame:
        leaks = documents.select(document_key(), F.explode(search(shard)).alias("leak"))
        return materialize(leaks, "leaks")

    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    *earlier_shards, last_shard = shard_benchmark(items, settings)
    rows = documents.select(
        F.struct("*").alias("row"), document_key(), search(last_shard).alias("leaks")
    )
    if not earlier_shards:
        return rows
    grouped_leaks = reduce(
        DataFrame.union, map(materialize_leaks, earlier_shards)
    ).groupBy(DOCUMENT_KEY_COL)
    rows = rows.join(
        grouped_leaks.agg(F.collect_set("leak").alias("earlier")),
        DOCUMENT_KEY_COL,
        "left",
    )
    return rows.withColumn("leaks", F.concat(F.coalesce("earlier", F.array()), "leaks"))


def shard_benchmark(items: DataFrame, settings: MatchSettings) -> list[DataFrame]:
    """Hash-partition distinct items, adding shards until each is within the per-pass limits."""
    chars = F.sum(F.length("text")) - F.max(F.length("text"))
    load = F.greatest(
        F.count("*") / settings.items_per_pass, chars / settings.chars_per_pass
    )
    num_shards = 1
    while True:
        shard_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        loads = dict(items.groupBy(shard_col).agg(load).collect())
        if (max_load := max(loads.values(), default=0)) <= 1:
            return [
                items.filter(shard_col == shard_id) for shard_id in sorted(loads)
            ] or [items]
        num_shards = math.ceil(num_shards * max_load)


class Shingles:
    """Shingles for a batch of texts, each with its ``row``, first and last word, hash and weight."""

    def __init__(self, texts: pa.Array, char_roles: np.ndarray, size: int) -> None:
        self.words = words = Words(texts, char_roles)
        self.firsts, self.hashes = words.shingles(size)
        for short_size in np.intersect1d(words.per_row, np.arange(1, size)).tolist():
            first_words, hashes = words.shingles(short_size)
            is_whole_text = words.per_row[words.row[first_words]] == short_size
            indices = np.searchsorted(self.firsts, first_words[is_whole_text])
            self.firsts = np.insert(self.firsts, indices, first_words[is_whole_text])
            self.hashes = np.insert(self.hashes, indices, hashes[is_whole_text])
        self.row = words.row[self.firsts]
        self.lasts = self.firsts + np.minimum(words.per_row, size)[self.row] - 1
        self.cuts = offsets(np.bincount(self.row, minlength=len(texts)))
        cumulative_chars = offsets(words.chars)
        self.weights = cumulative_chars[self.lasts + 1] - cumulative_chars[self.firsts]


def _cumulative_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return per-bit prefix sums of SimHash votes: +weight for a set bit, -weight otherwise."""
    bits = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS).view(np.int8)
    )
    votes = np.zeros((len(hashes) + 1, FINGERPRINT_BITS), np.int32)
    np.cumsum((2 * bits - 1) * weights[:, None].astype(np.int32), axis=0, out=votes[1:])
    return votes


def _window_fingerprints(
    votes: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    return np.packbits(votes[starts + size] - votes[starts] > 0).view(np.uint64)


def _full_text_fingerprint(hashes: np.ndarray, weights: np.ndarray) -> np.uint64:
    return _window_fingerprints(
        _cumulative_votes(hashes, weights), np.zeros(1, int), len(hashes)
    )[0]


def _sum_weights_by_hash(hashes: np.ndarray, weights: np.ndarray) -> Counter:
    totals: Counter = Counter()
    for shingle, weight in zip(hashes.tolist(), weights.tolist(), strict=True):
        totals[shingle] += weight
    return totals


class ItemIndex:
    """Index of benchmark items, keyed by size and by each block of their fingerprint.

    Fingerprints within ``max_bits`` differ by at most ``max_bits // index_blocks`` bits in some
    block, so an item is indexed under every block value within that Hamming distance of its own.
    """

    def __init__(self, items: pa.Table, settings: MatchSettings) -> None:
        self.shingle_words = settings.shingle_words
        self.max_bits = settings.max_bits
        self.min_similarity = settings.min_similarity
        shingles = Shingles(
            items["text"].combine_chunks(), build_character_roles(), self.shingle_words
        )
        nonempty_rows, self.sizes = np.unique(shingles.row, return_counts=True)
        self.item_ids = items["item_id"].take(nonempty_rows).to_pylist()
        self.hashes = shingles.hashes
        self.weights = shingles.weights
        self.cuts = offsets(self.sizes)

        self.known = np.unique(self.hashes)
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[self.known >> FINGERPRINT_BITS - _PREFILTER_BITS] = True

        self.window_sizes = np.unique(self.sizes)
        fingerprints = (
            _full_text_fingerprint(*self._shingles_of(item))
            for item in range(len(nonempty_rows))
        )
        self.fingerprints = np.fromiter(fingerprints, np.uint64)

        blocks = np.array_split(np.arange(FINGERPRINT_BITS), settings.index_blocks)
        blocks = [[1 << bit for bit in block.tolist()] for block in blocks]
        self.masks = np.array([sum(block) for block in blocks], np.uint64)
        flip_counts = range(self.max_bits // len(blocks) + 1)
        entries = np.concatenate(
            [
                self._keys(
                    self.fingerprints ^ np.uint64(sum(flipped_bits)),
                    self.sizes,
                    block_idx,
                )
                for block_idx, block in enumerate(blocks)
                for num_flips in flip_counts
                for flipped_bits in combinations(block, num_flips)
            ]
        )
        order = np.argsort(entries)
        self.entries = entries[order]
        self.entry_items = (order % max(len(nonempty_rows), 1)).astype(np.int32)

    def search(self, chunks: Iterator[pa.Array]) -> Iterator[list[list[tuple]]]:
        """Yield the leaks found in each text, one chunk at a time."""
        char_roles = build_character_roles()
        for texts in chunks:
            leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
            best = self._best_windows(Shingles(texts, char_roles, self.shingle_words))
            for (row, item), window in best.items():
                leaks[row].append((self.item_ids[item], *window))
            yield leaks

    def near(self, fingerprints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return (window, item, distance) rows for same-sized items within the Hamming radius."""
        matches = []
        for block in range(len(self.masks)):
            keys = self._keys(fingerprints, sizes, block)
            starts = np.searchsorted(self.entries, keys)
            hits = np.flatnonzero(self.entries.take(starts, mode="clip") == keys)
            counts = np.searchsorted(self.entries, keys[hits], "right") - starts[hits]
            windows = np.repeat(hits, counts)
            items = self.entry_items[ranges(starts[hits], counts)]
            distances = np.bitwise_count(
                fingerprints[windows] ^ self.fingerprints[items]
            )
            matches.append(
                np.column_stack([windows, items, distances])[distances <= self.max_bits]
            )
        return np.unique(np.concatenate(matches), axis=0)

    def _best_windows(self, shingles: Shingles) -> dict[tuple[int, int], tuple]:
        """Return the most similar verified window for each (text, item) pair."""
        best: dict[tuple[int, int], tuple] = {}
        # A window can reach min_similarity only if this prefix sum is no lower at its end than at its start.
        margins = shingles.weights * (
            self._is_known(shingles.hashes) - self.min_similarity + 1e-6
        )
        cum_margin = np.append(0, margins.cumsum())
        get_item_weights = cache(
            lambda item: _sum_weights_by_hash(*self._shingles_of(item))
        )
        windows = chain(
            self._windows(shingles, cum_margin), self._short_texts(shingles, cum_margin)
        )
        for starts, sizes, fingerprints in windows:
            for window, item, distance in self.near(fingerprints, sizes).tolist():
                first = starts[window]
                row = int(shingles.row[starts[window]])
                if (best_similarity := best.get((row, item), (0,))[0]) == 1:
                    continue
                span = slice(first, min(first + sizes[window], shingles.cuts[row + 1]))
                weights = _sum_weights_by_hash(
                    shingles.hashes[span], shingles.weights[span]
                )
                item_weights = get_item_weights(item)
                intersection = (weights & item_weights).total()
                similarity = intersection / (
                    weights.total() + item_weights.total() - intersection
                )
                if similarity >= self.min_similarity and similarity > best_similarity:
                    start = shingles.words.start[shingles.firsts[first]]
                    last = shingles.lasts[span.stop - 1]
                    end = shingles.words.start[last] + shingles.words.chars[last]
                    best[row, item] = similarity, distance, int(start), int(end)
        return best

    def _shingles_of(self, item: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(*self.cuts[item : item + 2])
        return self.hashes[span], self.weights[span]

    def _keys(
        self, fingerprints: np.ndarray, sizes: np.ndarray, block: int
    ) -> np.ndarray:
        salt = mix64((sizes * len(self.masks) + block).astype(np.uint64))
        return salt ^ fingerprints & self.masks[block]

    def _is_known(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the shingles that occur in any benchmark item."""
        is_known = self.sieve[
            (hashes >> FINGERPRINT_BITS - _PREFILTER_BITS).view(np.int64)
        ]
        candidates = np.flatnonzero(is_known)
        indices = np.searchsorted(self.known, hashes[candidates])
        is_known[candidates] = (
            self.known.take(indices, mode="clip") == hashes[candidates]
        )
        return is_known

    def _short_texts(
        self, shingles: Shingles, cum_margin: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Like :meth:`_windows`, but use the whole text for each window size that exceeds it."""
        for row in np.flatnonzero(
            (np.diff(shingles.cuts) > 0) & (np.diff(cum_margin[shingles.cuts]) >= 0)
        ):
            start, stop = shingles.cuts[row : row + 2]
            sizes = self.window_sizes[self.window_sizes > stop - start]
            if len(sizes):
                fingerprint = _full_text_fingerprint(
                    shingles.hashes[start:stop], shingles.weights[start:stop]
                )
                yield [
                    np.full(len(sizes), start),
                    sizes,
                    np.full(len(sizes), fingerprint),
                ]

    def _windows(
        self, shingles: Shingles, cum_margin: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield the starts, sizes and fingerprints of windows with a non-negative total margin."""
        is_candidate = np.zeros(len(cum_margin), bool)
        for size in self.window_sizes.tolist():
            is_candidate[:-size] |= cum_margin[size:] >= cum_margin[:-size]
        candidate_starts = np.flatnonzero(is_candidate)
        max_size = int(self.sizes.max(initial=0))
        range_ends = np.minimum(candidate_starts + max_size, len(shingles.hashes))
        range_starts = np.maximum(candidate_starts, np.append(0, range_ends)[:-1])
        covered_indices = ranges(range_starts, range_ends - range_starts)

        for batch_start in range(0, len(covered_indices), _WINDOW_BATCH_SIZE):
            indices = covered_indices[
                batch_start : batch_start + _WINDOW_BATCH_SIZE + max_size
            ]
            votes = _cumulative_votes(
                shingles.hashes[indices], shingles.weights[indices]
            )
            row, windows = shingles.row[indices], []
            for size in self.window_sizes.tolist():
                starts = np.arange(min(len(indices) - size + 1, _WINDOW_BATCH_SIZE))
                ends = starts + size - 1
                is_contiguous = (indices[ends] - indices[starts] < size) & (
                    row[ends] == row[starts]
                )
                starts = starts[
                    is_contiguous
                    & (cum_margin[indices[ends] + 1] >= cum_margin[indices[starts]])
                ]
                sizes = np.full(len(starts), size)
                windows.append(
                    (indices[starts], sizes, _window_fingerprints(votes, starts, size))
                )
            yield [np.concatenate(column) for column in zip(*windows, strict=True)]
