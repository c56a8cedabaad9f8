"""Spelling variant grouping, using Gram matrices of letter counts to find words one edit apart.

One edit changes at most two letter counts, each by one, so the count vectors of neighbors have a
squared distance of at most two. A block holds the words of two consecutive lengths. Multiplying its
count matrices gives those distances, and only the pairs that pass are compared letter by letter.

A block with all words of a length would not fit in one task. However, an edit falls in one half of
a word and leaves the other unchanged. An oversized block is therefore partitioned by each half,
then recursively by the halves of the remaining range, until the blocks are small. Every pair is
found exactly once, in the block whose remaining range contains its edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcurve.llm.batches import map_chunks
from wattcurve.llm.expressions import ascii_lower
from wattcurve.llm.hot_keys import skew_safe_join
from wattcurve.session import materialize, get_parallelism

# Body of a regex character class: ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"
MAX_SQUARED_DISTANCE = 2
# Letters are bucketed by code point modulo this value. Collisions can only add candidates.
_COUNTS = 32
_STRIPE_WORDS = 128
_STRIPE_LETTERS = 4096


def extract_words(documents: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return a row of ``doc_id`` and ``word`` for each run of letters, with A to Z lowercased.

    Null and empty texts produce no rows, and texts are never truncated. Duplicate rows produce
    duplicate words, null ids are preserved, and other columns are ignored.
    """
    words_df = documents.select(
        "doc_id", F.explode(F.split("text", f"[^{letters}]+")).alias("word")
    )
    return words_df.filter(F.col("word") != "").withColumn(
        "word", ascii_lower(F.col("word"))
    )


def vocabulary(
    occurrences: DataFrame, min_chars: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each ``word`` that meets the minimum length and frequency, with its count ``n``."""
    filtered_df = occurrences.filter(F.length("word") >= min_chars)
    return (
        filtered_df.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(
    words: DataFrame, min_ratio: float = 2, block_words: int = 1024
) -> DataFrame:
    """Map each ``word`` to its canonical spelling, based on its count ``n``.

    Words are neighbors if they differ by one inserted, deleted or replaced code point; ``n_near``
    counts a word's neighbors. Its ``form`` is the most frequent one, with ties broken by code point
    order, provided that its count ``form_n`` is at least ``min_ratio * n``; otherwise both are null.
    Its ``root`` is the end of the chain of forms, which may be the word itself.

    Counts of duplicate words are summed. Null and empty words and null counts are dropped, and
    words may be of any length. Other columns are ignored, and an empty input gives an empty
    result. ``block_words`` only bounds the size of the matrices a task multiplies at once.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or forms could circle."
        )
    valid_df = words.filter((F.col("word") != "") & (F.col("n") > 0))
    words = materialize(
        valid_df.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary"
    )

    def build_edge(word_col: str, neighbor_col: str, neighbor_count_col: str):
        sort_key = F.struct(
            (-F.col(neighbor_count_col)).alias("rarity"),
            F.col(neighbor_col).alias("word"),
        )
        return F.struct(F.col(word_col).alias("word"), sort_key.alias("near"))

    symmetric_edges = F.array(
        build_edge("word", "other", "other_n"), build_edge("other", "word", "n")
    )
    has_form = -F.col("best.rarity") >= min_ratio * F.col("n")
    forms_df = materialize(
        find_near_pairs(words, block_words)
        .select(F.inline(symmetric_edges))
        .unionByName(words, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.count("near").alias("n_near"),
            F.min("near").alias("best"),
        )
        .withColumn("form", F.when(has_form, F.col("best.word")))
        .withColumn("form_n", F.when(has_form, -F.col("best.rarity")))
        .drop("best"),
        "forms",
    )
    root = F.coalesce("root", "word").alias("root")
    resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return resolved_df.select("word", "form", root, "n", "n_near", "form_n")


def find_near_pairs(words: DataFrame, block_words: int = 1024) -> DataFrame:
    """Given distinct words, return each pair at edit distance one as word, n, other and other_n."""
    blocks_df = reduce(DataFrame.union, build_candidate_blocks(words, block_words))
    sorted_df = blocks_df.repartition(
        get_parallelism(words.sparkSession), "block"
    ).sortWithinPartitions("length", "block", F.length("word"))

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in _rebatch_by_block(batches):
            pairs = np.concatenate(
                [np.zeros((2, 0), int), *_find_pairs_in_blocks(rows)], axis=1
            )
            yield [
                rows[name].take(indices) for indices in pairs for name in ("word", "n")
            ]

    return map_chunks(
        sorted_df, emit_pairs, "word string, n long, other string, other_n long", "word"
    )


def build_candidate_blocks(words: DataFrame, block_words: int) -> Iterator[DataFrame]:
    """Yield DataFrames that assign each word to every ``block`` that may contain a neighbor.

    A block's shorter words have ``length`` letters, and all its words match outside the range from
    ``start`` to ``stop``. Once that is a single letter, only the alphabet bounds the block's size.
    """
    length = F.col("length")
    start = F.col("start")
    stop = F.col("stop")
    block_key = F.xxhash64(
        length, start, stop, F.left("word", start), F.right("word", length - stop)
    )
    boundaries = [start, F.shiftright(start + stop, 1), stop]
    halves = [
        F.struct(low.alias("start"), high.alias("stop"))
        for low, high in pairwise(boundaries)
    ]

    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    entries_df = words.select("word", "n", lengths).filter(length > 0)
    entries_df = entries_df.withColumns({"start": F.lit(0), "stop": length}).withColumn(
        "block", block_key
    )
    while True:
        sizes_df = entries_df.filter(stop - start > 1).groupBy("block").count()
        oversized_df = materialize(
            sizes_df.filter(F.col("count") > block_words), "crowded-blocks"
        )
        if oversized_df.isEmpty():
            yield entries_df
            return
        flagged_df = skew_safe_join(entries_df, oversized_df, ["block"], "word", "left")
        yield flagged_df.filter(F.col("count").isNull()).select(entries_df.columns)
        split_df = flagged_df.filter(F.col("count").isNotNull()).select(
            "word", "n", length, F.inline(F.array(*halves))
        )
        entries_df = materialize(
            split_df.withColumn("block", block_key), "halved-blocks"
        )


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that each batch holds complete blocks of a single ``length``."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        lengths = rows["length"].to_numpy()
        blocks = rows["block"].to_numpy()
        last_block_start = int(
            np.argmax((blocks == blocks[-1]) & (lengths == lengths[-1]))
        )
        boundaries = np.union1d(
            np.flatnonzero(np.diff(lengths, prepend=0)), [last_block_start]
        )
        yield from (rows[start:stop] for start, stop in pairwise(boundaries.tolist()))
        pending = rows[last_block_start:]
    if pending is not None:
        yield pending


def _find_pairs_in_blocks(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield row indices of neighbor pairs, given blocks of one length with shorter words first.

    Each stripe of rows is multiplied with all rows up to the end of its last block, so many small
    blocks share one matrix product, while a large block needs several.
    """
    length = rows["length"][0].as_py()
    blocks, start, stop = (rows[name].to_numpy() for name in ("block", "start", "stop"))
    is_longer = pc.utf8_length(rows["word"]).to_numpy() > length
    code_points = (
        np.array(rows["word"].to_pylist(), f"<U{length + 1}")
        .view("<u4")
        .reshape(len(rows), -1)
    )
    bins = code_points % _COUNTS + _COUNTS * np.arange(len(rows))[:, None]
    counts = np.bincount(bins.ravel(), minlength=_COUNTS * len(rows)).reshape(
        -1, _COUNTS
    )
    counts[~is_longer, 0] -= 1
    counts = counts.astype(np.float64)
    norms = (counts**2).sum(axis=1)

    shorter_indices = np.flatnonzero(~is_longer)
    stripe_size = np.clip(_STRIPE_LETTERS // length, 1, _STRIPE_WORDS)
    for offset in range(0, len(shorter_indices), stripe_size):
        stripe = shorter_indices[offset : offset + stripe_size]
        search_range = slice(
            stripe[0], np.searchsorted(blocks, blocks[stripe[-1]], "right")
        )
        distances = (
            norms[stripe, None]
            + norms[search_range]
            - 2 * counts[stripe] @ counts[search_range].T
        )
        left, right = np.nonzero(distances <= MAX_SQUARED_DISTANCE)
        pairs = np.stack([stripe[left], search_range.start + right])
        left, right = pairs = pairs[:, (pairs[0] < pairs[1]) & np.equal(*blocks[pairs])]
        edit_pos = _edit_positions(
            code_points[left, :-1], code_points[right], is_longer[right]
        )
        yield pairs[:, (start[left] <= edit_pos) & (edit_pos < stop[left])]


def _edit_positions(
    words: np.ndarray, other_words: np.ndarray, is_longer: np.ndarray
) -> np.ndarray:
    """Return each word's first mismatch index (last index if none), or -1 if not one edit apart."""
    is_mismatch = words != other_words[:, :-1]
    seen_mismatch = np.logical_or.accumulate(is_mismatch, axis=1)
    is_insertion = ~(seen_mismatch & (words != other_words[:, 1:])).any(axis=1)
    is_one_edit = np.where(is_longer, is_insertion, is_mismatch.sum(axis=1) == 1)
    return np.where(is_one_edit, (~seen_mismatch[:, :-1]).sum(axis=1), -1)


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer doubling."""
    pointers_df = forms_df.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hop_df = pointers_df.toDF("root", "onward")
        joined_df = materialize(
            skew_safe_join(pointers_df, next_hop_df, ["root"], "word", "left"), "roots"
        )
        pointers_df = joined_df.select(
            "word", F.coalesce("onward", "root").alias("root")
        )
        if joined_df.filter(F.col("onward").isNotNull()).isEmpty():
            return pointers_df
