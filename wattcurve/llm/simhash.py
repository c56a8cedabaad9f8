"""Near-duplicate detection with SimHash, pruning candidate pairs with pivot distance tables.

By the triangle inequality, if two fingerprints are within Hamming distance ``max_bits``, their
distances to any reference fingerprint differ by at most ``max_bits``. Each fingerprint gets a row
of distances to many such pivots. A pair is pruned if its rows differ by more in any coordinate,
and the remaining candidates are verified against the fingerprints themselves.

The table for a whole corpus would not fit in one task, so distinct fingerprints are first bucketed
into cells such that every close pair shares one. Oversized cells are split into tiles of bounded
size. A cell that would need too many tiles is first subdivided by the bits in which its
fingerprints differ. Each task emits only enough edges to connect its matches, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.llm.batches import select_id_and_text, id_field, map_chunks
from wattcurve.llm.components import connected_components
from wattcurve.llm.corpus import DOCUMENT_KEY_COL, document_key
from wattcurve.llm.hot_keys import skew_safe_join
from wattcurve.session import materialize, get_parallelism

BITS = 64
SEED = 42
PIVOTS = 32
# Upper bound on the average number of unrelated fingerprints per cell.
_TARGET_CELL_SIZE = 32
# Limits replication: tiling copies a fingerprint once for each other slice of its cell.
_MAX_SLICES = 16


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    tile_rows: int = 2048,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_bits`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (see :func:`fingerprints`) and
    ``component_id``, the smallest id in its group. The groups are exact at any scale; ``tile_rows``
    only bounds how many rows a task compares at once.

    Null and empty texts have fingerprint zero and are matched like any other, and texts are never
    truncated. Duplicate rows get the same result. Null ids are skipped when labeling, so a group
    with only null ids has a null ``component_id``. Other columns are ignored, and an empty input
    gives an empty result.
    """
    return group_fingerprints(
        fingerprints(documents, shingle_words), max_bits, tile_rows
    )


def without_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id per group and all its columns.

    Null ids sort last. Different texts with the same id, or a null id, are separate documents, and
    a hash of the text breaks the tie. Duplicate rows are collapsed to one before the shuffle, so
    heavy duplication does not cause skew.
    """
    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), document_key())
    groups_df = find_near_duplicates(
        documents.select(sort_key.alias("doc_id"), "text"), shingle_words, max_bits
    )
    doc_key = F.col("doc_id")[DOCUMENT_KEY_COL]
    canonical_df = groups_df.filter(F.col("doc_id") == F.col("component_id")).select(
        _flatten_document_key(doc_key)
    )
    # Flat, non-nullable join keys let the join reuse the shuffle from dropDuplicates.
    return (
        documents.select(
            *_flatten_document_key(document_key()), F.struct("*").alias("row")
        )
        .dropDuplicates(canonical_df.columns)
        .join(canonical_df.distinct(), canonical_df.columns, "left_semi")
        .select("row.*")
    )


def _flatten_document_key(doc_key: Column) -> list[Column]:
    return [
        F.xxhash64(doc_key["doc_id"]).alias("id_hash"),
        doc_key["content"].alias("content"),
    ]


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` (any type) and its text's 64-bit SimHash ``fingerprint`` as a signed long.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes. A text shorter than a shingle is treated as one shingle.
    """

    def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            packed = b"".join(_fingerprint(text, shingle_words) for text in texts)
            yield [batch["doc_id"], np.frombuffer(packed, "<i8")]

    return map_chunks(
        select_id_and_text(documents),
        fingerprint_batches,
        f"{id_field(documents)}, fingerprint long",
    )


def group_fingerprints(
    df: DataFrame, max_bits: int = 4, tile_rows: int = 2048
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``."""
    df = materialize(df.select("doc_id", "fingerprint"), "fingerprints")
    distinct_df = df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct_df = materialize(distinct_df, "distinct-fingerprints")

    roots_df = connected_components(
        _build_edges(distinct_df.select("fingerprint"), max_bits, tile_rows)
    )
    members_df = distinct_df.join(
        roots_df, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    members_df = materialize(members_df, "fingerprint-groups")
    component_ids_df = members_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_df = skew_safe_join(
        members_df, component_ids_df, ["root"], "fingerprint"
    ).select("fingerprint", "component_id")
    return skew_safe_join(df, labeled_df, ["fingerprint"], "doc_id").select(
        *df.columns, "component_id"
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2).tobytes()


def cell_masks(max_bits: int, n_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_bits`` agree on at least one.

    The bits are split into blocks, and each mask omits ``max_bits`` blocks. More blocks give more
    masks with more bits each, which keeps the cells small as ``n_fingerprints`` grows.
    """
    for n_blocks in count(max_bits + 2):
        if n_fingerprints <= _TARGET_CELL_SIZE * 2 ** (
            BITS * (n_blocks - max_bits) / n_blocks
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(offset, BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, n_blocks - max_bits)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def assign_tiles(distinct_df: DataFrame, max_bits: int, tile_rows: int) -> DataFrame:
    """Assign each distinct ``fingerprint`` to every ``tile`` that may contain a close match."""
    masks = F.lit(cell_masks(max_bits, distinct_df.count())).cast("array<long>")
    cells_df = _assign_subcells(
        distinct_df.withColumns({"cell": F.lit(0), "masks": masks})
    )
    tile_dfs = []
    while True:
        oversized_df = materialize(
            _find_oversized_cells(cells_df, max_bits, tile_rows), "crowded-cells"
        )
        flagged_df = skew_safe_join(
            cells_df, oversized_df, ["cell"], "fingerprint", "left"
        )
        tile_dfs.append(_split_cells_into_tiles(flagged_df.filter(F.isnull("masks"))))
        if oversized_df.filter(F.isnotnull("masks")).isEmpty():
            return reduce(DataFrame.union, tile_dfs)
        cells_df = materialize(_assign_subcells(flagged_df), "finer-cells")


def _assign_subcells(df: DataFrame) -> DataFrame:
    """Assign each fingerprint to one subcell per mask, dropping rows without ``masks``."""
    subcell = F.xxhash64("cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    exploded_df = df.select("fingerprint", "cell", F.explode("masks").alias("mask"))
    return exploded_df.select("fingerprint", subcell.alias("cell"))


def _find_oversized_cells(
    cells_df: DataFrame, max_bits: int, tile_rows: int
) -> DataFrame:
    """Return cells larger than a tile, with their ``slices`` count and, if too high, new ``masks``.

    The bits that vary in a cell are distributed over ``max_bits + 1`` masks, so a close pair agrees
    on at least one. Fewer bits vary in each subcell, so repeated subdivision terminates.
    """
    varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    sizes_df = cells_df.groupBy("cell").agg(
        F.count("*").alias("rows"), varying_mask.alias("varying")
    )
    single_bits = F.lit(np.int64(1) << np.arange(BITS))
    varying_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(F.col("varying")) != 0
    )

    def build_mask(mask_index: int) -> Column:
        mask_bits = F.filter(
            varying_bits, lambda _, i: i % (max_bits + 1) == mask_index
        )
        return F.aggregate(
            mask_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    n_slices = F.ceil(2 * F.col("rows") / tile_rows)
    should_subdivide = (n_slices > _MAX_SLICES) & (F.bit_count("varying") > max_bits)
    masks = F.when(should_subdivide, F.array(*map(build_mask, range(max_bits + 1))))
    oversized_df = sizes_df.filter(F.col("rows") > tile_rows)
    return oversized_df.select("cell", n_slices.alias("slices"), masks.alias("masks"))


def _split_cells_into_tiles(cells_df: DataFrame) -> DataFrame:
    """Split each cell into one tile per pair of slices, or a single tile if ``slices`` is null."""
    slice_id = F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    other_slices = F.array_remove(F.sequence(F.lit(0), F.col("slices") - 1), slice_id)
    tiles = F.transform(
        other_slices,
        lambda other: F.xxhash64(
            "cell", F.least(slice_id, other), F.greatest(slice_id, other)
        ),
    )
    return cells_df.select(
        F.explode(F.coalesce(tiles, F.array("cell"))).alias("tile"), "fingerprint"
    )


def _build_edges(distinct_df: DataFrame, max_bits: int, tile_rows: int) -> DataFrame:
    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, values in _rebatch_by_tile(batches):
            roots = np.arange(len(values))
            for left, right in find_close_pairs(
                tiles, values.view(np.uint64), max_bits
            ):
                roots = _union_components(roots, left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(values)))
            yield pa.record_batch(
                {"left": values[non_roots], "right": values[roots[non_roots]]}
            )

    return (
        assign_tiles(distinct_df, max_bits, tile_rows)
        .repartition(get_parallelism(distinct_df.sparkSession), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(emit_edges, "left long, right long")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into (tile, fingerprint) arrays so that no tile spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        yield rows[:, :last_tile_start]
        pending = rows[:, last_tile_start:]
    yield pending


def pivot_distances(values: np.ndarray) -> np.ndarray:
    """Return one row per unsigned fingerprint with its Hamming distances to the fixed pivots."""
    pivots = np.random.default_rng(SEED).integers(2**BITS, size=PIVOTS, dtype=np.uint64)
    return np.bitwise_count(values[:, None] ^ pivots).astype(np.int8)


def find_close_pairs(
    tiles: np.ndarray, values: np.ndarray, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, the indices of all pairs that share a tile and are within ``max_bits``.

    Rows are scanned in order of distance to the first pivot, so pairs that it rules out are
    never generated.
    """
    table = pivot_distances(values)
    order = np.lexsort((table[:, 0], tiles))
    tiles = tiles[order]
    values = values[order]
    table = table[order]
    left = np.arange(len(order))
    for offset in count(1):
        left = left[left + offset < len(order)]
        in_range = table[left + offset, 0] - table[left, 0] <= max_bits
        left = left[in_range & (tiles[left + offset] == tiles[left])]
        if not len(left):
            return
        candidates = left[
            np.abs(table[left + offset] - table[left]).max(axis=1) <= max_bits
        ]
        distances = np.bitwise_count(values[candidates] ^ values[candidates + offset])
        matches = candidates[distances <= max_bits]
        yield order[matches], order[matches + offset]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of the given pairs (union-find) and return the root of each index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    return roots
