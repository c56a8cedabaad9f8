"""A random forest (Breiman, 2001) for datasets too large for Spark ML's implementation.

Spark ML stores each row's bootstrap count and node for every tree, and aggregates every row for
every tree at every level. Here the bootstrap count is derived from the row's hashed key, so a row
takes 30 bytes regardless of the number of trees, and only the smaller of two sibling nodes is
aggregated. On large datasets trees mostly choose the same splits, so a node's rows are selected
and read once for all trees that share it.

Rows are partitioned across tasks, and each pass grows all trees by one level. Histograms are
reduced by tree on the executors, so only the chosen splits are collected to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from operator import add, itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcurve.models import binned, blocks
from wattcurve.models.binned import BINS, Block, Level, in_steps
from wattcurve.models.matrices import reuse_freed_memory, pack_counts_and_weights
from wattcurve.names import SPLIT, TRAIN
from wattcurve.operators.features import MODEL_INPUTS
from wattcurve.settings import ForestSettings

# Every task shuffles one histogram per tree, so partitions are large: 60 MB of binned rows.
_MAX_TASK_ROWS = 2_000_000
# Aggregate a node in chunks of this many rows, so that they fit in the CPU cache.
_CACHED_ROWS = 8_192
# Minimum tree count, and rows times trees, at which sorting rows by bin pays off.
_MANY_TREES, _MANY_DRAWS = 16, 80_000
_ALL_INPUTS = np.arange(len(MODEL_INPUTS))
# Map 16 random bits to a row's bootstrap count, which is Poisson distributed with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

# Maps tree ID to node ID for a subset of the trees.
_Nodes = dict[int, int]


class Node(NamedTuple):
    """A node's bootstrap row count and mean target. Values <= ``threshold`` go to the first child."""

    rows: int
    mean: float
    split_input: int = -1
    threshold: float = math.nan
    children: tuple[Node, ...] = ()


class _Tree(NamedTuple):
    """A partially grown tree: its levels, and each leaf's bootstrap row count and target sum."""

    multiplier: np.uint64
    counted: np.ndarray
    levels: tuple[Level, ...] = ()
    rows: np.ndarray | None = None
    sums: np.ndarray | None = None

    @classmethod
    def drawn(cls, tree_id: int, seed: int) -> _Tree:
        rng = np.random.default_rng([seed, tree_id])
        return cls(
            rng.integers(2**64, dtype=np.uint64) | np.uint64(1), np.ones(1, bool)
        )

    def node(
        self, binned_rows: binned.BinnedRows, depth: int = 0, node_id: int = 0
    ) -> Node:
        row_count, target_sum = (
            array.reshape(2**depth, -1)[node_id].sum()
            for array in (self.rows, self.sums)
        )
        stats = int(row_count), float(binned_rows.base + target_sum / max(row_count, 1))
        if depth == len(self.levels) or self.levels[depth].last_left[node_id] == BINS:
            return Node(*stats)
        split_input, last_left = (int(array[node_id]) for array in self.levels[depth])
        children = tuple(
            self.node(binned_rows, depth + 1, 2 * node_id + side) for side in (0, 1)
        )
        return Node(
            *stats,
            split_input,
            float(binned_rows.edges[split_input][last_left]),
            children,
        )


def _route_to_counted_nodes(
    trees: dict[int, _Tree],
    bins: np.ndarray,
    row_indices: np.ndarray,
    nodes: _Nodes,
    depth: int = 0,
) -> Iterator[tuple[np.ndarray, _Nodes]]:
    """Yield the ``counted`` descendants of ``nodes`` with their rows, grouped by split path."""
    children_by_split = defaultdict(dict)
    for tree_id, node_id in nodes.items():
        levels = trees[tree_id].levels
        counted = trees[tree_id].counted
        if depth == len(levels):
            yield row_indices, nodes
            return
        split_input, last_left = levels[depth]
        for child_id in (2 * node_id, 2 * node_id + 1):
            if depth + 1 < len(levels) or counted[child_id]:
                children_by_split[
                    split_input[node_id], last_left[node_id], child_id % 2
                ][tree_id] = child_id
    for (split_input, last_left, is_right), children in children_by_split.items():
        feature_bins = bins[split_input].take(row_indices)
        if len(
            child_rows := row_indices.compress(
                feature_bins > last_left if is_right else feature_bins <= last_left
            )
        ):
            yield from _route_to_counted_nodes(
                trees, bins, child_rows, children, depth + 1
            )


def _node_histograms(block: Block, multipliers: Iterable[np.uint64]) -> np.ndarray:
    """Compute bootstrap-weighted sums per tree, feature and bin, given each tree's hash multiplier.

    With enough trees and rows, a single matrix product aggregates a bin for all trees.
    """
    bins, target, hashes = block
    counts = np.array(
        [
            _POISSON_LOOKUP.take((hashes * multiplier >> 48).view(np.int64))
            for multiplier in multipliers
        ]
    )
    row_stats = pack_counts_and_weights(in_steps(target))
    sums = np.zeros((len(bins), BINS, len(counts)), complex)
    if len(counts) < _MANY_TREES or counts.size < _MANY_DRAWS:
        bin_indices = bins.astype(np.intp)
        for tree_index, weights in enumerate(counts * row_stats):
            for histogram, feature_bins in zip(sums[..., tree_index], bin_indices):
                np.add.at(histogram, feature_bins, weights)
    else:
        counts = np.ascontiguousarray(counts.T)
        row_stats = row_stats[:, None].view(float)
        for histogram, feature_bins in zip(sums[..., None].view(float), bins):
            order = feature_bins.argsort(kind="stable")
            ends = np.bincount(feature_bins).cumsum().tolist()
            sorted_counts = counts.take(order, axis=0)
            weights = row_stats.take(order, axis=0)
            for bin_sums, start, stop in zip(histogram, [0, *ends], ends):
                if start < stop:
                    np.dot(
                        sorted_counts[start:stop].astype(float).T,
                        weights[start:stop],
                        out=bin_sums,
                    )
    return sums.transpose(2, 0, 1)


def _task_histograms(trees: dict[int, _Tree], own: Iterable[Block]) -> Iterator[tuple]:
    if not (block := [np.concatenate(arrays, axis=-1) for arrays in zip(*own)]):
        return
    reuse_freed_memory()
    bins, roots = block[0], dict.fromkeys(trees, 0)
    sums = {
        tree_id: np.zeros((len(bins), tree.counted.sum(), BINS), complex)
        for tree_id, tree in trees.items()
    }
    for row_indices, nodes in _route_to_counted_nodes(
        trees, bins, np.arange(bins.shape[1]), roots
    ):
        multipliers = [trees[tree_id].multiplier for tree_id in nodes]
        for chunk in np.array_split(
            row_indices, math.ceil(len(row_indices) / _CACHED_ROWS)
        ):
            histograms = _node_histograms(
                [array.take(chunk, axis=-1) for array in block], multipliers
            )
            for (tree_id, node_id), histogram in zip(nodes.items(), histograms):
                sums[tree_id][:, node_id // 2] += histogram
    yield from sums.items()


def _with_siblings(trees: dict[int, _Tree], entry: tuple) -> tuple[int, np.ndarray]:
    tree_id, (child_histograms, parent_histograms) = entry
    return tree_id, binned.with_siblings(
        child_histograms, parent_histograms, trees[tree_id].counted
    )


def _grow_level(
    trees: dict[int, _Tree], min_leaf_rows: int, entry: tuple
) -> tuple[int, _Tree]:
    tree_id, histogram = entry
    level, counted, row_counts, sums = binned.best_splits(
        histogram, _ALL_INPUTS, min_leaf_rows
    )
    tree = trees[tree_id]
    return tree_id, _Tree(
        tree.multiplier, counted, (*tree.levels, level), row_counts, sums
    )


def grow(train_df: DataFrame, settings: ForestSettings) -> list[Node]:
    """Train the forest and return each tree's root. The result does not depend on partitioning.

    Requires at least one row and a ``max_depth`` of at least 1.
    """
    binned_rows = binned.bin_rows(train_df.withColumn(SPLIT, F.lit(TRAIN)), TRAIN)
    num_partitions = blocks.choose_task_count(
        train_df.sparkSession, binned_rows.row_count, _MAX_TASK_ROWS
    )
    trees = {
        tree_id: _Tree.drawn(tree_id, settings.seed)
        for tree_id in range(settings.trees)
    }
    train_rdd = (
        binned_rows.pairs(num_partitions)
        .map(itemgetter(0))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    level_rdds = []
    try:
        for _ in range(settings.max_depth):
            histograms = train_rdd.mapPartitions(
                partial(_task_histograms, trees)
            ).reduceByKey(add, num_partitions)
            if level_rdds:
                with_parents = histograms.join(level_rdds[-1], num_partitions)
                histograms = with_parents.map(
                    partial(_with_siblings, trees), preservesPartitioning=True
                )
            level_rdds.append(histograms.persist(StorageLevel.MEMORY_AND_DISK))
            trees = histograms.map(
                partial(_grow_level, trees, settings.min_leaf_rows)
            ).collectAsMap()
    finally:
        for cached_rdd in (train_rdd, *level_rdds):
            cached_rdd.unpersist()
    return [trees[tree_id].node(binned_rows) for tree_id in range(settings.trees)]
