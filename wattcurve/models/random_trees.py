"""Extremely randomised regression trees (Geurts, Ernst and Wehenkel, 2006), built from aggregates.

A node's candidate splits are determined by the seed, its tree ID and its path, and the best one is
chosen from exact sums over its rows. The result is therefore independent of how trees or rows are
partitioned across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from wattcurve.functions.hashing import drawn
from wattcurve.models.matrices import (
    pack_bit_patterns,
    pad_to_whole_bytes,
    reuse_freed_memory,
    split_gain,
    tally,
    to_bins,
    pack_counts_and_weights,
)
from wattcurve.operators.features import MODEL_INPUTS
from wattcurve.settings import ForestSettings

# Split points are sampled from this many quantiles per feature, so a bin index fits in one byte.
_MAX_BIN_EDGES = 255
# Values are rounded up to this many bits before computing quantiles, to limit their cardinality.
_EDGE_BITS = 12
# Batch size in trees times rows; this keeps the working arrays in the CPU cache.
_CELLS_PER_BATCH = 65_536
# Split selection takes nearly as long for one tree as for this many, so it is batched.
_MIN_TREES_PER_GROUP = 8
# The features plus the first zero-padding column, which yields the totals for the whole node.
_TALLY_COLUMN_COUNT = len(MODEL_INPUTS) + 1
# Dropping finished rows copies the rest, so defer it until the active fraction falls below this.
_MIN_OPEN_SHARE = 0.7


class Trees(NamedTuple):
    """A tree ensemble stored as parallel arrays indexed by node.

    A row is routed to node ``left`` if its feature ``split_input`` is at most ``threshold``, and
    to node ``left + 1`` otherwise. A leaf points to itself.
    """

    roots: np.ndarray
    split_input: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def total(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of all trees' predictions for each row."""
        split_input = self.split_input.astype(np.intp)
        left = self.left.astype(np.intp)
        totals = []
        for batch in np.array_split(
            features, len(features) * len(self.roots) // _CELLS_PER_BATCH + 1
        ):
            row_offsets = np.arange(len(batch))[:, None] * batch.shape[1]
            nodes = np.tile(self.roots, (len(batch), 1))
            while np.isfinite(threshold := self.threshold.take(nodes)).any():
                goes_right = (
                    batch.take(row_offsets + split_input.take(nodes)) > threshold
                )
                nodes = left.take(nodes) + goes_right
            totals.append(self.value.take(nodes).sum(axis=1))
        return np.concatenate(totals)


class DataProfile(NamedTuple):
    """Dataset statistics required before training, mergeable across partitions."""

    value_counts: list[tuple[np.ndarray, np.ndarray]]
    rows: int
    lowest_target: float
    highest_target: float

    @classmethod
    def of(cls, features: np.ndarray, target: np.ndarray) -> DataProfile:
        mantissa, exponent = np.frexp(features.T)
        rounded = np.ldexp(np.ceil(mantissa * 2**_EDGE_BITS), exponent - _EDGE_BITS)
        counts = [np.unique(values, return_counts=True) for values in rounded]
        return cls(counts, len(target), target.min(), target.max())

    def merged(self, other: DataProfile) -> DataProfile:
        counts = []
        for histograms in zip(self.value_counts, other.value_counts):
            values, weights = map(np.concatenate, zip(*histograms))
            values, inverse_idx = np.unique(values, return_inverse=True)
            counts.append((values, np.bincount(inverse_idx, weights)))
        target_bounds = (*self[2:], *other[2:])
        return type(self)(
            counts, self.rows + other.rows, min(target_bounds), max(target_bounds)
        )

    def scales(self, trees: int) -> QuantizationScales:
        ranks = np.arange(_MAX_BIN_EDGES) * self.rows // _MAX_BIN_EDGES
        edges = [
            v[np.searchsorted(np.cumsum(n), ranks, "right")]
            for v, n in self.value_counts
        ]
        max_abs_sum = max(self.rows, trees) * max(
            -self.lowest_target, self.highest_target, 1.0
        )
        return QuantizationScales(
            np.array(edges), 2.0 ** (np.frexp(max_abs_sum)[1] - 52)
        )


class QuantizationScales(NamedTuple):
    """Per-feature bin edges and the quantization step that keeps target sums exact."""

    edges: np.ndarray
    step: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's bin indices, padded with zeros that fall left of every split point."""
        return pad_to_whole_bytes(
            np.pad(to_bins(features, self.edges).T, [(0, 0), (0, 1)])
        )

    def in_steps(self, values: np.ndarray) -> np.ndarray:
        return np.rint(values / self.step) * self.step


class LevelSplits(NamedTuple):
    """The split of each active node in a level and its two child indices (-1 for a leaf)."""

    split_input: np.ndarray
    last_left_bin: np.ndarray
    onward: np.ndarray


class TreeTraversal:
    """Routes a batch of rows through a range of a grower's trees, starting at index ``first``.

    Rows that reach a leaf are assigned to a sentinel node after the active nodes until there are
    enough of them to justify compacting the arrays.
    """

    def __init__(
        self, bins: np.ndarray, target: np.ndarray, trees: int, first: int = 0
    ) -> None:
        reuse_freed_memory()
        self._bins = bins
        self._weights = pack_counts_and_weights(target)
        if trees > 1:
            self._bins, self._weights = np.tile(bins, (trees, 1)), np.tile(
                self._weights, trees
            )
        self._node = np.arange(trees).repeat(len(target))
        self._depth = 0
        self._own = slice(first, first + trees)
        self._below: np.ndarray | None = None

    def tallies(self, levels: Sequence[LevelSplits], points: np.ndarray) -> np.ndarray:
        """Return the count and sum of targets left of the split point, per active node and feature."""
        for level in levels[self._depth :]:
            if self._own.stop:
                self._follow(level)
        self._depth, points = len(levels), points[self._own]
        if not (n_active := len(points)):
            return np.zeros((2, 0, _TALLY_COLUMN_COUNT))
        is_active = self._node < n_active
        if np.count_nonzero(is_active) < _MIN_OPEN_SHARE * len(is_active):
            active_idx = np.flatnonzero(is_active)
            self._node, self._bins, self._weights = (
                array.take(active_idx, axis=0)
                for array in (self._node, self._bins, self._weights)
            )
        self._below = pack_bit_patterns(
            self._bins <= points.take(self._node, axis=0, mode="clip")
        )
        return tally(
            self._below, _TALLY_COLUMN_COUNT, self._weights, self._node, n_active + 1
        )[:, :n_active]

    def _follow(self, level: LevelSplits) -> None:
        """Route rows to child nodes, reusing any cached comparisons since each split was a candidate."""
        split_input = level.split_input[self._own]
        last_left = level.last_left_bin[self._own]
        if self._below is None:
            flat_idx = split_input.take(self._node, mode="clip")
            flat_idx += np.arange(0, self._bins.size, self._bins.shape[1])
            goes_right = self._bins.take(flat_idx) > last_left.take(
                self._node, mode="clip"
            )
        else:
            split_columns = np.where(
                last_left < _MAX_BIN_EDGES, split_input, _TALLY_COLUMN_COUNT - 1
            )
            bitmasks = (1 << split_columns).astype(self._below.dtype)
            goes_right = self._below & bitmasks.take(self._node, mode="clip") == 0
        child_idx = level.onward[2 * self._own.start : 2 * self._own.stop]
        stop = child_idx.max() + 1
        n_active = np.count_nonzero(child_idx >= 0)
        self._own = slice(stop - n_active, stop)
        child_idx = np.append(
            np.where(child_idx < 0, n_active, child_idx - self._own.start), n_active
        )
        self._node += self._node
        self._node += goes_right
        self._node, self._below = child_idx.take(self._node, mode="clip"), None


class TreeGrower:
    """Grows a group of trees level by level from the statistics of candidate split ``points``."""

    def __init__(
        self,
        tree_ids: Sequence[int],
        scales: QuantizationScales,
        settings: ForestSettings,
    ) -> None:
        self.trees = len(tree_ids)
        self._scales = scales
        self._settings = settings
        self.routes: list[LevelSplits] = []
        self.gains = np.zeros(len(scales.edges))
        max_nodes = self.trees * (2 ** (settings.max_depth + 1) - 1)
        self._split_input = np.zeros(max_nodes, np.intp)
        self._threshold = np.full(max_nodes, np.inf)
        self._left, self._value, self._used = (
            np.arange(max_nodes),
            np.zeros(max_nodes),
            self.trees,
        )

        self._open = np.arange(self.trees)
        self._seeds = drawn(np.array([settings.seed], np.uint64), np.array(tree_ids))[0]
        # These arrays have shape (features, nodes), since NumPy is fastest along long rows.
        self._first = np.zeros((len(self.gains), self.trees), np.int16)
        self._stop = np.full_like(self._first, _MAX_BIN_EDGES)
        self._draw()

    def _draw(self) -> None:
        """Sample one candidate split point per active node and feature from its remaining range."""
        samples = (drawn(self._seeds, 2 + np.arange(len(self.gains))) >> 48).T.astype(
            np.int32, "C"
        )
        points = self._first + (samples * np.maximum(self._stop - self._first, 0) >> 16)
        self._drawn = np.minimum(points, _MAX_BIN_EDGES - 1).astype(np.int16)
        self.points = pad_to_whole_bytes(
            np.zeros((len(self._seeds), _TALLY_COLUMN_COUNT), np.uint8)
        )
        self.points[:, : len(self.gains)] = self._drawn.T

    def advance(self, stats: np.ndarray) -> None:
        """Split each active node at its best candidate; if none is valid, resample at the next level."""
        n_features = len(self.gains)
        min_leaf_rows = self._settings.min_leaf_rows
        candidate_stats = stats[..., :n_features].transpose(0, 2, 1)
        node_stats = stats[..., n_features]
        nodes = np.arange(len(self._open))
        points = self._drawn
        gains = split_gain(candidate_stats, node_stats, min_leaf_rows)
        best_feature = gains.argmax(axis=0)
        gain = gains[best_feature, nodes] * (self._settings.max_depth > 0)
        point = points[best_feature, nodes]
        is_split = gain > 0
        self.gains += np.bincount(best_feature, gain, n_features)

        split_idx = np.flatnonzero(is_split)
        children = self._open.repeat(2)
        parents = self._open[split_idx]
        left_children = self._used + 2 * np.arange(len(split_idx))
        children[2 * split_idx], children[2 * split_idx + 1] = (
            left_children,
            left_children + 1,
        )
        self._used += 2 * len(split_idx)
        self._split_input[parents], self._left[parents] = (
            best_feature[split_idx],
            left_children,
        )
        self._threshold[parents] = self._scales.edges[
            best_feature[split_idx], point[split_idx]
        ]
        left_stats = np.where(
            is_split, candidate_stats[:, best_feature, nodes], node_stats
        )
        child_stats = np.empty((2, len(children)))
        child_stats[:, 0::2], child_stats[:, 1::2] = left_stats, node_stats - left_stats
        counts, sums = child_stats
        nonempty_idx = np.flatnonzero(counts > 0)
        self._value[children[nonempty_idx]] = self._scales.in_steps(
            sums[nonempty_idx] / counts[nonempty_idx]
        )

        is_active = (counts >= 2 * min_leaf_rows) & (
            len(self.routes) + 1 < self._settings.max_depth
        )
        active_idx = np.flatnonzero(is_active)
        child_idx = np.full(len(children), -1)
        child_idx[active_idx] = np.arange(len(active_idx))
        self.routes.append(
            LevelSplits(
                best_feature,
                np.where(is_split, point, _MAX_BIN_EDGES).astype(np.uint8),
                child_idx,
            )
        )
        self._open, self._seeds = children[active_idx], drawn(
            self._seeds, np.arange(2)
        ).take(active_idx)

        # A point with too few rows on one side rules out all more extreme points for the subtree.
        start = self._first + (candidate_stats[0] < min_leaf_rows) * (
            points + 1 - self._first
        )
        stop = self._stop + (candidate_stats[0] > node_stats[0] - min_leaf_rows) * (
            points - self._stop
        )
        self._first, self._stop = start.take(active_idx >> 1, axis=1), stop.take(
            active_idx >> 1, axis=1
        )
        for side, bounds in enumerate((self._stop, self._first)):
            parent_idx = split_idx[is_active[2 * split_idx + side]]
            bounds[best_feature[parent_idx], child_idx[2 * parent_idx + side]] = (
                point[parent_idx] + side
            )
        self._draw()

    def result(self) -> Trees:
        columns = self._split_input, self._threshold, self._left, self._value
        return Trees(
            np.arange(self.trees), *(column[: self._used] for column in columns)
        )


def group_trees(
    tree_ids: Sequence[int], n_rows: int, min_group_size: int = 1
) -> list[Sequence[int]]:
    """Split the tree IDs into groups sized for efficient training on ``n_rows`` rows."""
    group_size = max(_CELLS_PER_BATCH // n_rows, min_group_size)
    return [
        tree_ids[start : start + group_size]
        for start in range(0, len(tree_ids), group_size)
    ]


def merge_tree_groups(growers: Iterable[TreeGrower]) -> tuple[Trees, np.ndarray]:
    """Merge trained groups and return the ensemble and the squared error reduction per feature."""
    groups, gains, offset = [], 0.0, 0
    for grower in growers:
        trees = grower.result()
        groups.append(
            trees._replace(roots=trees.roots + offset, left=trees.left + offset)
        )
        gains = gains + grower.gains
        offset = offset + len(trees.left)
    return Trees(*map(np.concatenate, zip(*groups))), gains


def grow(
    features: np.ndarray,
    target: np.ndarray,
    tree_ids: Sequence[int],
    settings: ForestSettings,
) -> tuple[Trees, np.ndarray]:
    """Train the trees with the given IDs on in-memory data; see :func:`merge_tree_groups`."""
    scales = DataProfile.of(features, target).scales(settings.trees)
    bins = scales.bins(features)
    target = scales.in_steps(target)
    weights = pack_counts_and_weights(target)
    batch_size = max(_CELLS_PER_BATCH // len(target), 1)

    def grow_group(group: Sequence[int]) -> TreeGrower:
        grower = TreeGrower(group, scales, settings)
        traversals = [
            TreeTraversal(bins, weights, len(group[i:][:batch_size]), i)
            for i in range(0, len(group), batch_size)
        ]
        while len(grower.points):
            stats = [
                traversal.tallies(grower.routes, grower.points).swapaxes(1, 2)
                for traversal in traversals
            ]
            grower.advance(np.concatenate(stats, axis=2).swapaxes(1, 2))
        return grower

    return merge_tree_groups(
        map(grow_group, group_trees(tree_ids, len(target), _MIN_TREES_PER_GROUP))
    )
