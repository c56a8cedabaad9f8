"""Tests for randomised tree traversal, using synthetic inputs."""

import numpy as np
import pytest

from wattcurve.models.random_trees import TreeGrower, DataProfile, TreeTraversal
from wattcurve.settings import ForestSettings


@pytest.mark.parametrize("rows", [45, 300, 5_000])
def test_traversals_of_tree_subsets_compute_exact_split_stats_for_open_nodes(rows):
    inputs = np.random.default_rng(rows).random((rows, 14))
    scales = DataProfile.of(inputs, inputs[:, 0]).scales(5)
    bins = scales.bins(inputs)
    target = scales.in_steps(inputs[:, 0])
    grower, rows_by_node = (
        TreeGrower(range(5), scales, ForestSettings()),
        [np.arange(rows)] * 5,
    )
    traversals = TreeTraversal(bins, target, 1), TreeTraversal(bins, target, 4, first=1)

    while len(grower.points):
        expected = np.stack(
            [
                np.stack([np.ones(len(node_rows)), target[node_rows]])
                @ (bins[node_rows] <= split_points)[:, :15]
                for node_rows, split_points in zip(
                    rows_by_node, grower.points, strict=True
                )
            ],
            axis=1,
        )
        split_args = grower.routes, grower.points
        assert np.array_equal(
            np.hstack([traversal.tallies(*split_args) for traversal in traversals]),
            expected,
        )
        assert np.array_equal(
            TreeTraversal(bins, target, 5).tallies(*split_args), expected
        )

        grower.advance(expected)
        split_feature, last_left_bin, next_nodes = grower.routes[-1]
        rows_by_child = [
            node_rows[
                (bins[node_rows, split_feature[node]] > last_left_bin[node]) == side
            ]
            for node, node_rows in enumerate(rows_by_node)
            for side in (False, True)
        ]
        rows_by_node = [rows_by_child[side] for side in np.flatnonzero(next_nodes >= 0)]
