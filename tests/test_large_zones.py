"""Tests for training trees on a large zone, using synthetic data."""

import numpy as np

from wattcurve.models import random_trees
from wattcurve.settings import ForestSettings


def test_large_zone_batches_split_search_and_matches_individual_trees(monkeypatch):
    features = np.random.default_rng(0).random((40_000, 14))
    settings = ForestSettings()
    individual_trees = [
        random_trees.grow(features, features[:, 0], [tree_id], settings)[0]
        for tree_id in range(8)
    ]

    steps = []
    original_advance = random_trees.TreeGrower.advance
    monkeypatch.setattr(
        random_trees.TreeGrower,
        "advance",
        lambda *args: steps.append(original_advance(*args)),
    )
    batched_trees, _ = random_trees.grow(features, features[:, 0], range(8), settings)

    assert len(steps) == settings.max_depth
    assert np.array_equal(
        batched_trees.total(features),
        sum(tree.total(features) for tree in individual_trees),
    )
