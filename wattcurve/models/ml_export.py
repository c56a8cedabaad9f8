"""Export trained trees as a Spark ML model that any Spark program can load and score in the JVM.

Spark ML has no public API for building a model from existing trees, so they are written in its
persistence format and loaded back. The variance within a node is unknown and is stored as NaN.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession

from wattcurve.models.bagging import Node
from wattcurve.operators.features import MODEL_INPUTS
from wattcurve.session import new_shared_path
from wattcurve.sources.tables import create_small_dataframe

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """
    treeID int, nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
        gain double, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
    >"""


def _node_records(root: Node) -> Iterator[tuple]:
    """Yield a record for each node of the tree, assigning IDs in breadth-first order."""
    nodes = [root]
    for node_id, (row_count, mean, feature_index, threshold, children) in enumerate(
        nodes
    ):
        common_fields = (
            node_id,
            mean,
            math.nan,
            [float(row_count), row_count * mean, math.nan],
            row_count,
        )
        if children:
            gain = (
                sum(child.rows * (child.mean - mean) ** 2 for child in children)
                / row_count
            )
            yield *common_fields, gain, len(nodes), len(nodes) + 1, (
                feature_index,
                [threshold],
                -1,
            )
            nodes.extend(children)
        else:
            yield *common_fields, -1.0, -1, -1, (-1, [], -1)


def build_forest_model(
    spark: SparkSession, roots: Sequence[Node], estimator: RandomForestRegressor
) -> RandomForestRegressionModel:
    """Build a model from the given trees, using the columns and parameters of ``estimator``."""

    def build_metadata(class_name: str, params: dict, **extra_fields) -> str:
        header = {"uid": estimator.uid, "timestamp": 0, "sparkVersion": spark.version}
        model_fields = {
            "paramMap": params,
            "defaultParamMap": {},
            "numFeatures": len(MODEL_INPUTS),
        }
        model_class = {"class": f"org.apache.spark.ml.regression.{class_name}"}
        return json.dumps(model_class | header | model_fields | extra_fields)

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    forest_metadata = build_metadata(
        "RandomForestRegressionModel", params, numTrees=len(roots)
    )
    trees = [
        (tree_id, build_metadata("DecisionTreeRegressionModel", {}), 1.0)
        for tree_id in range(len(roots))
    ]
    nodes = (
        (tree_id, record)
        for tree_id, root in enumerate(roots)
        for record in _node_records(root)
    )

    path = new_shared_path(spark, "grown-forest")
    create_small_dataframe(spark, [(forest_metadata,)], "value string").coalesce(
        1
    ).write.text(f"{path}/metadata")
    create_small_dataframe(spark, trees, _TREES_SCHEMA).write.parquet(
        f"{path}/treesMetadata"
    )
    create_small_dataframe(spark, nodes, _NODES_SCHEMA).write.parquet(f"{path}/data")
    return RandomForestRegressionModel.load(path)
