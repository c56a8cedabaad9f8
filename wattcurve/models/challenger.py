"""A random forest over all zones, as a Spark ML pipeline that is saved and loaded as one unit.

The pipeline assembles the feature vector and clips its predictions, so callers only need to supply
feature rows. Scoring runs in the JVM on each partition, with no shuffle and no Python worker.

For large training sets, :mod:`bagging` trains the trees, using the same algorithm but its own
random sampling.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcurve.models import bagging, blocks, ml_export
from wattcurve.names import PREDICTION, TARGET, ZONE
from wattcurve.operators.features import FEATURE_KEY, MODEL_INPUTS
from wattcurve.operators.metrics import mae, miss
from wattcurve.settings import ForestSettings
from wattcurve.sources.tables import require_columns

CURRENT = "current_pred"
CHALLENGER = "challenger_pred"
_VECTOR, _TREE_MEAN = "input_vector", "tree_mean"
# Histogram memory per task and pass. Spark's default of 256 MB causes heavy garbage collection.
_HISTOGRAM_MB = 48
# Row count above which bagging is preferred to Spark ML's trainer.
MAX_ML_ROWS = 131_072
# Bagging allocates a histogram for every possible node, which does not scale to deeper trees.
_BAGGED_DEPTHS = range(1, 11)


def fit(train: DataFrame, settings: ForestSettings) -> PipelineModel | None:
    """Fit the pipeline, independently of input row order. Return None if ``train`` is empty."""
    row_count, min_target, max_target = train.agg(
        F.count("*"), F.min(TARGET), F.max(TARGET)
    ).first()
    if not row_count:
        return None
    assembler = VectorAssembler(inputCols=MODEL_INPUTS, outputCol=_VECTOR)
    regressor = RandomForestRegressor(
        featuresCol=_VECTOR,
        labelCol=TARGET,
        predictionCol=_TREE_MEAN,
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy="all",
        seed=settings.seed,
        maxMemoryInMB=_HISTOGRAM_MB,
        cacheNodeIds=True,
    )
    # Clip to the target range: with very few rows, a tree may get an empty sample and predict 0.
    clip_expr = f"least(greatest({_TREE_MEAN}, {min_target!r}D), {max_target!r}D)"
    output_sql = f"SELECT *, {clip_expr} AS {PREDICTION}, {row_count}L AS train_rows FROM __THIS__"

    if row_count > MAX_ML_ROWS and settings.max_depth in _BAGGED_DEPTHS:
        forest = ml_export.build_forest_model(
            train.sparkSession, bagging.grow(train, settings), regressor
        )
        return PipelineModel([assembler, forest, SQLTransformer(statement=output_sql)])
    num_tasks = blocks.choose_task_count(
        train.sparkSession, row_count, blocks.MAX_TASK_ROWS
    )
    partitioned_df = train.repartition(num_tasks, *FEATURE_KEY).sortWithinPartitions(
        FEATURE_KEY
    )
    return Pipeline(
        stages=[assembler, regressor, SQLTransformer(statement=output_sql)]
    ).fit(partitioned_df)


def _sort_by_first_leaf(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Sort the rows within each partition by their leaf in the first tree.

    A forest is far larger than the CPU cache. Rows that share a leaf in one tree follow similar
    paths through the others, so this order improves cache locality.
    """
    assembler, forest, _ = model.stages
    # ``forest.trees`` would wrap every tree, costing dozens of JVM calls each.
    first_tree = DecisionTreeRegressionModel(forest._java_obj.trees()[0])
    param_map = {first_tree.featuresCol: _VECTOR, first_tree.predictionCol: _TREE_MEAN}
    leaf_values_df = first_tree.transform(assembler.transform(rows), param_map).drop(
        _VECTOR
    )
    return leaf_values_df.sortWithinPartitions(_TREE_MEAN).drop(_TREE_MEAN)


def predict(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Add ``y_pred`` and the model's ``train_rows``. Return no rows if ``model`` is None."""
    if model is None:
        null_cols = {
            PREDICTION: F.lit(None).cast("double"),
            "train_rows": F.lit(None).cast("bigint"),
        }
        return rows.limit(0).withColumns(null_cols)
    require_columns(rows, model.stages[0].getInputCols(), "The table to score")
    return model.transform(_sort_by_first_leaf(model, rows)).drop(_VECTOR, _TREE_MEAN)


def recommendations(forecasts: DataFrame, min_gain: float) -> DataFrame:
    """Compare MAE per zone, flagging where the challenger's is lower by more than ``min_gain``."""
    metrics_df = forecasts.groupBy(ZONE).agg(
        F.count("*").alias("n_samples"),
        mae(miss(CURRENT)).alias("current_mae"),
        mae(miss(CHALLENGER)).alias("challenger_mae"),
    )
    mae_gain = F.col("current_mae") - F.col("challenger_mae")
    return metrics_df.withColumns(
        {"mae_gain": mae_gain, "replace_model": mae_gain > min_gain}
    )
