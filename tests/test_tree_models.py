"""Tests for the tree models, using synthetic data with a known feature-target relationship."""

import sys
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from wattcurve.models import blocks, forest, random_trees
from wattcurve.models.forest import (
    Forest,
    ZoneSizes,
    fit_forest,
    fit_per_fold,
    fit_pooled,
)
from wattcurve.operators.features import MODEL_INPUTS
from wattcurve.settings import ForestSettings
from wattcurve.sources.tables import MissingColumnsError, create_small_dataframe
from wattcurve.sources.workspace import Workspace

STAMP = "delivery_start_utc"
SMALL_FOREST = ForestSettings(trees=30, max_depth=6)


def make_market_data(
    zone_id: int = 1, hours: int = 3_000, noise_std: float = 1.0
) -> pd.DataFrame:
    """Generate prices driven by residual load and the weekend flag; other features are noise."""
    rng = np.random.default_rng(zone_id)
    pdf = pd.DataFrame(
        rng.normal(size=(hours, len(MODEL_INPUTS))), columns=MODEL_INPUTS
    )
    pdf["is_weekend"], pdf["month_sin"] = (pdf.is_weekend > 0.5).astype(float), 0.5
    price = 50 + 20 * pdf.residual_load_mw - 15 * pdf.is_weekend
    return pdf.assign(
        zone_id=zone_id,
        target=price + rng.normal(0, noise_std, hours),
        split=np.resize(["train", "train", "validation", "holdout"], hours),
        **{STAMP: pd.date_range("2024-01-01", periods=hours, freq="h").astype(str)},
    )


def to_spark_df(spark, *pdfs: pd.DataFrame):
    df = spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(pdfs), preserve_index=False)
    )
    return df.withColumn(STAMP, df[STAMP].cast("timestamp_ntz"))


def collect_forecasts(model: Forest, df) -> pd.DataFrame:
    scored_df = model.predict(
        df.where("split = 'holdout'"), ["zone_id", STAMP, "target"]
    )
    return scored_df.toPandas().sort_values(["zone_id", STAMP], ignore_index=True)


def train_rows(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    train_pdf = pdf[pdf.split == "train"]
    return train_pdf[MODEL_INPUTS].to_numpy(), train_pdf.target.to_numpy()


@pytest.fixture
def tasks_per_pass(monkeypatch) -> list[int]:
    partition_counts = []
    original_summed = blocks.summed

    def summed_spy(rdd, sum_fn):
        partition_counts.append(rdd.getNumPartitions())
        return original_summed(rdd, sum_fn)

    monkeypatch.setattr(blocks, "summed", summed_spy)
    return partition_counts


@pytest.mark.parametrize("count", [1, 39, 40, 700])
def test_trees_respect_size_limits_and_report_correct_gains(count):
    inputs, target = (array[:count].copy() for array in train_rows(make_market_data()))
    inputs[0, 7] = 1e300
    trees, gains = random_trees.grow(inputs, target, range(130), SMALL_FOREST)
    expected_totals = np.zeros(count)
    expected_gains = np.zeros(len(MODEL_INPUTS))

    def visit(node: int, row_indices: np.ndarray, depth: int) -> float:
        assert depth <= SMALL_FOREST.max_depth
        assert depth == 0 or len(row_indices) >= SMALL_FOREST.min_leaf_rows
        error = target[row_indices].var() * len(row_indices)
        if trees.left[node] == node:
            expected_totals[row_indices] += target[row_indices].mean()
            return error
        left_mask = (
            inputs[row_indices, trees.split_input[node]] <= trees.threshold[node]
        )
        left_error = visit(trees.left[node], row_indices[left_mask], depth + 1)
        right_error = visit(trees.left[node] + 1, row_indices[~left_mask], depth + 1)
        expected_gains[trees.split_input[node]] += error - left_error - right_error
        return error

    for root in trees.roots:
        visit(root, np.arange(count), 0)
    assert len(trees.roots) == 130
    assert trees.total(inputs) == pytest.approx(expected_totals)
    assert gains == pytest.approx(expected_gains)


def test_zone_forecasts_depend_only_on_own_training_rows(spark, tmp_path):
    single_zone_df = to_spark_df(spark, make_market_data(1))
    holdout_only_pdf = make_market_data(3).assign(split="holdout")
    multi_zone_df = to_spark_df(
        spark, make_market_data(2), make_market_data(1)[::-1], holdout_only_pdf
    ).repartition(5)
    expected = collect_forecasts(
        fit_forest(single_zone_df.where("split = 'train'"), SMALL_FOREST),
        single_zone_df,
    )

    parts_df = fit_forest(multi_zone_df.where("split = 'train'"), SMALL_FOREST).parts
    actual = collect_forecasts(
        Forest(Workspace(spark, tmp_path).save("model", parts_df)), multi_zone_df
    )

    assert set(actual.zone_id) == {1, 2}
    pd.testing.assert_frame_equal(
        actual[actual.zone_id == 1], expected, check_exact=True
    )


@pytest.mark.parametrize(
    ("module", "limits", "parts"),
    [
        (forest, {"ROWS_PER_PART": 450}, 7 + 1),
        (blocks, {"MAX_TASK_ROWS": 1_000, "BLOCK_ROWS": 400}, 1 + 1),
    ],
    ids=["trees divided", "rows divided"],
)
def test_distributed_fit_matches_single_task_forecasts_exactly(
    spark, monkeypatch, module, limits, parts
):
    df = to_spark_df(
        spark, make_market_data(hours=6_000), make_market_data(2, hours=400)
    )
    train_df = df.where("split = 'train'")
    monkeypatch.setattr(forest, "ROWS_PER_PART", 10_000)
    expected = collect_forecasts(fit_forest(train_df, SMALL_FOREST), df)

    for name, limit in limits.items():
        monkeypatch.setattr(module, name, limit)
    model = fit_forest(train_df, SMALL_FOREST)

    assert model.parts.count() == parts
    pd.testing.assert_frame_equal(
        collect_forecasts(model, df), expected, check_exact=True
    )
    large_zone_pdf = expected[expected.zone_id == 1]
    assert (len(large_zone_pdf), set(large_zone_pdf.train_rows)) == (1_500, {3_000})
    assert (large_zone_pdf.target - large_zone_pdf.y_pred).abs().mean() < 2.5


def test_large_zone_model_parts_are_trained_in_separate_tasks(spark, monkeypatch):
    monkeypatch.setattr(forest, "ROWS_PER_PART", 100)
    parts_df = fit_forest(
        to_spark_df(spark, make_market_data(hours=1_000)), SMALL_FOREST
    ).parts
    partition_ids = [
        partition_id
        for [partition_id] in parts_df.selectExpr("spark_partition_id()").collect()
    ]
    assert len(set(partition_ids)) == len(partition_ids) == forest.MAX_PARTS


@pytest.mark.parametrize(
    "max_task_rows", [10_000, 500], ids=["trees divided", "rows divided"]
)
def test_each_fold_is_trained_on_rows_before_fold_start(
    spark, monkeypatch, max_task_rows
):
    df = to_spark_df(spark, make_market_data(hours=800), make_market_data(2, hours=300))
    key_columns = ["zone_id", STAMP]
    fold_starts = [date(2024, 1, day) for day in (1, 10, 20)]
    expected = {
        (*row, day)
        for day in fold_starts[1:]
        for row in fit_forest(df.where(f"{STAMP} < '{day}'"), SMALL_FOREST)
        .predict(df, key_columns)
        .collect()
    }

    monkeypatch.setattr(blocks, "MAX_TASK_ROWS", max_task_rows)
    folds_df = create_small_dataframe(
        spark,
        [(1, fold_starts), (2, fold_starts)],
        "zone_id bigint, fold_starts array<date>",
    )
    model = fit_per_fold(df, SMALL_FOREST, ZoneSizes.of(df, folds=folds_df))
    per_fold_df = df.join(folds_df, "zone_id").selectExpr(
        "*", "explode(fold_starts) AS fold_start"
    )
    actual_df = model.predict(per_fold_df, [*key_columns, "fold_start"])
    assert (
        set(
            actual_df.select(
                *key_columns, "y_pred", "train_rows", "fold_start"
            ).collect()
        )
        == expected
    )
    assert (
        model.parts._jdf.queryExecution().optimizedPlan().toString().count("explode")
        == 1
    )


def test_pooled_model_matches_fitting_all_rows_as_one_zone(spark, tasks_per_pass):
    df = to_spark_df(spark, make_market_data(1), make_market_data(2))
    scored_df = df.withColumn(
        "pooled", fit_pooled(df.where("split = 'train'"), SMALL_FOREST)
    )
    assert min(tasks_per_pass) > 1
    assert "Exchange" not in scored_df._jdf.queryExecution().executedPlan().toString()

    single_zone_df = scored_df.replace(2, 1, "zone_id")
    comparison_df = fit_forest(
        single_zone_df.where("split = 'train'"), SMALL_FOREST
    ).predict(single_zone_df, ["pooled"])
    assert comparison_df.where("pooled = y_pred").count() == 6_000


def test_feature_importance_ranks_predictive_features_first(spark):
    train_df = to_spark_df(
        spark, make_market_data(1), make_market_data(2, hours=10)
    ).where("split = 'train'")
    importances = (
        fit_forest(train_df, SMALL_FOREST)
        .importances()
        .toPandas()
        .sort_values("importance_rank")
    )
    assert importances.feature.tolist()[:2] == ["residual_load_mw", "is_weekend"]
    assert importances.iloc[-1].tolist() == ["month_sin", 0.0, 14, 1_506]
    assert importances.importance.sum() == pytest.approx(1)


def test_predict_error_names_missing_feature_column(spark):
    df = to_spark_df(spark, make_market_data(hours=10))
    with pytest.raises(MissingColumnsError, match="hour_cos"):
        fit_forest(df, SMALL_FOREST).predict(df.drop("hour_cos"), ["zone_id"])


def fake_iterative_fit(cached_blocks, on_step=lambda step: None) -> list[int]:
    """Simulate a fit with twelve iterations, each summing the values and then doubling them."""
    totals = []
    for step in range(12):
        totals += cached_blocks.summed(lambda value: on_step(step) or [value])
        cached_blocks.change(lambda value: 2 * value)
    return totals


def test_evicted_blocks_are_recomputed_with_all_updates(spark, monkeypatch):
    def evict_then_change(*args, original_change=blocks.CachedBlocks.change):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        original_change(*args)

    monkeypatch.setattr(blocks, "_COPIES_PER_CHECKPOINT", 3)
    monkeypatch.setattr(blocks.CachedBlocks, "change", evict_then_change)
    with blocks.CachedBlocks(
        spark.sparkContext.parallelize([1, 2], 2)
    ) as cached_blocks:
        assert fake_iterative_fit(cached_blocks) == [3 * 2**step for step in range(12)]


def test_zone_with_more_folds_is_split_across_more_tasks(spark):
    df = to_spark_df(
        spark, make_market_data(hours=2_000), make_market_data(2, hours=2_000)
    )
    fold_starts = [date(2024, 2, day) for day in (1, 10, 20)]
    schema = "zone_id bigint, fold_starts array<date>"
    sizes = ZoneSizes.of(
        df,
        folds=create_small_dataframe(
            spark, [(1, fold_starts), (2, fold_starts[:1])], schema
        ),
    )
    parts_df = fit_per_fold(df, SMALL_FOREST, sizes).parts.select("zone_id", "part")
    assert set(parts_df.collect()) == {(1, 0), (1, 1), (1, 2), (2, 0)}
