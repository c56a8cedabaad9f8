"""Tests for the challenger model's saved Spark ML pipeline and promotion recommendation."""

import re
from functools import partial

import pytest
from pyspark.ml import PipelineModel

from tests.helpers import load_usable_rows
from tests.test_tree_models import STAMP, to_spark_df, make_market_data
from wattcurve.models import challenger
from wattcurve.plans import challenge
from wattcurve.run import RunContext
from wattcurve.settings import ForestSettings, Settings
from wattcurve.sources.tables import MissingColumnsError, create_small_dataframe

SMALL_FOREST = ForestSettings(trees=8, max_depth=5)


def collect_forecasts(model, df) -> list:
    return (
        challenger.predict(model, df)
        .orderBy(STAMP)
        .select("target", "y_pred")
        .collect()
    )


def test_loaded_pipeline_matches_fitted_pipeline(spark, tmp_path):
    df = to_spark_df(spark, make_market_data())
    train_df = df.where("split = 'train'")
    holdout_df = df.where("split = 'holdout'")
    fitted = challenger.fit(train_df, SMALL_FOREST)
    fitted.save(str(tmp_path / "pipeline"))
    loaded = PipelineModel.load(str(tmp_path / "pipeline"))

    expected = collect_forecasts(fitted, holdout_df)
    assert (
        collect_forecasts(loaded, holdout_df.select(holdout_df.columns[::-1]))
        == expected
    )
    assert (
        collect_forecasts(
            challenger.fit(train_df.repartition(7), SMALL_FOREST), holdout_df
        )
        == expected
    )
    assert sum(abs(target - forecast) for target, forecast in expected) < 3 * len(
        expected
    )
    with pytest.raises(MissingColumnsError, match="hour_cos"):
        challenger.predict(loaded, holdout_df.drop("hour_cos"))


def test_forecasts_stay_within_target_range_with_single_training_row(spark):
    df = to_spark_df(spark, make_market_data(hours=1).assign(target=-1e-7))
    assert collect_forecasts(challenger.fit(df, SMALL_FOREST), df) == [(-1e-7, -1e-7)]


def test_recommends_challenger_only_when_mae_improvement_exceeds_threshold(spark):
    predictions = [(1, 10, 13, 9), (1, 10, 9, 11), (2, 10, 7.5, 11), (3, 10, 10, 15)]
    schema = (
        "zone_id bigint, target double, current_pred double, challenger_pred double"
    )
    recommendations_df = challenger.recommendations(
        create_small_dataframe(spark, predictions, schema), 1.0
    )
    assert sorted(recommendations_df.collect()) == [
        (1, 2, 2.0, 1.0, 1.0, False),
        (2, 1, 2.5, 1.0, 1.5, True),
        (3, 1, 0.0, 5.0, -5.0, False),
    ]


def test_scoring_job_uses_saved_challenger_without_python_udfs_or_shuffles(
    spark, awkward_dir, tmp_path, executed_plans, monkeypatch
):
    options = {"output_dir": tmp_path, "settings": Settings(forest=SMALL_FOREST)}
    assert challenge.load_challenger(RunContext(spark, awkward_dir, tmp_path)) is None
    evaluation_df = challenge.challenge_price_model(spark, awkward_dir, **options)

    monkeypatch.delattr(challenger, "fit")
    job = partial(challenge.predict_with_challenger, **options)
    [scoring_plan] = [
        plan for plan in executed_plans(job, awkward_dir) if "WriteFiles" in plan
    ]
    assert not re.search(r"Python|Arrow|Pandas|\bExchange", scoring_plan)

    predictions_df = spark.read.parquet(
        str(tmp_path / "challenger/holdout_predictions")
    )
    assert (
        predictions_df.count()
        == (load_usable_rows(awkward_dir).split == "holdout").sum()
    )
    expected = set(evaluation_df.select("zone_id", STAMP, "challenger_pred").collect())
    assert expected and expected <= set(
        predictions_df.select("zone_id", STAMP, "y_pred").collect()
    )


def test_forest_on_large_input_respects_limits_and_is_invariant_to_partitioning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(challenger, "MAX_ML_ROWS", 1_000)
    monkeypatch.setattr(challenger.RandomForestRegressor, "_fit", None)
    df = to_spark_df(spark, make_market_data())
    train_df = df.where("split = 'train'")
    holdout_df = df.where("split = 'holdout'")
    fitted = challenger.fit(train_df, SMALL_FOREST)
    fitted.save(str(tmp_path / "pipeline"))

    expected = collect_forecasts(fitted, holdout_df)
    assert sum(abs(target - forecast) for target, forecast in expected) < 3 * len(
        expected
    )
    assert (
        collect_forecasts(PipelineModel.load(str(tmp_path / "pipeline")), holdout_df)
        == expected
    )
    monkeypatch.setattr(challenger.blocks, "MIN_TASK_ROWS", 400)
    assert (
        collect_forecasts(
            challenger.fit(train_df.repartition(7), SMALL_FOREST), holdout_df
        )
        == expected
    )

    assert [tree.depth for tree in fitted.stages[1].trees] == [5] * 8
    nodes_df = spark.read.parquet(f"{tmp_path}/pipeline/stages/1_*/data").select(
        "nodeData.*"
    )
    assert nodes_df.where(f"rawCount < {SMALL_FOREST.min_leaf_rows}").isEmpty()
    sample_sizes = [node.rawCount for node in nodes_df.where("id = 0").collect()]
    assert len(set(sample_sizes)) > 1 and sample_sizes == pytest.approx(
        [1_500] * 8, rel=0.1
    )
