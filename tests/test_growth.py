"""Scalability tests: larger inputs add tasks without changing task size, driver load or results."""

import platform
import re
import subprocess
import sys
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrameReader

from tests.helpers import (
    assert_same_rows,
    ts,
    hourly_rows,
    load_usable_rows,
    write_tables,
    zone,
)
from tests.test_ingestion import landed
from tests.test_tree_models import STAMP, to_spark_df, make_market_data
from wattcurve.jobs import JOBS
from wattcurve.models import challenger, comparison, matrices
from wattcurve.operators import feed
from wattcurve.plans import acceptance, challenge, quality
from wattcurve.run import RunContext
from wattcurve.settings import ForestSettings, Settings
from wattcurve.sources import filesystem
from wattcurve.sources.run_folders import read_run_folders
from wattcurve.sources.tables import empty_table, create_small_dataframe

SMALL_FOREST_SETTINGS = Settings(forest=ForestSettings(trees=4, max_depth=4))
ZONES = 70


@pytest.fixture
def beyond_spark_ml(monkeypatch):
    monkeypatch.setattr(challenger, "MAX_ML_ROWS", 0)
    monkeypatch.setattr(RandomForestRegressor, "_fit", None)


def test_candidate_forest_trains_on_all_rows_above_spark_ml_limit(
    spark, beyond_spark_ml
):
    df = to_spark_df(spark, make_market_data())
    predict = comparison.default_candidates(SMALL_FOREST_SETTINGS)["random_forest"](df)
    metrics_df = predict(df).selectExpr("min(train_rows)", "avg(abs(target - y_pred))")
    train_rows, mae = metrics_df.first()
    assert train_rows == 1_500 and mae < 4


def test_saved_challenger_scores_full_holdout_above_spark_ml_limit(
    spark, awkward_dir, beyond_spark_ml
):
    predictions = challenge.predict_with_challenger(
        spark, awkward_dir, settings=SMALL_FOREST_SETTINGS
    ).toPandas()
    usable_rows = load_usable_rows(awkward_dir)
    y_train = usable_rows.target[usable_rows.split == "train"]
    assert len(predictions) == (usable_rows.split == "holdout").sum()
    assert predictions.y_pred.between(y_train.min(), y_train.max()).all()


@pytest.fixture
def reported(spark, tmp_path) -> RunContext:
    """Return a run context with many zones whose only output is one report per zone."""
    for zone_id in range(ZONES):
        (folder := tmp_path / quality.REPORTS / f"zone_id={zone_id}").mkdir(
            parents=True
        )
        (folder / "part-0.txt").write_text("All is well.\n")
    (tmp_path / quality.REPORTS / filesystem.SUCCESS_MARKER).touch()
    input_dir = write_tables(
        tmp_path / "data", market_zones=list(map(zone, range(ZONES)))
    )
    return RunContext(spark, input_dir, tmp_path)


def measure_max_stage_tasks(run: RunContext, action) -> tuple:
    """Run the action and return its result and the maximum task count of any stage."""
    sc = run.spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", run.data_dir)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(run.data_dir))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return result, max(stage.numTasks for stage in stages if stage)


def test_has_rows_avoids_listing_other_zone_partitions(reported):
    has_rows = partial(reported.workspace.has_rows, quality.REPORTS, "text")
    assert measure_max_stage_tasks(reported, has_rows) == (True, 1)
    open(
        reported.workspace.path(f"{quality.REPORTS}/zone_id=0/part-0.txt"), "w"
    ).close()
    assert has_rows()


def test_outputs_are_checked_without_a_task_per_zone(reported):
    statuses_df, max_tasks = measure_max_stage_tasks(
        reported, partial(acceptance.output_statuses, reported)
    )
    assert statuses_df.where("status = 'OK'").count() == ZONES
    assert max_tasks < ZONES


def scaled_shuffle_keys(shuffles: list[str]) -> set[str]:
    """Return the keys of repartitions that exceed the session's eight shuffle partitions."""
    matches = re.findall(
        r"partitioning\((.*), (\d+)\), REPARTITION_BY_NUM", "\n".join(shuffles)
    )
    return {
        re.sub(r"#[^,]*", "", key)
        for key, num_partitions in matches
        if int(num_partitions) > 8
    }


def test_distributed_run_file_discovery_matches_spark_reader(
    spark, tmp_path, monkeypatch
):
    # Synthetic documents: nested at several depths, in hidden folders, and one that is not UTF-8.
    contents = {
        "": b"{}",
        "old 1/deep/": b"",
        "_temporary/": b"{}",
        ".bin/": b"{}",
        "a/": b"\xff",
    }
    for run_id, (prefix, content) in enumerate(contents.items()):
        (folder := tmp_path / f"runs [1]/{prefix}zone_id=1/run_id={run_id}").mkdir(
            parents=True
        )
        (folder / "metrics.json").write_bytes(content)
    known_runs_df = empty_table(spark, "run_id bigint, zone_id bigint")

    def collect_runs() -> list:
        runs_df = read_run_folders(spark, str(tmp_path / "runs [1]"), known_runs_df)
        return sorted(runs_df.selectExpr("run_id", "hex(metrics)").collect())

    with monkeypatch.context() as patch:
        patch.delattr(DataFrameReader, "text")
        distributed_result = collect_runs()
    monkeypatch.setattr(filesystem, "ARROW_SCHEMES", {})
    assert distributed_result == collect_runs() == [(0, "7B7D"), (1, ""), (4, "FF")]


def test_incremental_resampling_returns_only_hours_after_watermark(spark, tmp_path):
    quarter_hour_point = (1, "load", ts("2024-01-01 05:15"), 9.0)
    points = [
        *hourly_rows("load", [1.0, 2.0]),
        quarter_hour_point,
        *hourly_rows("wind", [3.0]),
        *hourly_rows("solar", [4.0]),
    ]
    points = RunContext(
        spark, write_tables(tmp_path, feed_points=landed(points))
    ).table("feed_points")
    watermarks = [(1, "load", ts("2024-01-01 02:30")), (1, "solar", ts("2024-01-01"))]
    watermarks_df = create_small_dataframe(
        spark, watermarks, "zone_id bigint, series string, last_stamp timestamp_ntz"
    )

    expected = (
        feed.resample_to_hours(points)
        .where(f"series = 'wind' OR hour({STAMP}) > 2")
        .toArrow()
    )
    assert expected.num_rows == 4
    assert_same_rows(feed.resample_to_hours(points, watermarks_df), expected)


@pytest.mark.parametrize("count", [2, 300], ids=["large groups", "small groups"])
def test_grouped_counts_and_sums_are_exact_for_any_group_size(count):
    rng = np.random.default_rng(count)
    masks = rng.random((2_000, 16)) < 0.5
    weights = rng.integers(-99, 99, 2_000) / 4
    group_ids = rng.integers(count, size=2_000)
    membership = (group_ids == np.arange(count)[:, None]).astype(float)
    expected = np.stack([membership, membership * weights]) @ masks[:, :15]
    assert np.array_equal(
        matrices.tally(masks, 15, weights, group_ids, count), expected
    )


PAGE_FAULT_SCRIPT = """
import resource
import numpy as np
from wattcurve.models.random_trees import ForestSettings, grow

inputs, faults = np.random.default_rng(0).random((500, 14)), []
for _ in range(11):
    grow(inputs, inputs[:, 0], range(200), ForestSettings())
    faults.append(resource.getrusage(resource.RUSAGE_SELF).ru_minflt)
print(faults[-1] - faults[0])
"""


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="concerns glibc's allocator"
)
def test_new_worker_reuses_memory_across_zone_fits():
    command = [sys.executable, "-c", PAGE_FAULT_SCRIPT]
    assert int(subprocess.check_output(command, cwd=Path(__file__).parents[1])) < 5_000
