"""Physical plan regression tests for scalability: shuffles, scans and predicate pushdown."""

import re
import shutil
from functools import partial

import pytest

from tests.helpers import copy_tables
from wattcurve.jobs import JOBS
from wattcurve.operators.features import feature_rows
from wattcurve.run import RunContext
from wattcurve.settings import ForestSettings, Settings

# These jobs write nothing, so the plan of the returned DataFrame covers all of their work.
MAX_SHUFFLES = {
    "bounded_forward_fill": 1,
    "price_lag_audit": 1,
    "seasonal_naive": 1,
    "rolling_load_outliers": 1,
    "bound_outliers": 1,
    "delivery_calendar": 1,
    "approx_feed_stamps": 1,
    "gap_runs": 2,
    "leakage_audit": 2,
    "fundamentals_as_of_origin": 2,
    "daily_products": 2,
    "daily_driver_figures": 2,
    "scenario_feature_rows": 2,
    # Two of these shuffle only the first and last hour of each series.
    "hourly_resample": 4,
}


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.M))


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_shuffles_stay_within_limit_and_avoid_single_partition(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, tiny_dir))
    assert 1 <= count_shuffles(plan) <= MAX_SHUFFLES[name]
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_features_use_partial_aggregation_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(feature_rows(RunContext(spark, tiny_dir).panel))
    assert count_shuffles(plan) == 2
    assert plan.index("partial_max") < plan.index("hashpartitioning")


def test_resample_prunes_scan_and_deduplicates_revisions_before_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(JOBS["hourly_resample"](spark, tiny_dir))
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning")
    assert "PushedFilters: [In(series, [load,solar,wind])" in plan
    assert "published_at" not in plan


def find_scans(plans: list[str], directory: str) -> list[str]:
    """Return the planned Parquet scans of a directory, excluding those that read only zone_id."""
    scans = []
    for plan in plans:
        tree, *nodes = re.split(r"\n\n+", plan)
        initial_plan = tree.rpartition("== Initial Plan ==")[2]
        scans += [
            node
            for node in nodes
            if node and f"Scan parquet  {node.split()[0]}" in initial_plan
        ]
    return [
        scan
        for scan in scans
        if f"/{directory}" in scan and "<zone_id:bigint>" not in scan
    ]


@pytest.mark.parametrize("limit", [10**6, 3_000], ids=["light", "heavy"])
@pytest.mark.parametrize(
    "name",
    [
        *("quality_checks", "build_features", "feature_availability"),
        *("daily_driver_figures", "forecast_metrics", "band_calibration"),
    ],
)
def test_hourly_series_is_scanned_once(
    awkward_dir, executed_plans, heavy_zone_rows, name, limit
):
    heavy_zone_rows(limit)
    assert (
        len(find_scans(executed_plans(JOBS[name], awkward_dir), "hourly_series")) == 1
    )


@pytest.mark.parametrize(
    ("name", "inputs"),
    [("period_products", 1), ("forecast_metrics", 2), ("band_calibration", 2)],
)
def test_zones_are_scanned_once_per_input(
    tiny_dir, executed_plans, no_broadcasts, name, inputs
):
    assert (
        len(find_scans(executed_plans(JOBS[name], tiny_dir), "market_zones")) == inputs
    )


def test_upsert_pushes_down_time_range_to_existing_points(
    tiny_dir, tmp_path, executed_plans
):
    data_dir = copy_tables(tiny_dir, tmp_path / "data", without=["feed_points"])
    (landing_dir := tmp_path / "data/feed_points.parquet").mkdir()
    for name in ("first", "second"):
        shutil.copyfile(
            f"{tiny_dir}/feed_points.parquet", landing_dir / f"{name}.parquet"
        )
        *batch_plans, _ = executed_plans(
            partial(JOBS["stream_upsert"], output_dir=tmp_path), data_dir
        )

    [scan] = find_scans(batch_plans, "streams/prices")
    assert "GreaterThanOrEqual(delivery_start_utc" in scan
    assert not find_scans(batch_plans, "hourly_series")


@pytest.mark.parametrize("name", ["extra_trees_per_zone", "rolling_refit_backtest"])
def test_forest_jobs_count_rows_once(tiny_dir, executed_plans, name):
    job = partial(JOBS[name], settings=Settings(forest=ForestSettings(trees=2)))
    count_scan, fit_scan, score_scan = find_scans(
        executed_plans(job, tiny_dir), "usable-rows"
    )
    assert (
        "target" not in count_scan and "target" in fit_scan and "target" in score_scan
    )


def test_stream_scoring_counts_rows_without_window_ranking(tiny_dir, executed_plans):
    job = partial(
        JOBS["stream_price_scoring"], settings=Settings(forest=ForestSettings(trees=2))
    )
    plans = executed_plans(job, tiny_dir)
    count_plans = [
        plan for plan in plans if re.search(r"Arguments: \S*/zone-sizes-", plan)
    ]
    assert len(count_plans) == 2 and not any("Window" in plan for plan in count_plans)


def test_curve_view_scans_models_once_for_forecasts_and_scenarios(
    tiny_dir, executed_plans
):
    job = partial(JOBS["curve_view"], settings=Settings(forest=ForestSettings(trees=2)))
    plans = [plan for plan in executed_plans(job, tiny_dir) if "day_ahead" in plan]
    assert len(find_scans(plans, "model/forest")) == 1
