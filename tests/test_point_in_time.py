"""Tests for point-in-time features and leakage impact, using hand-computed expected values.

The price is 10 when the load is 100 and 50 when it is 500, so load fully determines price. The
zone uses Berlin time. Its holdout is 21 January, with a forecast origin of 20 January 11:00 UTC.
"""

import random

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.helpers import HOUR, ts, hourly_rows, records, write_tables, zone
from wattcurve.operators.features import FEATURE_COLUMNS
from wattcurve.plans import features, modelling
from wattcurve.run import RunContext
from wattcurve.settings import ForestSettings, Settings

STAMP = "delivery_start_utc"
HOLDOUT = ts("2024-01-21")
ORIGIN = ts("2024-01-20 11:00")
LOADS = random.Random(5).choices([100.0, 500.0], k=20 * 24) + [500.0] * 6
# (series, hours from holdout start, value, publication time), each fetched after the previous one.
PUBLICATIONS = [
    ("load", 0, 123.0, ORIGIN),
    ("load", 1, 80.0, ORIGIN),
    ("load", 1.25, 120.0, ORIGIN),
    ("load", 1, 500.0, ORIGIN + HOUR),
    ("load", 2, 500.0, ORIGIN + HOUR),
    ("load", 3, 123.0, None),
    ("da_prices", 4 - 24, -7.0, ORIGIN),
    ("da_prices", 4 - 24, 99.0, ORIGIN + HOUR),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory) -> RunContext:
    root = tmp_path_factory.mktemp("point-in-time")
    series = hourly_rows("da_prices", [load / 10 for load in LOADS]) + hourly_rows(
        "load", LOADS
    )
    series += hourly_rows("wind", [20.0] * len(LOADS)) + hourly_rows(
        "solar", [5.0] * len(LOADS)
    )
    points = [
        (
            1,
            name,
            HOLDOUT + offset_hours * HOUR,
            value,
            published_at,
            HOLDOUT + i * HOUR,
            i,
            1,
        )
        for i, (name, offset_hours, value, published_at) in enumerate(PUBLICATIONS)
    ]
    tables = dict(market_zones=[zone()], hourly_series=series, feed_points=2 * points)
    settings = Settings(forest=ForestSettings(trees=10))
    return RunContext(
        spark, write_tables(root / "data", **tables), str(root / "out"), settings
    )


def result(job, run: RunContext, *sort_cols: str) -> list[dict]:
    options = dict(output_dir=run.workspace.root, settings=run.settings)
    return records(job(run.spark, run.data_dir, **options), *sort_cols)


@pytest.fixture(scope="module")
def known(run) -> list[dict]:
    return result(features.point_in_time_features, run, STAMP)


def test_only_late_inputs_are_replaced_with_as_of_values(known):
    assert [row["load_forecast_mw"] for row in known] == [
        *LOADS[:-5],
        100.0,
        None,
        *LOADS[-3:],
    ]
    counts = [(row["late_inputs"], row["lacking_inputs"]) for row in known]
    assert counts == [(0, 0)] * (len(LOADS) - 5) + [
        (1, 0),
        (1, 1),
        (0, 0),
        (1, 0),
        (0, 0),
    ]
    assert known[-2]["da_price_lag_24h"] == -7.0


def test_derived_features_are_recomputed_from_as_of_values(known):
    derived = [
        (row["residual_load_mw"], row["renewable_share_pct"]) for row in known[-6:-3]
    ]
    assert derived == [(475.0, 5.0), (75.0, 25.0), (None, None)]


def test_output_table_has_all_feature_columns(run, known):
    output_table = pq.read_table(run.workspace.path(features.AT_ORIGIN))
    assert output_table.column_names == [
        *FEATURE_COLUMNS,
        "late_inputs",
        "lacking_inputs",
    ]


def test_leakage_impact_evaluates_saved_model_on_both_feature_tables(run, known):
    holdout, validation = result(modelling.leakage_impact, run, "split")

    def compute_mae(df) -> float:
        served_df = df.filter(f"to_date({STAMP}) = '2024-01-21' AND hour({STAMP}) <> 2")
        predictions = (
            modelling.load_forest(run).predict(served_df, ["target"]).collect()
        )
        return sum(abs(row["target"] - row["y_pred"]) for row in predictions) / 5

    hindsight_mae = compute_mae(features.feature_table(run).read())
    at_origin_mae = compute_mae(run.workspace.load(features.AT_ORIGIN))
    assert holdout == {
        "zone_id": 1,
        "split": "holdout",
        "usable_hours": 6,
        "rescored_hours": 2,
        "unserved_hours": 1,
        "hindsight_mae": approx(hindsight_mae),
        "at_origin_mae": approx(at_origin_mae),
        "hindsight_gain": approx(at_origin_mae - hindsight_mae),
    }
    # One of five hours is forecast near 10 instead of 50.
    assert holdout["hindsight_gain"] == approx(8, abs=2)
    assert (validation["rescored_hours"], validation["hindsight_gain"]) == (
        0,
        approx(0),
    )
