"""Tests for feature publication times against hand-computed values.

The zone uses Berlin time, so the forecast origin for 9 January is 8 January at 11:00 UTC.
"""

from math import nan

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    HOUR,
    ts,
    hourly_rows,
    records,
    write_tables,
    read_output_json,
    zone,
)
from wattcurve.plans.features import AVAILABILITY, feature_availability

STAMP = "delivery_start_utc"
ORIGIN = ts("2024-01-08 11:00")
EARLY = ts("2024-01-01 12:00")
LATE = ORIGIN + HOUR / 60


def jan(day: int, hour: float):
    return ts(f"2024-01-{day:02d}") + hour * HOUR


def feed(*points: tuple) -> list[tuple]:
    """Build feed rows from (series, timestamp, value, publication time), with increasing pull times."""
    return [(1, *point, jan(20, i), i, 1) for i, point in enumerate(points)]


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("availability")


@pytest.fixture(scope="module")
def hours(spark, output) -> dict[int, dict]:
    """Return the non-null columns of zone 1's rows for 9 January, keyed by hour."""
    prices = [None if hour == 7 * 24 + 4 else 1.0 for hour in range(9 * 24 - 1)]
    points = feed(
        ("da_prices", jan(8, 1), 10.0, EARLY),
        ("da_prices", jan(8, 1), 11.0, ORIGIN),
        ("da_prices", jan(8, 1), 12.0, ORIGIN),
        ("da_prices", jan(8, 1), 13.0, LATE),
        ("da_prices", jan(2, 2), 20.0, EARLY),
        ("da_prices", jan(8, 2), 21.0, EARLY),
        ("da_prices", jan(8, 2), nan, ORIGIN),
        ("da_prices", jan(8, 2.25), 22.0, LATE),
        ("da_prices", jan(2, 3), 30.0, EARLY),
        ("da_prices", jan(8, 3), 31.0, None),
        ("da_prices", jan(2, 4), 40.0, EARLY),
        ("da_prices", jan(8, 4), 41.0, LATE),
        ("load", jan(9, 10), 1.0, EARLY),
        ("load", jan(9, 10.75), None, LATE),
        ("load", jan(9, 11), 1.0, EARLY),
    )
    series = hourly_rows("da_prices", prices) + hourly_rows(
        "da_prices", prices, zone_id=2
    )
    series += hourly_rows("load", [5.0, None, nan, None], "2024-01-09 10:00")
    tables = dict(
        market_zones=[zone(1), zone(2)], hourly_series=series, feed_points=2 * points
    )
    result_df = feature_availability(
        spark, write_tables(output / "data", **tables), output_dir=output
    )
    day_df = result_df.filter(f"zone_id = 1 AND to_date({STAMP}) = '2024-01-09'").drop(
        "zone_id"
    )
    assert {row["forecast_origin_utc"] for row in day_df.collect()} == {ORIGIN}
    return {
        row.pop(STAMP).hour: {
            name: value for name, value in row.items() if value is not None
        }
        for row in records(day_df.drop("forecast_origin_utc"))
    }


def test_flags_late_lagged_price_revision_and_reports_value_at_origin(hours):
    assert hours[1] == {
        "lag_24h_available_utc": LATE,
        "feature_available_at_utc": LATE,
        "lag_24h_at_origin": 12.0,
        "verdict": "LATE",
    }


def test_price_withdrawn_at_origin_is_on_time_and_quarter_hours_are_ignored(hours):
    assert hours[2] == {
        "lag_24h_available_utc": ORIGIN,
        "lag_168h_available_utc": EARLY,
        "feature_available_at_utc": ORIGIN,
        "lag_168h_at_origin": 20.0,
        "verdict": "OK",
    }


def test_only_non_null_inputs_require_publication_time(hours):
    assert (hours[3]["verdict"], hours[4]["verdict"]) == ("UNKNOWN", "OK")
    assert "lag_24h_available_utc" not in hours[3] | hours[4]


def test_forward_filled_value_inherits_publication_time_of_source_hour(hours, output):
    publication_times = [hours[hour].get("load_available_utc") for hour in range(9, 15)]
    assert publication_times == [None, LATE, LATE, LATE, None, None]
    source_hours = pq.read_table(output / AVAILABILITY)["load_source_utc"].drop_null()
    assert source_hours.to_pylist() == [jan(9, 10)] * 3


def test_leakage_report_includes_only_zones_with_late_rows(hours, output):
    [report] = read_output_json(output / "reports/zones_with_leakage")
    assert (report["zone_id"], report["level"], report["late_rows"]) == (1, "ERROR", 4)
    assert [report[f"late_{name}_rows"] for name in ("load", "wind", "lag_24h")] == [
        3,
        0,
        1,
    ]
