"""Corrections shuffle once, and only the rows near late points, even for skewed zones."""

import re
from datetime import datetime

import pytest

from tests.helpers import HOUR
from wattcurve.operators import lateness
from wattcurve.sources.tables import SCHEMAS, create_small_dataframe
from wattcurve.streaming.feed import HOURLY_SCHEMA

START = datetime(2024, 1, 1)


def make_feed_points(
    month: int, request_id: int, *points: tuple, zone_id=1
) -> list[tuple]:
    return [
        (
            zone_id,
            "load",
            START + hours * HOUR,
            value,
            None,
            datetime(2024, month, 1),
            request_id,
            position,
        )
        for position, (hours, value) in enumerate(points)
    ]


# Synthetic data: four days of 15-minute points, plus late points around the first midnight.
QUARTER_HOUR_POINTS = [(step / 4, 8.0) for step in range(384)]
ON_TIME_POINTS = 2 * make_feed_points(1, 1, *QUARTER_HOUR_POINTS) + make_feed_points(
    1, 2, *QUARTER_HOUR_POINTS[:8], zone_id=2
)
LATE = [
    *2 * make_feed_points(2, 3, (23.25, 4.0), (23.25, 99.0), (25.5, None)),
    *(
        point
        for request_id in range(4, 54)
        for point in make_feed_points(2, request_id, (25.5, 1.0))
    ),
    *2 * make_feed_points(2, 54, (5, 3.0), zone_id=2),
]
EXPECTED = [
    (1, "load", START + 23 * HOUR, 2, 8.0, 7.0, 4, "REVISED"),
    (1, "load", START + 25 * HOUR, 51, 8.0, 8.0, 3, "CONFIRMED"),
    (2, "load", START + 5 * HOUR, 1, None, 3.0, 1, "ADDED"),
]


def compute_corrections(spark):
    hourly_rows = [(1, "load", START + hour * HOUR, 8.0, 4) for hour in range(93)]
    point_dfs = (
        create_small_dataframe(spark, rows, SCHEMAS["feed_points"])
        for rows in (LATE, ON_TIME_POINTS)
    )
    return lateness.corrections(
        create_small_dataframe(spark, hourly_rows, HOURLY_SCHEMA), *point_dfs
    )


@pytest.mark.parametrize(
    ("limit", "shuffled"), [(10**6, 85), (100, 21)], ids=["light", "heavy"]
)
def test_shuffles_only_rows_near_late_points(
    spark, heavy_zone_rows, monkeypatch, limit, shuffled
):
    heavy_zone_rows(limit)
    shuffled_dfs, original_dealt = [], lateness.dealt
    monkeypatch.setattr(
        lateness,
        "dealt",
        lambda *args: shuffled_dfs.append(args[0]) or original_dealt(*args),
    )
    assert sorted(compute_corrections(spark).collect()) == EXPECTED
    assert [df.count() for df in shuffled_dfs] == [shuffled]


def test_corrections_work_with_broadcast_disabled(spark, no_broadcasts):
    assert sorted(compute_corrections(spark).collect()) == EXPECTED
