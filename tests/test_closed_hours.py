"""Tests for the watermarked stream: hourly output and its timing, quarantined points, and state."""

from datetime import datetime
from itertools import count
from math import nan

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import HOUR, arrow_table, ts, records
from wattcurve.settings import Settings, StreamSettings
from wattcurve.sources.workspace import Workspace
from wattcurve.streaming import closing
from wattcurve.streaming.closing import HourlyFinalizer

STAMP = "delivery_start_utc"


def dst_day_timestamp(time: str) -> datetime:
    """Return a timestamp on the day DST starts in New York, the test session's time zone."""
    return ts(f"2024-03-10 {time}")


def make_feed_points(
    month: int, request_id: int, *points: tuple, series="load", zone_id=1, day=1
) -> list[tuple]:
    return [
        (
            zone_id,
            series,
            dst_day_timestamp(time),
            value,
            None,
            datetime(2024, month, day),
            request_id,
            position,
        )
        for position, (time, value) in enumerate(points, start=1)
    ]


MARCH = [
    *make_feed_points(
        3,
        1,
        ("01:00", 1.0),
        ("01:15", 2.0),
        ("01:15", 50.0),
        ("01:30", 9.0),
        ("02:00", 10.0),
    ),
    *make_feed_points(3, 2, ("01:30", nan), day=2),
    # Another zone advances the watermark to exactly 02:00. Prices do not advance it.
    *make_feed_points(3, 3, ("04:00", 7.0), series="wind", zone_id=2),
    *make_feed_points(3, 4, ("23:00", 7.0), series="da_prices"),
]
APRIL = 2 * make_feed_points(
    4, 5, ("00:45", 3.0), ("01:00", None), ("01:45", 4.0), ("02:15", 20.0)
)
MAY = make_feed_points(5, 6, ("02:00", 30.0), ("03:00", None), ("06:59", 5.0))
EXPECTED = [
    (1, "load", dst_day_timestamp("00:00"), None, 0, 1),
    (1, "load", dst_day_timestamp("01:00"), 1.5, 2, 2),
    (1, "load", dst_day_timestamp("02:00"), 25.0, 2, 0),
    (1, "load", dst_day_timestamp("03:00"), None, 0, 0),
]


class FeedHarness:
    """Write feed files to a landing directory and run the streaming job that reads it."""

    def __init__(self, spark, root) -> None:
        self.spark = spark
        self.root = root
        self.numbers = count()
        self.folder = root / "out/streams/closed_hours"
        (root / "feed_points.parquet").mkdir()

    def land(self, points: list[tuple]) -> None:
        path = self.root / f"feed_points.parquet/{next(self.numbers)}.parquet"
        pq.write_table(arrow_table("feed_points", points), path)

    def catch_up(self, **options) -> list[tuple]:
        job = closing.stream_closed_hours
        hourly_df = job(
            self.spark, str(self.root), output_dir=self.root / "out", **options
        )
        return [tuple(row.values()) for row in records(hourly_df, "zone_id", STAMP)]

    def published_files(self) -> dict:
        return {
            path.name: path.read_bytes() for path in self.folder.glob("hours/part-*")
        }

    def held_stamps(self) -> list[datetime]:
        """Return the timestamps in the state store. An hour's mean is computed only when it closes."""
        path = str(self.folder / closing.STATE)
        mean_state_df, dedup_state_df = (
            self.spark.read.load(path, "statestore", operatorId=n) for n in (0, 1)
        )
        assert mean_state_df.isEmpty()
        return sorted(
            timestamp for [timestamp] in dedup_state_df.select(f"key.{STAMP}").collect()
        )


@pytest.fixture
def feed(spark, tmp_path) -> FeedHarness:
    return FeedHarness(spark, tmp_path)


def test_appends_closed_hours_and_keeps_only_open_hours_in_state(spark, feed):
    feed.land(MARCH)
    assert feed.catch_up() == [(1, "load", dst_day_timestamp("01:00"), 1.5, 2, 0)]
    assert feed.held_stamps() == [
        dst_day_timestamp("02:00"),
        dst_day_timestamp("04:00"),
    ]
    initial_files = feed.published_files()

    feed.land(MAY)
    feed.land(APRIL)
    assert feed.catch_up() == feed.catch_up() == EXPECTED
    assert feed.held_stamps() == [
        dst_day_timestamp("04:00"),
        dst_day_timestamp("06:59"),
    ]
    assert initial_files.items() < feed.published_files().items()
    late_points = pq.read_table(feed.folder / closing.LATE_POINTS)
    assert set(late_points[STAMP].to_pylist()) == {
        dst_day_timestamp("00:45"),
        dst_day_timestamp("01:00"),
        dst_day_timestamp("01:45"),
    }


def test_state_does_not_grow_with_history_or_revisions(feed):
    for month in (1, 2, 3):
        timestamps = [
            datetime(2024, month, 1) + step * HOUR / 4 for step in range(2_000)
        ]
        polled_points = [(timestamp, 0) for timestamp in timestamps] + [
            (timestamps[-1], poll) for poll in range(1, 500)
        ]
        feed.land(
            [
                (
                    1,
                    "load",
                    timestamp,
                    1.0,
                    None,
                    timestamps[0] + poll * HOUR,
                    month,
                    position,
                )
                for position, (timestamp, poll) in enumerate(polled_points)
            ]
        )
    assert len(feed.catch_up()) == 3 * 500 - 3
    assert feed.held_stamps() == timestamps[-12:]


def test_allowed_lateness_is_configurable(feed):
    feed.land(MARCH + APRIL + MAY)
    closed_hours = feed.catch_up(
        settings=Settings(stream=StreamSettings(lateness_hours=4))
    )
    assert [row[2:] for row in closed_hours] == [
        (dst_day_timestamp("00:00"), 3.0, 1, 0),
        (dst_day_timestamp("01:00"), 3.0, 2, 0),
    ]


def test_increasing_allowed_lateness_does_not_reopen_hours_or_lose_points(feed):
    feed.land(MARCH)
    feed.catch_up()
    feed.land(APRIL)
    closed_hours = feed.catch_up(
        settings=Settings(stream=StreamSettings(lateness_hours=4))
    )
    assert closed_hours == EXPECTED[:2]
    assert feed.held_stamps() == [
        dst_day_timestamp("02:00"),
        dst_day_timestamp("02:15"),
        dst_day_timestamp("04:00"),
    ]


def test_decreasing_allowed_lateness_does_not_mark_points_in_open_hours_late(feed):
    feed.land(MARCH)
    assert (
        feed.catch_up(settings=Settings(stream=StreamSettings(lateness_hours=4))) == []
    )
    feed.land(APRIL + MAY)
    assert feed.catch_up() == [
        (1, "load", dst_day_timestamp("00:00"), 3.0, 1, 0),
        (1, "load", dst_day_timestamp("01:00"), 3.0, 2, 0),
        *EXPECTED[2:],
    ]


def test_profile_reports_allowed_lateness_needed_to_keep_all_points(spark, feed):
    feed.land(MARCH + APRIL + MAY)
    profile_df = closing.feed_lateness(spark, str(feed.root))
    assert sorted(profile_df.collect()) == [
        (1, "load", 13, 3, 4, 0, 9 * 24 + 2),
        (2, "wind", 1, 0, 0, 0, 9 * 24 + 4),
    ]


def test_far_future_point_is_quarantined_without_advancing_watermark(spark, feed):
    # Synthetic point with the wrong year. The wind point is exactly at the lead time limit.
    future_point = (3, "solar", ts("2042-03-10"), 1.0, None, ts("2024-03-01"), 9, 1)
    stream_settings = StreamSettings(max_lead_hours=9 * 24 + 4)
    feed.land(MARCH + APRIL + MAY + 2 * [future_point])

    assert feed.catch_up(settings=Settings(stream=stream_settings)) == EXPECTED
    assert feed.held_stamps() == [
        dst_day_timestamp("04:00"),
        dst_day_timestamp("06:59"),
    ]
    assert HourlyFinalizer(
        Workspace(spark, feed.folder), stream_settings
    ).premature_points().collect() == [future_point]

    def count_rejected_points(**options) -> tuple:
        profile_df = closing.feed_lateness(spark, str(feed.root), **options)
        return profile_df.groupBy().sum("late_points", "premature_points").first()

    assert (
        count_rejected_points(),
        count_rejected_points(settings=Settings(stream=stream_settings)),
    ) == ((7, 0), (3, 1))


def test_corrections_report_late_data_impact_without_modifying_closed_hours(
    spark, feed
):
    solar_batches = [("00:00", 4.0), ("01:00", 6.0)], [("00:00", nan), ("01:00", 6.0)]
    feed.land(MARCH + APRIL + make_feed_points(3, 7, *solar_batches[0], series="solar"))
    feed.land(make_feed_points(4, 8, *solar_batches[1], series="solar"))
    closed_hours = feed.catch_up()
    files = feed.published_files()

    corrections_df = closing.closed_hour_corrections(
        spark, str(feed.root), output_dir=feed.root / "out"
    )
    assert [
        tuple(row.values())[1:] for row in records(corrections_df, "series", STAMP)
    ] == [
        ("load", dst_day_timestamp("00:00"), 1, None, 3.0, 1, "ADDED"),
        ("load", dst_day_timestamp("01:00"), 2, 1.5, 3.0, 2, "REVISED"),
        ("solar", dst_day_timestamp("00:00"), 1, 4.0, None, 0, "WITHDRAWN"),
        ("solar", dst_day_timestamp("01:00"), 1, 6.0, 6.0, 1, "CONFIRMED"),
    ]
    assert pq.read_table(feed.folder / closing.CORRECTIONS).num_rows == 4
    assert (feed.catch_up(), feed.published_files()) == (closed_hours, files)


def test_restart_after_failure_does_not_lose_or_duplicate_rows(
    spark, feed, monkeypatch
):
    def fail(*_, **__):
        raise InterruptedError("stopped")

    def fail_before_final_hours(
        finalizer,
        is_last,
        call_counter=count(1),
        original_catch_up=HourlyFinalizer._catch_up,
    ):
        original_catch_up(finalizer, is_last=False)
        if next(call_counter) == 3:
            fail()

    def run_with_injected_failure(target, method_name: str, replacement) -> None:
        with monkeypatch.context() as patch:
            patch.setattr(target, method_name, replacement)
            with pytest.raises(StreamingQueryException, match="stopped"):
                feed.catch_up()

    feed.land(MARCH + APRIL + MAY)
    run_with_injected_failure(Workspace, "save_note", fail)
    run_with_injected_failure(HourlyFinalizer, "_catch_up", fail)
    run_with_injected_failure(HourlyFinalizer, "_catch_up", fail_before_final_hours)

    assert spark.read.parquet(str(feed.folder / closing.HOURS)).count() == 1
    assert feed.catch_up() == EXPECTED
