"""Tests for the ingestion jobs' stored output, reports and restart behaviour."""

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.compute as pc
import pytest

from tests.helpers import (
    HOUR,
    assert_same_rows,
    ts,
    column,
    copy_tables,
    hourly_rows,
    query,
    records,
    write_tables,
    read_output_json,
    zone,
)
from wattcurve.operators import sync
from wattcurve.plans import ingestion, ingestion_sql
from wattcurve.run import RunContext
from wattcurve.sources.keyed_table import KeyedTable

STAMP = "delivery_start_utc"


def landed(rows: list[tuple], request_id: int = 1) -> list[tuple]:
    pulled_at = ts("2024-02-01") + request_id * HOUR
    return [
        (*row, None, pulled_at, request_id, position)
        for position, row in enumerate(rows, start=1)
    ]


def reported_series(output_dir: Path, report_name: str) -> set[tuple]:
    return {
        (row["zone_id"], row["series"])
        for row in read_output_json(output_dir / "reports" / report_name)
    }


def test_sync_appends_new_rows_and_reports_stale_or_empty_series(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "data",
        market_zones=[zone(1), zone(2), zone(3)],
        hourly_series=hourly_rows("da_prices", [1.0, 2.0, None], "2023-12-31 23:00")
        + hourly_rows("da_prices", [7.0], "2023-12-31 23:00", zone_id=2),
        feed_points=landed(hourly_rows("da_prices", [10.0, 20.0, 30.0])),
    )
    synced_df = ingestion.sync_prices(spark, input_dir, output_dir=tmp_path)

    actual = (
        synced_df.orderBy("zone_id", STAMP)
        .select("zone_id", "value", "is_new")
        .collect()
    )
    assert actual == [
        (1, 2.0, False),
        (1, None, False),
        (1, 30.0, True),
        (2, 7.0, False),
    ]
    assert reported_series(tmp_path, "stale_series") == {(2, "da_prices")}
    assert reported_series(tmp_path, "series_without_data") == {(3, "da_prices")}


def test_initial_sync_runs_without_store_and_keeps_empty_hours(spark, tmp_path):
    values_by_time = {"00:00": 1.0, "00:15": 2.0, "03:00": 3.0}
    points = [
        (1, "load", ts(f"2024-01-01 {time}"), value)
        for time, value in values_by_time.items()
    ]
    all_tables_dir = write_tables(
        tmp_path / "whole", market_zones=[zone()], feed_points=landed(points)
    )
    input_dir = copy_tables(
        all_tables_dir, tmp_path / "data", without=["hourly_series", "fetch_log"]
    )
    synced_df = ingestion.sync_load_wind_solar(spark, input_dir)
    assert column(synced_df, "value", STAMP) == [1.5, None, None, 3.0]


@pytest.mark.parametrize("job", [ingestion.sync_prices, ingestion.sync_load_wind_solar])
def test_sync_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_df = job(spark, awkward_dir, output_dir=tmp_path)
    second_df = job(spark, awkward_dir, output_dir=tmp_path)
    assert not first_df.filter("is_new").isEmpty()
    assert second_df.filter("is_new").isEmpty()
    assert_same_rows(second_df.drop("is_new"), first_df.drop("is_new"))


def test_missing_windows_use_sync_metadata_until_series_change(
    spark, awkward_dir, tmp_path
):
    input_dir = copy_tables(awkward_dir, tmp_path / "data")

    def scans_series_files() -> bool:
        run = RunContext(spark, input_dir, tmp_path)
        windows_df = ingestion.missing_windows(spark, input_dir, output_dir=tmp_path)
        assert_same_rows(
            windows_df, sync.missing_windows(sync.latest_stamps(run.series), run.zones)
        )
        files = (
            file.removeprefix(tmp_path.as_uri()) for file in windows_df.inputFiles()
        )
        return any("series" in file for file in files)

    for job in (ingestion.sync_prices, ingestion.sync_load_wind_solar):
        job(spark, input_dir, output_dir=tmp_path)
        assert not scans_series_files()
    ingestion.upsert_revisions(spark, input_dir, output_dir=tmp_path)
    assert scans_series_files()
    ingestion.sync_prices(spark, input_dir, output_dir=tmp_path)
    copy_tables(
        awkward_dir,
        tmp_path / "data",
        hourly_series=lambda table: table.slice(0, 9_000),
    )
    assert scans_series_files()


def test_restart_completes_interrupted_sync(spark, awkward_dir, tmp_path, monkeypatch):
    def interrupt_merge(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", interrupt_merge)
        ingestion.sync_prices(spark, awkward_dir, output_dir=tmp_path)

    restarted_df = ingestion.sync_prices(spark, awkward_dir, output_dir=tmp_path)
    assert_same_rows(restarted_df, query(awkward_dir, ingestion_sql.SYNCED_PRICES))


def test_backfill_persists_upserted_values(spark, awkward_dir, tmp_path):
    columns = ["zone_id", "series", STAMP, "value"]
    first_df = ingestion.upsert_revisions(spark, awkward_dir, output_dir=tmp_path)
    second_df = ingestion.upsert_revisions(spark, awkward_dir, output_dir=tmp_path)
    stored_df = RunContext(spark, awkward_dir, tmp_path).store.read()

    assert_same_rows(second_df.select(columns), first_df.select(columns))
    assert_same_rows(
        stored_df.filter("zone_id <> 99 AND series <> 'Load '"),
        first_df.select(columns),
    )
    assert "INSERTED" not in column(second_df, "merge_action")
    assert not stored_df.filter("zone_id = 99").isEmpty()


def test_replay_matches_sequential_syncs_and_is_resumable(spark, tmp_path):
    rng, points, expected = Random(7), [], {}
    window_end, resume_at = ts("2024-01-02"), ts("2024-01-01")
    for request_id in range(1, 150):
        window_end += rng.choice([-2, 0, 1, 1, 1, 2, 3, 9]) * HOUR / 4
        timestamps = [
            window_end - offset * HOUR / 4 for offset in range(12) if rng.random() < 0.8
        ]
        points += landed(
            [
                (1, "da_prices", timestamp, float(request_id))
                for timestamp in timestamps
            ],
            request_id,
        )
        if new_timestamps := [
            timestamp for timestamp in timestamps if timestamp >= resume_at
        ]:
            expected |= dict.fromkeys(new_timestamps, float(request_id))
            resume_at = max(new_timestamps) + HOUR
    input_dir = write_tables(
        tmp_path / "data", market_zones=[zone()], feed_points=points
    )
    partial_dir = copy_tables(
        input_dir,
        tmp_path / "early",
        feed_points=lambda table: table.filter(pc.field("request_id") < 70),
    )

    def collect_prices(df) -> list[tuple]:
        return [(row[STAMP], row["value"]) for row in records(df, STAMP)]

    assert collect_prices(ingestion.replay_price_syncs(spark, input_dir)) == sorted(
        expected.items()
    )
    initial_prices = collect_prices(
        ingestion.replay_price_syncs(spark, partial_dir, output_dir=tmp_path)
    )
    resumed_prices = collect_prices(
        ingestion.replay_price_syncs(spark, input_dir, output_dir=tmp_path)
    )
    assert initial_prices + resumed_prices == sorted(expected.items())
    assert collect_prices(
        RunContext(spark, input_dir, tmp_path).store.read()
    ) == sorted(expected.items())


def test_rejected_responses_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    points_df = ingestion.localize_responses(spark, awkward_dir, output_dir=tmp_path)
    rejected_rows = read_output_json(tmp_path / "reports/rejected_responses")

    dst_timestamps = column(points_df.filter("response_id = 0"), STAMP, "point_no")
    assert dst_timestamps == [ts("2024-10-26 23:00") + hour * HOUR for hour in range(4)]
    assert {row["response_id"]: row["reason"] for row in rejected_rows} == {
        **dict.fromkeys([3, 4, 5, 7], "AMBIGUOUS_TIME"),
        9: "NONEXISTENT_TIME",
        **dict.fromkeys([11, 20], "REPEATED_UTC_STAMP"),
        **dict.fromkeys([13, 14], "MISSING_TIME"),
        21: "UNLISTED_ZONE",
    }


def test_rejected_cache_files_and_rows_are_quarantined(spark, tmp_path):
    timestamp = "2024-01-01T01:00:00+01:00"
    cache_rows = [
        (1, 1, 1, "load", timestamp, 1.0, None, 2.0, None, None),
        (1, 2, 1, "load", "n/a", 1.0, None, 3.0, None, None),
        (1, 3, 1, "load", None, 1.0, None, 4.0, None, None),
        (2, 1, 1, "load", timestamp, None, None, None, 5.0, None),
        (2, 2, 1, "load", timestamp, None, None, None, 6.0, None),
        (3, 1, 9, "load", timestamp, 7.0, None, None, None, None),
    ]
    input_dir = write_tables(
        tmp_path / "data", market_zones=[zone()], legacy_cache=cache_rows
    )
    imported_df = ingestion.import_legacy_cache(spark, input_dir, output_dir=tmp_path)

    assert [(row[STAMP], row["value"]) for row in records(imported_df)] == [
        (ts("2024-01-01"), 2.0)
    ]
    rejected_rows = read_output_json(tmp_path / "reports")
    assert Counter((row["file_id"], row["reason"]) for row in rejected_rows) == {
        (1, "UNREADABLE_TIME"): 1,
        (1, "MISSING_TIME"): 1,
        (2, "NO_VALUE_COLUMN"): 1,
        (3, "UNLISTED_ZONE"): 1,
    }
