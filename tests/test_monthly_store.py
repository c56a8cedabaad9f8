"""Tests for the monthly store: partition overwrites, partition pruning and crash recovery."""

import re
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    arrow_table,
    assert_same_rows,
    ts,
    hourly_rows,
    query,
    records,
    write_tables,
    read_output_json,
    zone,
)
from tests.test_ingestion import landed
from tests.test_plans import find_scans
from wattcurve.operators import sync
from wattcurve.plans import ingestion_sql
from wattcurve.plans.monthly import (
    backfill_monthly_store,
    maintain_monthly_store,
    get_monthly_store,
    repair_monthly_store,
)
from wattcurve.plans.shared_sql import SHARED_CTES
from wattcurve.run import RunContext
from wattcurve.sources import market_data
from wattcurve.sources.monthly_store import MonthlyStore

STAMP = "delivery_start_utc"
MONTH = "delivery_month"
COLUMNS = ["zone_id", "series", STAMP, "value"]
DEC, JAN, FEB, MAR = date(2023, 12, 1), *(date(2024, month, 1) for month in (1, 2, 3))

ZONES = [zone(1, end="2024-03-15")]
STORED = [
    *hourly_rows("da_prices", [1.0, 2.0], "2023-12-31 23:00"),
    *2 * hourly_rows("da_prices", [None], "2024-02-29 22:00"),
    *hourly_rows("load", [5.0], "2024-02-01"),
    *hourly_rows("wind", [6.0], "2024-03-31 23:00"),
    *hourly_rows("wind", [7.0], "2024-01-05", zone_id=2),
]
POINTS = landed(hourly_rows("da_prices", [9.0, 3.0, 4.0], "2024-02-29 22:00"))
SYNCED_VALUES = [2.0, None, 3.0, 4.0, 5.0, 6.0]


@pytest.fixture
def job(spark, tmp_path):
    """Return a function that syncs the given tables into the same store on every call."""

    def run_sync(**tables):
        data_dir = write_tables(tmp_path / "data", **{"market_zones": ZONES, **tables})
        return maintain_monthly_store(spark, data_dir, output_dir=tmp_path)

    return partial(run_sync, hourly_series=STORED)


@pytest.fixture
def store(spark, tmp_path) -> MonthlyStore:
    return get_monthly_store(RunContext(spark, str(tmp_path / "data"), tmp_path))


def partition_file_mtimes(root, month: date) -> dict:
    files = root.glob(f"store/monthly/*/{MONTH}={month}/part-*")
    return {file: file.stat().st_mtime_ns for file in files}


def write_unindexed_file(root, month: date, rows: list[tuple]) -> None:
    """Simulate an external writer by adding a file to a partition without updating the index."""
    file = root / f"store/monthly/rows/{MONTH}={month}/added.parquet"
    pq.write_table(arrow_table("hourly_series", rows), file)


def values(table) -> list:
    return [row["value"] for row in records(table, "zone_id", "series", STAMP)]


def test_sync_rewrites_only_changed_partitions(job, tmp_path):
    job()
    before = {
        month: partition_file_mtimes(tmp_path, month) for month in (DEC, JAN, FEB, MAR)
    }
    summary = records(job(feed_points=POINTS).drop("zone_id"), "series", MONTH)

    resume_ts = ts("2024-03-01 01:00")
    assert [tuple(row.values()) for row in summary] == [
        ("da_prices", DEC, 0, 0, 1, None, "DROPPED", resume_ts),
        ("da_prices", JAN, 1, 0, 0, ts("2024-01-01"), "UNCHANGED", resume_ts),
        ("da_prices", FEB, 2, 1, 0, ts("2024-02-29 23:00"), "CHANGED", resume_ts),
        ("da_prices", MAR, 1, 1, 0, ts("2024-03-01"), "CREATED", resume_ts),
        ("load", FEB, 1, 0, 0, ts("2024-02-01"), "UNCHANGED", ts("2024-02-01 01:00")),
        ("wind", MAR, 1, 0, 0, ts("2024-03-31 23:00"), "UNCHANGED", None),
    ]
    after = {month: partition_file_mtimes(tmp_path, month) for month in before}
    assert all(before.values()) and [m for m in before if before[m] == after[m]] == [
        JAN
    ]
    assert values(pq.read_table(tmp_path / "store/monthly/rows")) == SYNCED_VALUES

    assert {row["change_type"] for row in job(feed_points=POINTS).collect()} == {
        "UNCHANGED"
    }
    assert {month: partition_file_mtimes(tmp_path, month) for month in before} == after


def test_incremental_fetch_requests_only_data_missing_from_index(
    spark, store, tmp_path
):
    # Synthetic data for a fake source with one price in February and one in March.
    prices = {ts("2024-02-29 22:00"): 9.0, ts("2024-03-20"): 4.0}

    def fake_source(chunk):
        requested = [
            timestamp for timestamp in prices if chunk.start <= timestamp < chunk.end
        ]
        points = [
            {STAMP: timestamp, "value": prices[timestamp]} for timestamp in requested
        ]
        response = points if chunk.series == "da_prices" else []
        return pa.Table.from_pylist(response, market_data.POINTS)

    january_rows = hourly_rows("da_prices", [2.0], "2024-01-31 23:00")
    data_dir = write_tables(
        tmp_path / "data", market_zones=ZONES, hourly_series=january_rows
    )
    for _ in range(2):
        maintain_monthly_store(spark, data_dir, fake_source, output_dir=tmp_path)

    assert values(store.rows()) == [2.0, 9.0, 4.0]
    fetch_log = (
        RunContext(spark, data_dir, tmp_path)
        .landed("fetch_log")
        .filter("status = 'OK'")
    )
    assert [row["chunk_start"] for row in records(fetch_log, "request_id")] == [
        FEB,
        MAR,
        MAR,
    ]


def test_backfill_rewrites_only_partitions_with_changed_values(
    spark, job, store, tmp_path
):
    unchanged = hourly_rows("da_prices", [2.0])
    gap_rows = hourly_rows("wind", [8.0], "2024-03-05")
    job(feed_points=POINTS + landed(unchanged + gap_rows, 2))
    january_mtimes = partition_file_mtimes(tmp_path, JAN)
    backfill = partial(
        backfill_monthly_store, spark, f"{tmp_path}/data", output_dir=tmp_path
    )

    expected = [(1, "da_prices", FEB, 0, 1, None), (1, "wind", MAR, 1, 0, None)]
    assert sorted(backfill().collect()) == expected
    assert values(store.rows()) == [2.0, 9.0, 3.0, 4.0, 5.0, 8.0, 6.0]
    assert store.index().groupBy().sum("stored_rows").first()[0] == 7
    assert (
        partition_file_mtimes(tmp_path, JAN) == january_mtimes and backfill().isEmpty()
    )


def test_repair_rewrites_corrupt_partitions_so_sync_can_restore_lost_rows(
    spark, job, store, tmp_path
):
    job(feed_points=POINTS)
    january_mtimes = partition_file_mtimes(tmp_path, JAN)
    for file in tmp_path.glob(f"store/monthly/rows/{MONTH}={MAR}/part-*"):
        file.unlink()
    duplicate = hourly_rows("load", [5.0], "2024-02-01")
    misfiled = hourly_rows("wind", [6.0], "2024-03-31 23:00")
    write_unindexed_file(
        tmp_path, FEB, duplicate + misfiled + hourly_rows("solar", [8.0], "2024-02-02")
    )
    repair = partial(
        repair_monthly_store, spark, f"{tmp_path}/data", output_dir=tmp_path
    )

    assert sorted(repair().drop("zone_id").collect()) == [
        ("da_prices", JAN, 1, 1, 0, 0, "OK"),
        ("da_prices", FEB, 2, 2, 0, 0, "OK"),
        ("da_prices", MAR, 1, 0, 0, 0, "LOST"),
        ("load", FEB, 1, 2, 1, 0, "REPEATED"),
        ("solar", FEB, 0, 1, 0, 0, "UNINDEXED"),
        ("wind", FEB, 0, 1, 0, 1, "MISFILED"),
        ("wind", MAR, 1, 0, 0, 0, "LOST"),
    ]
    assert {row["status"] for row in repair().collect()} == {"OK"}
    assert (
        values(store.rows([MAR])) == [6.0]
        and partition_file_mtimes(tmp_path, JAN) == january_mtimes
    )

    job(feed_points=POINTS)
    assert values(store.rows()) == [2.0, None, 3.0, 4.0, 5.0, 8.0, 6.0]


def test_repair_fails_on_conflicting_duplicates(spark, job, store, tmp_path):
    job()
    write_unindexed_file(tmp_path, FEB, hourly_rows("load", [50.0], "2024-02-01"))
    with pytest.raises(Exception, match="Repeated UTC stamp"):
        repair_monthly_store(spark, f"{tmp_path}/data", output_dir=tmp_path)
    [issue] = read_output_json(tmp_path / "reports/damaged_store_months")
    assert (issue["series"], issue["status"]) == ("load", "REPEATED")
    assert sorted(values(store.rows().filter("series = 'load'"))) == [5.0, 50.0]


def test_sync_loads_history_for_newly_added_zone(job, store):
    job(feed_points=POINTS)
    job(market_zones=[*ZONES, zone(2)])
    assert values(store.rows()) == [*SYNCED_VALUES, 7.0]
    assert values(store.rows([JAN])) == [2.0, 7.0]


def test_incremental_sync_scans_only_changed_partitions(job, tmp_path, executed_plans):
    job(feed_points=POINTS)
    new_points = arrow_table(
        "feed_points", landed(hourly_rows("solar", [8.0], "2024-03-02"))
    )
    pq.write_table(new_points, tmp_path / "data/feed_points.parquet")
    plans = executed_plans(
        partial(maintain_monthly_store, output_dir=tmp_path), f"{tmp_path}/data"
    )

    [scan] = find_scans(plans, "monthly/rows")
    assert re.search(rf"PartitionFilters: \[.*{MONTH}#\d+ = 2024-03-01", scan)
    assert not find_scans(plans, "hourly_series")


def test_interrupted_overwrite_leaves_store_consistent(
    spark, job, store, tmp_path, monkeypatch
):
    def fail_mid_overwrite(self, name: str, _) -> None:
        for file in tmp_path.glob(f"store/monthly/{name}/{MONTH}={FEB}/part-*"):
            file.write_bytes(b"cut off")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthlyStore, "_overwrite", fail_mid_overwrite)
        job(feed_points=POINTS)
    assert values(store.rows()) == SYNCED_VALUES
    assert_same_rows(store.latest_stamps(), sync.latest_stamps(store.rows()))
    with pytest.raises(RuntimeError, match="stopped"):
        store.rewrite([JAN], store.rows([JAN]))

    job(feed_points=POINTS)
    assert values(pq.read_table(tmp_path / "store/monthly/rows")) == SYNCED_VALUES
    index = pq.read_table(tmp_path / "store/monthly/index")
    assert sum(index["stored_rows"].to_pylist()) == len(SYNCED_VALUES)


def test_failure_before_commit_leaves_store_unchanged(job, store):
    job(feed_points=POINTS)
    with pytest.raises(Exception, match="Repeated UTC stamp"):
        store.put(store.rows([JAN]).union(store.rows([JAN])))
    store.complete()
    assert values(store.rows()) == SYNCED_VALUES


def test_store_contains_exactly_the_synced_rows(spark, awkward_dir, store, tmp_path):
    maintain_monthly_store(spark, awkward_dir, output_dir=tmp_path)
    synced_sql = (
        f"{SHARED_CTES}{ingestion_sql.SYNCED} SELECT {', '.join(COLUMNS)} FROM synced"
    )
    assert_same_rows(store.rows().select(COLUMNS), query(awkward_dir, synced_sql))
    assert_same_rows(store.latest_stamps(), sync.latest_stamps(store.rows()))
    for file in tmp_path.glob("store/monthly/rows/*/part-*"):
        keys = [
            tuple(row.values())
            for row in pq.read_table(file, columns=COLUMNS[:3]).to_pylist()
        ]
        assert keys == sorted(keys)
