"""Tests for migrating cache files and run folders, using synthetic valid and corrupt files."""

import json
from datetime import date
from math import nan

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import ts, records, write_tables, read_output_json, zone
from wattcurve import cli
from wattcurve.plans import ingestion, migration

STAMP = "delivery_start_utc"
ONE = ts("2024-03-10 01:00")
TWO = ts("2024-03-10 02:00")


def cache_path(root, file_id: int, series: str = "load", zone_id: int = 1):
    folder = root / f"cache_files/zone_id={zone_id}/series={series}/file_id={file_id}"
    folder.mkdir(parents=True)
    return folder / f"{series}.parquet"


def write_cache(path, timestamps: list, **columns: list) -> None:
    base_columns = {
        "row_no": pa.array(range(1, len(timestamps) + 1), pa.int32()),
        "delivery_start": pa.array(timestamps, pa.string()),
    }
    value_columns = {
        name: pa.array(values, pa.float64()) for name, values in columns.items()
    }
    pq.write_table(pa.table(base_columns | value_columns), path)


def read_imported_rows(root) -> list[tuple]:
    rows = records(pq.read_table(root / ingestion.IMPORTED_CACHE), "series", STAMP)
    return [(row["series"], row[STAMP], row["value"], row["file_id"]) for row in rows]


def test_each_cache_file_is_read_with_its_own_schema(spark, tmp_path):
    input_dir = write_tables(tmp_path, market_zones=[zone()])
    timestamps = [str(ONE), f"{TWO}Z"]
    write_cache(
        cache_path(tmp_path, 1),
        [*timestamps, "n/a"],
        value=[1.0, 2.0, 3.0],
        wind_mw=[9, 9, 9],
    )
    write_cache(
        cache_path(tmp_path, 2),
        [f"{TWO}+01:00"] * 2,
        value=[4, 5],
        load_mw=[None, None],
    )
    write_cache(cache_path(tmp_path, 3), [timestamps[1], None], wind_mw=[6.0, 7.0])
    write_cache(cache_path(tmp_path, 3, "wind"), timestamps, wind_mw=[nan, 7.0])
    write_cache(cache_path(tmp_path, 4, zone_id=9), [None], load_mw=[8.0])

    summary_df = migration.migrate_cache_folder(spark, input_dir, output_dir=tmp_path)

    assert [
        tuple(row.values()) for row in records(summary_df, "file_id", "series")
    ] == [
        (1, 1, "load", "value", "OK", 3, 1, ONE, TWO, 1, 2.0),
        (2, 1, "load", "load_mw", "OK", 2, 0, ONE, ONE, 1, None),
        (3, 1, "load", None, "NO_VALUE_COLUMN", 2, 1, TWO, TWO, 0, None),
        (3, 1, "wind", "wind_mw", "OK", 2, 0, ONE, TWO, 2, 7.0),
        (4, 9, "load", "load_mw", "UNLISTED_ZONE", 1, 1, None, None, 0, None),
    ]
    assert read_imported_rows(tmp_path) == [
        *[("load", ONE, None, 2), ("load", TWO, 2.0, 1)],
        *[("wind", ONE, None, 3), ("wind", TWO, 7.0, 3)],
    ]
    rejected_rows = read_output_json(tmp_path / "reports")
    assert {
        row["reason"]: row["path"].partition("cache_files/")[2] for row in rejected_rows
    } == {
        "UNREADABLE_TIME": "zone_id=1/series=load/file_id=1/load.parquet",
        "NO_VALUE_COLUMN": "zone_id=1/series=load/file_id=3/load.parquet",
        "UNLISTED_ZONE": "zone_id=9/series=load/file_id=4/load.parquet",
    }


def test_imports_pandas_parquet_files_with_datetime_index(spark, tmp_path, monkeypatch):
    input_dir = write_tables(tmp_path / "data", market_zones=[zone()])
    legacy_dir = tmp_path / "old [cache]"
    timestamps = pd.DatetimeIndex([ONE, TWO, TWO], name=STAMP)
    indexes = {
        "da_prices": timestamps.as_unit("ns").tz_localize("UTC"),
        "load": timestamps.as_unit("us").tz_localize("UTC").tz_convert("Europe/Berlin"),
        "solar": timestamps.as_unit("ms"),
    }
    for series, index in indexes.items():
        pdf = pd.DataFrame(
            {"delivery_start_local": index, "value": [1.0, 2.0, 3.0]}, index
        )
        pdf.astype({"value": "float32"}).to_parquet(cache_path(legacy_dir, 1, series))

    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli_args = [
        "--data",
        input_dir,
        "--output",
        str(tmp_path),
        "--folder",
        str(legacy_dir / "cache_files"),
    ]
    cli.main(["migrate_cache_folder", *cli_args])

    expected_rows = [(ONE, 1.0, 1), (TWO, 3.0, 1)]
    assert read_imported_rows(tmp_path) == [
        (series, *row) for series in indexes for row in expected_rows
    ]


def test_non_parquet_file_fails_import_with_path_in_error(spark, tmp_path):
    cache_path(tmp_path, 7).write_text("delivery_start,value\n")
    with pytest.raises(Exception, match="file_id=7"):
        migration.migrate_cache_folder(
            spark, write_tables(tmp_path, market_zones=[zone()])
        )


def test_corrupt_document_does_not_affect_other_documents(spark, tmp_path):
    metrics = {
        "extra_trees_validation": {"mae": 1.5, "rmse": 2},
        "naive_holdout": {"mae": 9.25},
    }
    curve = {
        "scenario": {
            "output_type": "SCENARIO_FAIR_VALUE",
            "month_ahead_baseload_eur_mwh": -0.125,
        },
        "production": {
            "output_type": "PRODUCTION",
            "da_peak_eur_mwh": 61.23456,
            "né": [1],
        },
        "forecast_date": "2024-03-11",
    }
    summary = json.dumps({"all_checks_passed": False, "series": {}}, indent=2)
    files = {
        "run_id=1/qa_summary.json": summary,
        "run_id=1/metrics.json": json.dumps(metrics, indent=4).replace("\n", "\r\n"),
        "run_id=1/curve_view.json": json.dumps(curve, indent=2, ensure_ascii=False),
        "run_id=1/submission.csv": "id,y_pred\n",
        "run_id=1/logs/metrics.json": "{}",
        "run_id=2/qa_summary.json": summary[:-1],
        "run_id=2/metrics.json": "",
        "run_id=2/curve_view.json": json.dumps([curve]),
        "run_id=3/metrics.json": "",
    }
    for name, text in files.items():
        file = tmp_path / "old runs/zone_id=7" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
    archived_runs = [(run_id, 7, ONE, summary, None, None) for run_id in (1, 4)]
    input_dir = write_tables(tmp_path, run_archive=archived_runs)
    runs_dir = str(tmp_path / "old runs")

    result_df = migration.migrate_run_folders(
        spark, input_dir, runs_dir, output_dir=tmp_path
    )

    history = records(result_df, "run_id")
    assert [tuple(row.values())[:5] for row in history] == [
        (1, 7, "OK", "INCOMPLETE", "OK"),
        (2, 7, "INVALID", "EMPTY", "INVALID"),
        (3, 7, "MISSING", "EMPTY", "MISSING"),
        (4, 7, "MISSING", "MISSING", "MISSING"),
    ]
    valid_run, *other_runs = (tuple(row.values())[5:] for row in history)
    assert valid_run[:6] == (False, 1.5, 2.0, None, 9.25, date(2024, 3, 11))
    assert valid_run[6:] == (None, 61.23456, None, None, None, -0.125)
    assert set(other_runs) == {(None,) * 12}
    rejected_rows = read_output_json(tmp_path / "reports/unreadable_run_files")
    assert {
        row["path"].partition("zone_id=7/")[2]: row["text"] for row in rejected_rows
    } == {name: text for name, text in files.items() if not name.startswith("run_id=1")}
