"""Test helpers for building small tables, querying them with SQL and comparing results."""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wattcurve.plans.features_sql import USABLE_ROWS

HOUR = timedelta(hours=1)

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_NUMBER = pa.float64()
_DAY, _TIME = pa.date32(), pa.timestamp("us")
_LOCAL_POINT = pa.struct({"local_time": _TIME, "readings": pa.list_(_NUMBER)})

TABLE_SCHEMAS = {
    "market_zones": dict(
        zone_id=_ID,
        zone_name=_TEXT,
        area_code=_TEXT,
        tz_name=_TEXT,
        **dict.fromkeys(
            ["range_start", "range_end", "train_end", "validation_end"], _DAY
        ),
    ),
    "hourly_series": dict(
        zone_id=_ID, series=_TEXT, delivery_start_utc=_TIME, value=_NUMBER
    ),
    "fetch_log": dict(
        **dict.fromkeys(["request_id", "pull_id", "zone_id"], _ID),
        series=_TEXT,
        chunk_start=_DAY,
        attempt=_INT,
        requested_at=_TIME,
        status=_TEXT,
        error_text=_TEXT,
    ),
    "feed_points": dict(
        zone_id=_ID,
        series=_TEXT,
        delivery_start_utc=_TIME,
        value=_NUMBER,
        published_at=_TIME,
        pulled_at=_TIME,
        request_id=_ID,
        point_no=_INT,
    ),
    "local_responses": dict(
        response_id=_ID,
        zone_id=_ID,
        series=_TEXT,
        column_names=pa.list_(_TEXT),
        points=pa.list_(_LOCAL_POINT),
    ),
    "legacy_cache": dict(
        file_id=_ID,
        row_no=_INT,
        zone_id=_ID,
        series=_TEXT,
        delivery_start=_TEXT,
        **dict.fromkeys(
            ["value", "da_price_eur_mwh", "load_mw", "wind_mw", "solar_mw"], _NUMBER
        ),
    ),
    "price_forecasts": dict(
        zone_id=_ID, model=_TEXT, delivery_start_utc=_TIME, y_pred=_NUMBER
    ),
    "market_quotes": dict(
        quote_id=_ID,
        zone_id=_ID,
        delivery_date=_DAY,
        product=_TEXT,
        price_eur_mwh=_NUMBER,
        quoted_at=_TIME,
    ),
    "run_archive": dict(
        run_id=_ID,
        zone_id=_ID,
        finished_at=_TIME,
        qa_summary=_TEXT,
        metrics=_TEXT,
        curve_doc=_TEXT,
    ),
    "commentary_calls": dict(
        call_id=_ID,
        zone_id=_ID,
        timestamp_utc=_TIME,
        forecast_date=_TEXT,
        model=_TEXT,
        temperature=_NUMBER,
        **dict.fromkeys(["system_prompt", "context_json", "response_text"], _TEXT),
        **dict.fromkeys(
            ["prompt_tokens", "completion_tokens", "total_tokens", "latency_ms"], _INT
        ),
        success=pa.bool_(),
        error_text=_TEXT,
    ),
}


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def copy_tables(source_dir: str, folder: Path, without=(), **transforms) -> str:
    """Copy the input tables except those in ``without``, applying any per-table transforms."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS.keys() - without:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        transformed = transforms[name](table) if name in transforms else table
        pq.write_table(transformed, folder / f"{name}.parquet")
    return str(folder)


def zone(
    zone_id: int = 1,
    start: str = "2024-01-01",
    train_end: str = "2024-01-10",
    validation_end: str = "2024-01-20",
    end: str = "2024-01-31",
    tz_name: str = "Europe/Berlin",
) -> tuple:
    dates = map(date.fromisoformat, (start, end, train_end, validation_end))
    return (zone_id, f"Zone {zone_id}", f"AREA-{zone_id}", tz_name, *dates)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def hourly_rows(
    name: str, values, start: str = "2024-01-01", zone_id: int = 1
) -> list[tuple]:
    """Build consecutive hourly rows for a series or a forecast model."""
    return [
        (zone_id, name, ts(start) + index * HOUR, value)
        for index, value in enumerate(values)
    ]


def query(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def load_usable_rows(data_dir: str) -> pd.DataFrame:
    """Load the rows usable for modeling via the reference SQL, sorted by zone and time."""
    rows = query(data_dir, USABLE_ROWS).to_pandas()
    return rows.sort_values(["zone_id", "delivery_start_utc"], ignore_index=True)


def records(result: DataFrame | pa.Table, *sort_cols: str) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sorted_table = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    )
    return sorted_table.to_pylist()


def column(result: DataFrame, name: str, *sort_cols: str) -> list:
    return [record[name] for record in records(result, *sort_cols)]


def is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and is_close(
            [*actual.values()], [*expected.values()]
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_cols = [
        field.name
        for field in expected.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    for actual_row, expected_row in zip(
        records(actual, *sort_cols), records(expected, *sort_cols)
    ):
        assert actual_row == expected_row or is_close(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"


def read_output_text(folder: Path) -> str:
    """Concatenate the contents of all part files under ``folder``, sorted by path."""
    return "".join(
        file.read_text(encoding="utf-8") for file in sorted(folder.rglob("part-*"))
    )


def read_output_json(folder: Path) -> list[dict]:
    return [json.loads(line) for line in read_output_text(folder).split("\n") if line]
