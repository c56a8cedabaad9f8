import re
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import ts
from wattcurve.functions import calendar, clock, hour_masks
from wattcurve.functions.documents import parse_json_document
from wattcurve.functions.signals import signal_columns, confidence_columns
from wattcurve.settings import SignalSettings
from wattcurve.sources.tables import create_small_dataframe


def evaluate(spark, expression, values, data_type="string") -> list:
    """Evaluate the expression with each value in column x and tz_name set to Europe/Berlin."""
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    result_df = df.withColumn("tz_name", F.lit("Europe/Berlin")).select(expression)
    return result_df.toArrow().column(0).to_pylist()


def test_timestamp_functions_ignore_session_timezone_dst(spark):
    timestamps = [ts("2024-03-10 02:45"), ts("1969-12-31 23:59:59.5")]
    assert evaluate(spark, clock.floor_hour("x"), timestamps, "timestamp_ntz") == [
        ts("2024-03-10 02:00"),
        ts("1969-12-31 23:00"),
    ]
    assert evaluate(spark, clock.format_utc("x"), timestamps, "timestamp_ntz") == [
        "2024-03-10 02:45:00+00:00",
        "1969-12-31 23:59:59.500000+00:00",
    ]


def test_forecast_origin_is_local_noon_on_previous_day(spark):
    days = [date(2025, 1, 1), date(2025, 3, 31), date(2024, 10, 28)]
    assert evaluate(spark, calendar.forecast_origin("x"), days, "date") == [
        ts("2024-12-31 11:00"),
        ts("2025-03-30 10:00"),
        ts("2024-10-27 11:00"),
    ]


def test_timestamp_parsing_is_strict(spark):
    expected = {
        "2024-10-27T02:00:00+02:00": ts("2024-10-27 00:00"),
        "2024-10-27 02:00:00-00:45": ts("2024-10-27 02:45"),
        "2024-10-27T02:00:00Z": ts("2024-10-27 02:00"),
        "2024-02-30 00:00:00": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01 00:00:00\n": None,
        "2024-01-01": None,
    }
    assert evaluate(spark, clock.parse_instant("x"), expected) == list(
        expected.values()
    )


def test_bitmasks_decode_to_hour_ranges(spark):
    rng = Random(3)
    masks = [1, 2**23, 2**24 - 1, *(rng.randrange(1, 2**24) for _ in range(200))]
    day = F.lit(-2)
    decoded = F.struct(
        hour_masks.first_hour(day, "x").alias("first"),
        hour_masks.last_hour(day, "x").alias("last"),
        hour_masks.contiguous_ranges(day, "x").alias("stretches"),
    )
    for mask, actual in zip(masks, evaluate(spark, decoded, masks, "int")):
        bit_runs = re.finditer("1+", f"{mask:024b}"[::-1])
        expected = [(run.start() - 48, run.end() - 49) for run in bit_runs]
        assert [
            tuple(hour_range.values()) for hour_range in actual["stretches"]
        ] == expected
        assert (actual["first"], actual["last"]) == (expected[0][0], expected[-1][1])


def test_parses_only_single_well_formed_json_objects(spark):
    invalid = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        "{'a': 1}",
        '[{"a": 1}]',
        "{},{}",
        "null",
        "",
    ]
    invalid += ['{"a":1}],"x":[', '{"a":1}],"x":[{}', '{"a":1},{"seal":""}]}']
    valid = {'{"a": 1, "seal": [2]}': {"a": 1}, ' {\n"b": "]}"} ': {"a": None}}
    parsed = parse_json_document("x", "a int")
    assert evaluate(spark, parsed, [*invalid, None]) == [None] * (len(invalid) + 1)
    assert evaluate(spark, parsed, valid) == list(valid.values())


@pytest.mark.parametrize(
    ("passed", "width", "rmse", "product", "price", "signal", "edge"),
    [
        (False, 99.0, 8.0, "DA_PEAK", None, "NO_QUOTE_PROVIDED", None),
        (False, 10.0, 8.0, "DA_PEAK", 10.0, "MANUAL_REVIEW", None),
        (True, 30.5, 8.0, "DA_BASELOAD", 10.0, "MANUAL_REVIEW", None),
        (True, 30.0, 8.0, None, 10.0, "PRODUCT_MISMATCH", None),
        (True, 30.0, 8.0, "DA_BASELOAD", 45.5, "BUY", 4.5),
        (True, 30.0, 8.0, "DA_BASELOAD", 46.0, "NEUTRAL", 4.0),
        (None, None, None, "DA_BASELOAD", 55.0, "NEUTRAL", -5.0),
        (None, None, None, "DA_BASELOAD", 55.5, "SELL", -5.5),
    ],
)
def test_signal_and_edge_for_fair_value_of_50(
    spark, passed, width, rmse, product, price, signal, edge
):
    schema = "passed boolean, width double, rmse double, product string, price_eur_mwh double"
    df = create_small_dataframe(spark, [(passed, width, rmse, product, price)], schema)
    confidence_df = df.withColumns(
        confidence_columns("passed", "width", "rmse", SignalSettings())
    )
    actual = confidence_df.withColumns(signal_columns(F.lit(50.0))).first()
    assert (actual["signal"], actual["edge_eur_mwh"]) == (signal, edge)
