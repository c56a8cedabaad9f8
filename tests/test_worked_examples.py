"""Run jobs on small synthetic inputs and compare the output with hand-calculated results.

The test zone uses Berlin time (UTC+1) and covers January 2024. The training split ends on the 10th
and the validation split on the 20th.
"""

from datetime import date
from math import cos, nan, pi, sin, sqrt

import pytest

from tests.helpers import ts, hourly_rows, is_close, records, write_tables, zone
from wattcurve.jobs import JOBS
from wattcurve.names import ALL_SERIES

MONTH_END = ts("2024-01-31 23:00")


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that checks a job's output, without zone_id and sorted by leading columns."""

    def assert_job_output(
        name: str, expected: list[tuple], where: str = "true", **tables
    ) -> None:
        data_dir = write_tables(tmp_path, **{"market_zones": [zone()], **tables})
        result_df = JOBS[name](spark, data_dir).filter(where).drop("zone_id")
        sort_columns = [
            name
            for name, dtype in result_df.dtypes[:3]
            if not dtype.startswith("array")
        ]
        actual = [list(row.values()) for row in records(result_df, *sort_columns)]
        assert is_close(actual, list(map(list, expected))), actual

    return assert_job_output


def jan(day: int, time: str = "00:00"):
    return ts(f"2024-01-{day:02d} {time}")


def make_feed_point(
    series, timestamp, value, request=1, number=1, pulled=jan(1), published=None
) -> tuple:
    return 1, series, timestamp, value, published, pulled, request, number


def make_fetch_log_row(number, series, month, status, error=None) -> tuple:
    return (
        number,
        1,
        1,
        series,
        date.fromisoformat(f"{month}-01"),
        1,
        jan(1),
        status,
        error,
    )


def test_missing_windows(check):
    series_rows = [
        (1, "da_prices", jan(31, "20:15"), None),
        (1, "load", MONTH_END, 1.0),
        (1, "wind", ts("2023-06-01"), 1.0),
    ]
    expected = [
        ("da_prices", jan(31, "20:15"), jan(31, "21:15"), MONTH_END, 2),
        ("load", MONTH_END, None, None, 0),
        ("solar", None, jan(1), MONTH_END, 744),
        ("wind", ts("2023-06-01"), jan(1), MONTH_END, 744),
    ]
    check(
        "missing_windows",
        expected,
        market_zones=[zone(end="2024-01-25")],
        hourly_series=series_rows,
    )


def test_source_modes(check):
    expected = [
        ("da_prices", 1, 0, "STALE_CACHE", None),
        ("load", 1, 0, "CACHE_COMPLETE", None),
        ("solar", 0, 0, "NO_LIVE_OR_CACHE", "second"),
        ("wind", 0, 1, "LIVE_PULL", None),
    ]
    check(
        "source_modes",
        expected,
        hourly_series=[(1, "da_prices", jan(5), 1.0)] * 2
        + [(1, "load", MONTH_END, None)],
        feed_points=[
            make_feed_point("da_prices", jan(6), 2.0, request=2),
            *(
                make_feed_point("wind", jan(6), None, request=9, number=n)
                for n in (1, 2)
            ),
        ],
        fetch_log=[
            make_fetch_log_row(1, "da_prices", "2023-12", "NO_DATA"),
            make_fetch_log_row(2, "da_prices", "2024-01", "OK"),
            make_fetch_log_row(3, "solar", "2024-01", "ERROR", "first"),
            make_fetch_log_row(4, "solar", "2024-01", "ERROR", "second"),
        ],
    )


DUPLICATE_POINTS = [
    *[make_feed_point("load", jan(5), nan, request=1, number=7)] * 2,
    make_feed_point("load", jan(5), 3.0, request=2),
    make_feed_point("load", jan(5), 4.0, request=3, pulled=jan(2)),
    make_feed_point("wind", jan(5), 5.0, request=4),
]


def test_merge_pull_chunks(check):
    expected = [
        ("load", jan(1), jan(5), None, 1, 7, 1),
        ("load", jan(2), jan(5), 4.0, 3, 1, 0),
        ("wind", jan(1), jan(5), 5.0, 4, 1, 0),
    ]
    check("merge_pull_chunks", expected, feed_points=DUPLICATE_POINTS)


def test_feed_duplicates(check):
    expected = [("load", 4, 1, 3, 1, 1, False), ("wind", 1, 1, 0, 0, 0, True)]
    check("feed_duplicates", expected, feed_points=DUPLICATE_POINTS)


def test_daily_coverage(check):
    series_rows = hourly_rows("load", [1.0] * 29 + [None, nan]) * 2 + [
        (1, "load", jan(2, "12:30"), 1.0)
    ]
    expected = [
        ("load", date(2024, 1, 1), 23, 23, 0, 0, 100.0, False),
        ("load", date(2024, 1, 2), 24, 6, 2, 16, 25.0, True),
        ("load", date(2024, 1, 3), 24, 0, 0, 24, 0.0, True),
    ]
    first_days_filter = "series = 'load' AND delivery_date_local < '2024-01-04'"
    check("daily_coverage", expected, first_days_filter, hourly_series=series_rows)


def test_outlier_summary(check):
    """After 24 equal values, a different one has a z-score of 4.8; -5000 violates both rules."""
    series_rows = [
        *hourly_rows("da_prices", [-200.0, 1000.0, 1000.5]),
        *hourly_rows("load", [100.0] * 24 + [200.0, -5000.0]),
        *hourly_rows("wind", [-1.0] * 7) * 2,
    ]

    def make_samples(*outliers: tuple) -> list[dict]:
        return [
            {"delivery_start_utc": timestamp, "value": value}
            for timestamp, value in outliers
        ]

    expected = [
        ("da_prices", 1, make_samples((jan(1, "02:00"), 1000.5))),
        ("load", 2, make_samples((jan(2), 200.0), (jan(2, "01:00"), -5000.0))),
        ("solar", 0, []),
        (
            "wind",
            7,
            make_samples(*((jan(1, f"0{hour}:00"), -1.0) for hour in range(5))),
        ),
    ]
    check("outlier_summary", expected, hourly_series=series_rows)


def test_series_alignment(check):
    hour_ranges = {"da_prices": (0, 5), "load": (1, 4), "solar": (2, 7), "wind": (0, 3)}
    series_rows = [
        (1, name, jan(1, f"0{hour}:00"), None)
        for name, (first, last) in hour_ranges.items()
        for hour in range(first, last + 1)
    ]
    expected_ranges = [
        {
            "series": name,
            "first_utc": jan(1, f"0{first}:00"),
            "last_utc": jan(1, f"0{last}:00"),
        }
        for name, (first, last) in hour_ranges.items()
    ]
    expected = [(2, 8, 6, False, jan(1, "02:00"), jan(1, "03:00"), expected_ranges)]
    check("series_alignment", expected, hourly_series=series_rows)


def test_chronological_splits(check):
    """The one-week lag is available from the 8th, and load data ends on the 11th."""
    series_rows = hourly_rows("da_prices", [1.0] * 287 + [None]) + hourly_rows(
        "load", [9.0] * 264
    )
    series_rows += hourly_rows("wind", [1.0] * 288) + hourly_rows("solar", [1.0] * 288)
    expected = [
        ("holdout", 0, 0, 0, None, None),
        ("train", 240, 240, 72, jan(8), jan(10, "23:00")),
        ("validation", 48, 47, 24, jan(11), jan(11, "23:00")),
    ]
    check("chronological_splits", expected, hourly_series=series_rows)


def test_leakage_audit(check):
    origin = jan(4, "11:00")
    points = [
        make_feed_point("load", jan(4, "23:00"), 1.0, 1, published=origin),
        make_feed_point("wind", jan(5), 1.0, 2, published=origin),
        make_feed_point(
            "wind", jan(5), 2.0, 3, pulled=jan(2), published=jan(4, "11:01")
        ),
        make_feed_point("wind", jan(5, "01:00"), 1.0, 4),
        make_feed_point("wind", jan(5, "02:00"), None, 5, published=jan(9)),
    ]
    expected = [
        ("load", date(2024, 1, 5), origin, 1, 0, 0, origin, True),
        ("wind", date(2024, 1, 5), origin, 2, 1, 1, jan(4, "11:01"), False),
    ]
    check("leakage_audit", expected, feed_points=points)


def test_fundamentals_as_of_origin(check):
    points = [
        make_feed_point("load", jan(5), 50.0, 1, pulled=jan(9), published=jan(3)),
        make_feed_point("load", jan(5), 100.0, 2, published=jan(4, "11:00")),
        make_feed_point("load", jan(5), 999.0, 3, published=jan(4, "11:01")),
        make_feed_point("load", jan(5, "00:30"), 300.0, 4, published=jan(4)),
        make_feed_point("wind", jan(5), 30.0, 5, published=jan(4)),
        make_feed_point("solar", jan(5), 20.0, 6, published=jan(4)),
        make_feed_point("solar", jan(6), 20.0, 7),
    ]
    expected = [(jan(5), 200.0, 30.0, 20.0, 150.0, 25.0)]
    check("fundamentals_as_of_origin", expected, feed_points=points)


def tables_with_daily_errors(residuals: dict[int, float]) -> dict[str, list[tuple]]:
    """Build a noon forecast of 50 for each day, and an actual price offset by the day's residual."""
    return {
        "price_forecasts": [
            (1, "incumbent", jan(day, "12:00"), 50.0) for day in residuals
        ],
        "hourly_series": [
            (1, "da_prices", jan(d, "12:00"), 50.0 + r) for d, r in residuals.items()
        ],
    }


def test_band_calibration(check):
    """Validation residuals of -10 and 10 give a band from -8 to 8."""
    tables = tables_with_daily_errors(
        {11: -10, 12: 10, 21: -9, 22: -8, 23: 8, 24: 8.5, 25: 20}
    )
    check("band_calibration", [("incumbent", 5, 1, 2, 40.0, 16.0)], **tables)


def test_rolling_forecast_error(check):
    expected = [
        ("incumbent", date(2024, 1, 21), 1, 4.0, 2.0, 2.0),
        ("incumbent", date(2024, 1, 27), 2, 6.0, 2.0, 3.0),
        ("incumbent", date(2024, 1, 28), 2, 5.0, 2.0, 2.5),
    ]
    tables = tables_with_daily_errors({5: 99, 11: -1, 12: 3, 21: 4, 27: -8, 28: 2})
    check("rolling_forecast_error", expected, **tables)


def test_period_products(check):
    """The 7th is a Sunday, and its last UTC hour falls on Monday in local time."""
    prices = {"08:00": 60.0, "18:00": 40.0, "19:00": 20.0, "23:00": 10.0}
    series_rows = [
        (1, "da_prices", jan(7, time), price) for time, price in prices.items()
    ]
    expected = [
        ("MONTH", date(2024, 1, 1), 2, 4, 25.0, 50.0, 15.0, 25.0),
        ("WEEK", date(2024, 1, 1), 1, 3, 40.0, 50.0, 20.0, 10.0),
        ("WEEK", date(2024, 1, 8), 1, 1, 10.0, None, 10.0, None),
    ]
    check("period_products", expected, hourly_series=series_rows)


def test_signal_backtest(check):
    """Prices are 48 and forecasts 50, so the threshold is 1."""
    series_rows = [
        row for name in ALL_SERIES for row in hourly_rows(name, [48.0] * 744)
    ]
    cases = [
        *(("DA_BASELOAD", p) for p in (40.0, 48.5, 49.0, 55.0, nan)),
        ("da_baseload", 1.0),
    ]
    quotes = [(n, 1, date(2024, 1, 25), *case, jan(24)) for n, case in enumerate(cases)]
    expected = [
        ("BUY", 2, 2, 1, 3.75, -0.5),
        ("NEUTRAL", 1, 0, 0, None, None),
        ("NO_QUOTE_PROVIDED", 1, 0, 0, None, None),
        ("PRODUCT_MISMATCH", 1, 0, 0, None, None),
        ("SELL", 1, 1, 1, 7.0, 7.0),
    ]
    tables = {
        "hourly_series": series_rows,
        "price_forecasts": hourly_rows("incumbent", [50.0] * 744),
    }
    check("signal_backtest", expected, market_quotes=quotes * 2, **tables)


def test_commentary_usage(check):
    def make_call(
        number: int, text: str, latency: int | None, success: bool = True
    ) -> tuple:
        request_fields = (
            number,
            1,
            jan(number),
            "unknown",
            "small",
            0.0,
            "Be brief.",
            '{"base": 10.5}',
        )
        return *request_fields, text, 3, 2, 5, latency, success, None

    calls = [
        *[make_call(1, "It is 10.5.", 100)] * 2,
        make_call(2, "It is 11.2.", 300),
        make_call(3, " \n", None),
        make_call(4, "It is 10.5.", 9000, success=False),
    ]
    expected = [("small", date(2024, 1, 1), 4, 1, 1, 1, 1, 9, 6, 15, 200.0, 300)]
    check("commentary_usage", expected, commentary_calls=calls)


def test_request_plan(check):
    """The window ends at 23:00 UTC, and an hour earlier it is still January in Berlin."""
    series_rows = [(1, name, ts("2024-02-29 23:00"), 1.0) for name in ("wind", "solar")]
    year_start_utc = ts("2023-12-31 23:00")
    expected = [
        ("da_prices", date(2023, 12, 1), 1, ts("2023-11-30 23:00"), jan(1)),
        ("da_prices", date(2024, 1, 1), 2, year_start_utc, ts("2024-02-01")),
        ("load", date(2023, 1, 1), 1, ts("2022-12-31 23:00"), jan(1)),
        ("load", date(2024, 1, 1), 2, year_start_utc, ts("2025-01-01")),
    ]
    check(
        "request_plan",
        expected,
        market_zones=[zone(start="2023-12-20")],
        hourly_series=series_rows,
    )


def test_chunk_outcomes(check):
    price_fetches = [
        ("2024-01", "ERROR"),
        ("2024-01", "OK"),
        ("2024-02", "NO_DATA"),
        ("2024-03", "OK"),
    ]
    log_rows = [
        make_fetch_log_row(number, "da_prices", *fetch)
        for number, fetch in enumerate(price_fetches, start=1)
    ]
    log_rows += [
        make_fetch_log_row(5, "load", "2023-01", "NO_DATA"),
        make_fetch_log_row(6, "load", "2024-01", "ERROR"),
    ]
    expected = [
        (1, "da_prices", date(2024, 1, 1), 2, 2, "USED", False),
        (1, "da_prices", date(2024, 2, 1), 1, 3, "NO_DATA", False),
        (1, "da_prices", date(2024, 3, 1), 1, 4, "STOPPED", False),
        (1, "load", date(2023, 1, 1), 1, 5, "NO_DATA", True),
        (1, "load", date(2024, 1, 1), 1, 6, "FAILED", True),
    ]
    check("chunk_outcomes", expected, fetch_log=log_rows)


def test_hourly_resample(check):
    def dst_day_ts(time: str):
        return ts(f"2024-10-27 {time}")

    values = {"00:00": 1.0, "00:45": 50.0, "01:00": 7.0, "01:30": nan, "03:15": 9.0}
    points = [
        make_feed_point("wind", dst_day_ts(time), values[time], number=n)
        for n, time in enumerate(values)
    ]
    points.append(
        make_feed_point("wind", dst_day_ts("00:45"), 2.0, request=2, pulled=jan(2))
    )
    expected = [
        ("wind", dst_day_ts("00:00"), dst_day_ts("02:00"), 1.5, 2),
        ("wind", dst_day_ts("01:00"), dst_day_ts("02:00"), 7.0, 1),
        ("wind", dst_day_ts("02:00"), dst_day_ts("03:00"), None, 0),
        ("wind", dst_day_ts("03:00"), dst_day_ts("04:00"), 9.0, 1),
    ]
    check("hourly_resample", expected, feed_points=points)


def test_bound_outliers(check):
    series_rows = 2 * hourly_rows(
        "da_prices", [-200.0, -200.5, 1_000.0, nan]
    ) + hourly_rows("load", [1e9, -1.0])
    series_rows += hourly_rows("wind", [90_001.0, 90_001.0], "2024-01-31 22:00")
    expected = [
        ("da_prices", jan(1, "01:00"), -200.5, "LOW", -200.0),
        ("load", jan(1, "01:00"), -1.0, "LOW", 0.0),
        ("wind", jan(31, "22:00"), 90_001.0, "HIGH", 90_000.0),
    ]
    check("bound_outliers", expected, hourly_series=series_rows)


def test_rolling_load_outliers(check):
    """One value 25 above 24 equal values raises the mean by 1 and gives a standard deviation of 5."""
    series_rows = hourly_rows("load", [100.0] * 24 + [None, 125.0, 101.0])
    series_rows += hourly_rows("load", [100.0] * 22 + [900.0], zone_id=2)
    expected = [(jan(2, "01:00"), 125.0, 25, 101.0, 5.0)]
    check(
        "rolling_load_outliers",
        expected,
        market_zones=[zone(1), zone(2)],
        hourly_series=series_rows,
    )


def test_value_distribution(check):
    series_rows = hourly_rows("load", [30.0, nan, 10.0, 20.0]) + 2 * hourly_rows(
        "wind", [7.0]
    )
    expected = [
        ("da_prices", 0, *[None] * 9),
        ("load", 3, 20.0, 10.0, 10.0, 11.0, 15.0, 20.0, 25.0, 29.0, 30.0),
        ("solar", 0, *[None] * 9),
        ("wind", 1, 7.0, None, *[7.0] * 7),
    ]
    check("value_distribution", expected, hourly_series=series_rows)


def test_qa_summary_documents(check):
    """The grid has 743 hours."""

    def make_entry(
        name: str, coverage: float, gaps=0, outliers=0, has_duplicates=False
    ) -> dict:
        metrics = dict(coverage_pct=coverage, gaps_gt2h=gaps, outliers=outliers)
        return dict(name=name, **metrics, duplicate_utc=has_duplicates)

    series_rows = hourly_rows("da_prices", [2_000.0] + [1.0] * 742) + hourly_rows(
        "load", [1.0] * 740
    )
    series_rows += 2 * hourly_rows("wind", [1.0] * 743) + hourly_rows(
        "solar", [1.0, None] + [1.0] * 741
    )
    entries = [
        make_entry("da_prices", 100.0, outliers=1),
        make_entry("load", 99.596, gaps=1),
    ]
    entries += [
        make_entry("wind", 100.0, has_duplicates=True),
        make_entry("solar", 99.865),
    ]
    common_range = "2024-01-01 00:00:00+00:00", "2024-01-31 19:00:00+00:00"
    expected = [(str(date.today()), entries, True, *common_range, False)]
    check("qa_summary_documents", expected, hourly_series=series_rows)


def test_fill_short_gaps_on_grid(check):
    series_rows = hourly_rows("load", [None, 1.0, nan]) + hourly_rows(
        "load", [2.0], "2024-01-01 04:00"
    )
    series_rows += hourly_rows("load", [3.0], "2024-01-01 08:00")
    hourly_results = [
        (None, 1, "EXCLUDED"),
        (1.0, 0, "OBSERVED"),
        *[(1.0, 2, "FILLED")] * 2,
    ]
    hourly_results += [(2.0, 0, "OBSERVED"), *[(None, 3, "EXCLUDED")] * 3]
    expected = [
        ("load", jan(1, f"{hour:02d}:00"), *row)
        for hour, row in enumerate(hourly_results)
    ]
    morning_filter = "series = 'load' AND delivery_start_utc < '2024-01-01 08:00'"
    check(
        "fill_short_gaps_on_grid", expected, morning_filter, hourly_series=series_rows
    )


def test_price_lag_audit(check):
    """Each price equals its hour index. Hour 2 is missing, so row-based lags go back an extra hour."""
    series_rows = [
        row for row in hourly_rows("da_prices", map(float, range(28))) if row[-1] != 2
    ]
    expected = [
        (jan(2, "00:00"), 24.0, None, None, 0.0, None, True),
        (jan(2, "01:00"), 25.0, 0.0, None, 1.0, None, True),
        (jan(2, "02:00"), 26.0, 1.0, None, None, None, True),
        (jan(2, "03:00"), 27.0, 3.0, None, 3.0, None, False),
    ]
    check("price_lag_audit", expected, "price >= 24", hourly_series=series_rows)


def test_scenario_feature_rows(check):
    """Only the row for Sunday the 21st at 01:00 local time has both lags."""
    series_rows = hourly_rows("da_prices", map(float, range(169)), "2024-01-14")
    series_rows += [
        (1, name, jan(21), mw)
        for name, mw in dict(load=50.0, wind=8.0, solar=2.0).items()
    ]
    fixed_features = 1, 1, 50.0, 8.0, 2.0, 40.0, 20.0, 144.0, 0.0
    expected = [
        (jan(21), 7, True, 6, sin(12 * pi / 7), cos(12 * pi / 7), 1, *fixed_features),
        (jan(21), 8, False, 0, 0.0, 1.0, 0, *fixed_features),
    ]
    check(
        "scenario_feature_rows",
        expected,
        "day_ahead IN (7, 8, 31)",
        hourly_series=series_rows,
    )


def test_banded_forecasts(check):
    """Validation residuals of -10 and 10 put the percentiles at -8 and 8."""
    series_rows = [
        (1, "da_prices", jan(day), price)
        for day, price in {11: 40, 12: 60, 21: 999}.items()
    ]
    timestamps = jan(11), jan(12), jan(21), jan(21, "05:00")
    forecasts = [(1, "outside_a", timestamp, 50.0) for timestamp in timestamps]
    expected = [
        ("outside_a", jan(21), 1, 50.0, 42.0, 58.0),
        ("outside_a", jan(21, "05:00"), 6, 50.0, None, None),
    ]
    check(
        "banded_forecasts",
        expected,
        hourly_series=series_rows,
        price_forecasts=forecasts,
    )


def test_daily_forecast_vs_actual(check):
    """The first local hour of the 21st is still the 20th in UTC, so it is in the validation split."""
    series_rows = hourly_rows("da_prices", [10.0, 20.0, 30.0, None], "2024-01-20 23:00")
    forecasts = hourly_rows("incumbent", [11.0, 26.0, 28.0, 99.0], "2024-01-20 23:00")
    expected = [
        ("incumbent", "holdout", date(2024, 1, 21), 2, 25.0, 27.0, 4.0, 6.0),
        ("incumbent", "validation", date(2024, 1, 21), 1, 10.0, 11.0, 1.0, 1.0),
    ]
    check(
        "daily_forecast_vs_actual",
        expected,
        hourly_series=series_rows,
        price_forecasts=forecasts,
    )


def test_quarter_fold_metrics(check):
    """Prices rise by 1 per hour. Only the first fold is long enough for the baseline."""
    series_rows = hourly_rows("da_prices", map(float, range(8 * 24 + 2)), "2024-03-24")
    forecasts = hourly_rows("incumbent", [192.0, 193.0, 200.0], "2024-03-31 23:00")
    mean_metrics = 168.0, 168.0, 2.5, 3.0
    expected = [
        (
            date(2024, 3, 24),
            date(2024, 3, 31),
            24,
            168.0,
            168.0,
            1,
            1.0,
            1.0,
            *mean_metrics,
        ),
        (
            date(2024, 4, 1),
            date(2024, 4, 9),
            0,
            None,
            None,
            2,
            4.0,
            sqrt((1 + 49) / 2),
            *mean_metrics,
        ),
    ]
    zones = [zone(1, "2024-01-01", "2024-03-23", "2024-04-09", "2024-04-30")]
    tables = dict(
        market_zones=zones, hourly_series=series_rows, price_forecasts=forecasts
    )
    check("quarter_fold_metrics", expected, **tables)


def test_daily_products(check):
    """Each forecast equals its local hour, so peak values range from 9 through 19."""
    forecasts = hourly_rows(
        "incumbent", [*map(float, range(24)), 5.0], "2024-01-05 23:00"
    )
    expected = [
        ("incumbent", date(2024, 1, 6), 24, 11.5, 14.0, 122 / 13, 2.5, jan(5, "11:00")),
        ("incumbent", date(2024, 1, 7), 1, 5.0, None, 5.0, None, jan(6, "11:00")),
    ]
    check("daily_products", expected, price_forecasts=forecasts)


def test_quote_signals(check):
    """With a validation RMSE of 4, a buy or sell signal requires an edge greater than 2."""
    series_rows = [
        row for name in ALL_SERIES for row in hourly_rows(name, [50.0] * 743)
    ]
    forecasts = [(1, "incumbent", jan(11), 54.0), (1, "incumbent", jan(21), 60.0)]
    cases = [
        ("DA_BASELOAD", 57.5, 2.5, "BUY"),
        ("DA_BASELOAD", 58.0, 2.0, "NEUTRAL"),
        ("DA_BASELOAD", 63.0, -3.0, "SELL"),
        ("da_baseload", 10.0, None, "PRODUCT_MISMATCH"),
        (None, nan, None, "NO_QUOTE_PROVIDED"),
    ]
    delivery_date = date(2024, 1, 21)
    quotes = [
        (quote_id, 1, delivery_date, *case[:2], jan(20))
        for quote_id, case in enumerate(cases)
    ]
    expected = [
        (quote_id, delivery_date, 60.0, 2.0, *case[2:])
        for quote_id, case in enumerate(cases)
    ]
    tables = dict(
        hourly_series=series_rows, price_forecasts=forecasts, market_quotes=quotes
    )
    check("quote_signals", expected, **tables)


def test_daily_driver_figures(check):
    """The second day has six rows, so its 24-row window includes 18 rows from the first day."""
    start = "2023-12-31 23:00"
    series_rows = hourly_rows("da_prices", [1.0] * 30, start) + hourly_rows(
        "solar", [0.0] * 30, start
    )
    series_rows += hourly_rows("load", [2e3] * 24 + [6e3] * 6, start) + hourly_rows(
        "wind", [500.0] * 30, start
    )
    expected = [
        (date(2024, 1, 1), jan(1, "22:00"), 1.5, 1.5, 0.5, 0.5, 0.0, 2.0),
        (date(2024, 1, 2), jan(2, "04:00"), 2.5, 2.3, 0.5, 0.5, 0.0, 3.0),
    ]
    check("daily_driver_figures", expected, hourly_series=series_rows)


def make_llm_call(number: int, text: str, success: bool = True) -> tuple:
    """Build an LLM call record with a synthetic response."""
    request_fields = (
        "small",
        0.0,
        "Be brief.",
        '{"date": "2024-01-21", "base": 10.5, "gw": -2.0}',
    )
    return (
        number,
        1,
        jan(20),
        "2024-01-21",
        *request_fields,
        text,
        1,
        1,
        2,
        9,
        success,
        None,
    )


def test_extract_numbers(check):
    calls = 2 * [
        make_llm_call(
            1, "In 2024 the 7-day p10 fell -4.5 to 1,234 from 20.5 3.13GW", False
        )
    ]
    expected = [
        (1, 1, "4.5", 4.5),
        (1, 2, "1", 1.0),
        (1, 3, "234", 234.0),
        (1, 4, "3.", 3.0),
    ]
    check("extract_numbers", expected, commentary_calls=calls)


def test_verify_numbers(check):
    responses = [
        "About 10.54 on day 21, with 2 GW",
        "11.2, or 10.5, or 11.2",
        "No figures",
        " ",
    ]
    calls = [
        *(make_llm_call(*call_args) for call_args in enumerate(responses)),
        make_llm_call(9, "7", False),
    ]
    expected = [(0, 3, [], True), (1, 3, [11.2, 11.2], False), (2, 0, [], True)]
    check("verify_numbers", expected, commentary_calls=calls)
