"""Generate a small market dataset with a high rate of edge cases and invalid inputs.

All data is synthetic, including the commentaries and the deliberately malformed documents.
"""

import json
import math
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

from tests.helpers import HOUR, ts, write_tables, zone

NAN = float("nan")
QUARTER_HOUR = timedelta(minutes=15)
SERIES = ["da_prices", "load", "wind", "solar"]

# The ranges cover DST transitions, year and quarter ends, and positive and negative UTC offsets.
ZONES = [
    zone(1, "2024-09-08", "2024-09-22", "2024-10-20", "2024-11-03"),
    zone(2, "2024-02-20", "2024-03-05", "2024-03-09", "2024-04-02", "America/New_York"),
    zone(3, "2024-12-10", "2024-12-22", "2025-01-09", "2025-01-20", "Pacific/Auckland"),
    zone(4, "2025-03-15", "2025-03-26", "2025-03-29", "2025-04-10", "Atlantic/Azores"),
    zone(5, "2024-10-20", "2024-10-20", "2024-10-21", "2024-10-31", "UTC"),
    zone(6, "2024-03-20", "2024-03-25", "2024-03-28", "2024-04-03", "Europe/Lisbon"),
    zone(7, "2023-11-01", "2023-12-10", "2023-12-20", "2024-02-05", "Europe/Helsinki"),
]
UNLISTED_ZONE = zone(99, "2024-10-20", "2024-10-22", "2024-10-24", "2024-10-30")
CLEAN_ZONES = {1, 4}
FEED_ONLY_ZONE, EMPTY_ZONE = 6, 7


def _zone_hours(zone_row: tuple, margin: int = 0) -> list[datetime]:
    start, end = (datetime.combine(day, datetime.min.time()) for day in zone_row[4:6])
    offsets = range(-margin, (end - start) // HOUR + 24 + margin)
    return [start + offset * HOUR for offset in offsets]


def _synthetic_value(series: str, timestamp: datetime, rng: Random) -> float:
    seasonality = math.sin(timestamp.hour * math.pi / 12)
    if series == "da_prices":
        return float(round(60 + 25 * seasonality + rng.gauss(0, 4)))
    return round(
        {"load": 9_000}.get(series, 1_500)
        * (1 + 0.2 * seasonality + rng.gauss(0, 0.03)),
        1,
    )


def _maybe_corrupt(value: float, rng: Random, probability: float) -> float | None:
    edge_values = [
        None,
        None,
        NAN,
        0.0,
        -1.0,
        -200.0,
        -450.0,
        1_000.0,
        90_000.0,
        99_999.0,
    ]
    return rng.choice(edge_values) if rng.random() < probability else value


def _with_duplicates(
    rows: list[tuple], rng: Random, excluded_zones=frozenset()
) -> list[tuple]:
    result = (
        rows
        + [row for row in rows if row[0] not in excluded_zones and rng.random() < 0.03]
        * 2
    )
    rng.shuffle(result)
    return result


def _make_hourly_series(rng: Random) -> list[tuple]:
    rows = []
    for zone_row in [*ZONES[:5], UNLISTED_ZONE]:
        zone_id = zone_row[0]
        is_clean = zone_row[0] in CLEAN_ZONES
        for series in [*SERIES, "Load "]:
            if (zone_id, series) == (5, "solar") or (
                series == "Load " and zone_id != 4
            ):
                continue
            timestamps = _zone_hours(zone_row, margin=30)
            gap_hours = null_hours = 0
            for timestamp in (
                timestamps
                if is_clean
                else timestamps[: -rng.choice([1, 100, 150, 170])]
            ):
                if not is_clean and not gap_hours and rng.random() < 0.02:
                    gap_hours = rng.choice([1, 1, 2, 2, 3, 3, 4, 9, 30])
                if not is_clean and not null_hours and rng.random() < 0.01:
                    null_hours = rng.choice([1, 2, 3, 5])
                value = _maybe_corrupt(
                    _synthetic_value(series, timestamp, rng),
                    rng,
                    0.005 if is_clean else 0.02,
                )
                if not gap_hours:
                    rows.append(
                        (zone_id, series, timestamp, None if null_hours else value)
                    )
                gap_hours = max(gap_hours - 1, 0)
                null_hours = max(null_hours - 1, 0)
            for timestamp in [*rng.sample(timestamps[:-180], 25), rows[-1][2]]:
                rows.append(
                    (
                        zone_id,
                        series,
                        timestamp + QUARTER_HOUR,
                        _synthetic_value(series, timestamp, rng),
                    )
                )
    return _with_duplicates(
        list({row[:3]: row for row in rows}.values()), rng, CLEAN_ZONES
    )


def _make_fetch_log_and_points(rng: Random) -> tuple[list[tuple], list[tuple]]:
    fetch_log = []
    points = []
    request_ids = count(1)
    pull_ids = count(1)
    for zone_row in [*ZONES[:FEED_ONLY_ZONE], UNLISTED_ZONE]:
        timestamps = _zone_hours(zone_row, margin=30)
        for series in [*SERIES, "hydro"]:
            for pull_no in range(14 if series == "da_prices" else 3):
                pull_id = next(pull_ids)
                pulled_at = timestamps[-1] + (pull_no + pull_no % 3) * HOUR
                # The last non-price pull is late data: a stream has already finalized its hours.
                if series != "da_prices" and pull_no == 2:
                    pulled_at += 40 * 24 * HOUR
                for month in (1, 2):
                    for attempt in range(1, rng.choice([2, 2, 3, 4])):
                        request_id = next(request_ids)
                        status = rng.choice(
                            ["OK"] * 5 + ["ERROR"] * 3 + ["NO_DATA", "ok"]
                        )
                        error = rng.choice([None, "timed out", ' <p>"busy"</p>\n'])
                        metadata = (
                            pull_id,
                            zone_row[0],
                            series,
                            date(2024, month, 1),
                            attempt,
                            pulled_at,
                        )
                        if rng.random() < 0.95:
                            fetch_log.append((request_id, *metadata, status, error))
                    # Successive pulls often extend the time range by only 15 minutes.
                    end = (
                        timestamps[-150]
                        + (pull_no // 4 * 150 + pull_no + month) * QUARTER_HOUR
                    )
                    end += (
                        rng.choice([0, 0, 0, 2 if series == "da_prices" else 90]) * HOUR
                    )
                    step = QUARTER_HOUR * rng.choice([1, 2, 4])
                    delivery_times = [
                        end - offset * step
                        for offset in range(70)
                        if rng.random() < 0.9
                    ]
                    for point_no, timestamp in enumerate(
                        sorted(delivery_times) + delivery_times[:2], start=1
                    ):
                        base_time = timestamp.replace(
                            hour=rng.choice([9, 10, 11, 12, 16, 23]), minute=0
                        )
                        published_at = rng.choice(
                            [
                                None,
                                base_time,
                                base_time - 24 * HOUR,
                                base_time - 48 * HOUR,
                            ]
                        )
                        value = _maybe_corrupt(
                            _synthetic_value(series, timestamp, rng), rng, 0.2
                        )
                        provenance = (published_at, pulled_at, request_id, point_no)
                        points.append(
                            (zone_row[0], series, timestamp, value, *provenance)
                        )
    return fetch_log, _with_duplicates(points, rng)


def _make_local_responses() -> list[tuple]:
    def make_points(day: str, times: str) -> list[tuple]:
        readings = [[1.5, 9.0], [], None, [NAN], [None, 2.0]]
        return [
            (ts(f"{day} {time}"), readings[n % 5])
            for n, time in enumerate(times.split())
        ]

    dst_end_points = make_points("2024-10-27", "01:00 02:00 02:00 03:00")
    responses = [
        (1, dst_end_points),
        (
            1,
            make_points(
                "2024-10-27", "01:45 02:00 02:30 02:45 02:00 02:15 02:45 03:00"
            ),
        ),
        (1, make_points("2024-10-27", "02:30 05:00 02:15")),
        (1, make_points("2024-10-27", "01:00 02:00 03:00")),
        (1, make_points("2024-10-27", "02:00 02:00 02:30 02:30")),
        (1, make_points("2024-10-27", "02:00 02:00 02:00")),
        (1, dst_end_points + make_points("2023-10-29", "02:00 02:00")),
        (1, dst_end_points + make_points("2023-10-29", "02:00")),
        (1, make_points("2024-03-31", "01:00 03:00 04:00")),
        (1, make_points("2024-03-31", "01:00 02:30 03:00")),
        (1, make_points("2024-03-10", "01:00 02:30 03:00")),
        (1, make_points("2024-06-01", "10:00 11:00 10:00")),
        (1, make_points("2024-06-01", "12:00 11:00 10:00")),
        (1, [*make_points("2024-06-01", "10:00"), None]),
        (1, [*make_points("2024-06-01", "10:00"), (None, [1.0])]),
        (1, []),
        (1, None),
        (2, make_points("2024-11-03", "00:00 01:00 01:00 02:00")),
        (3, make_points("2025-04-06", "01:00 02:00 02:00 03:00")),
        (
            4,
            make_points("2024-10-26", "23:00")
            + make_points("2024-10-27", "00:00 00:00 01:00"),
        ),
        (5, dst_end_points),
        (99, make_points("2024-06-01", "10:00")),
    ]
    return [
        (n, zone_id, "load", ["a", "b"], points)
        for n, (zone_id, points) in enumerate(responses)
    ]


def _make_legacy_cache(rng: Random) -> list[tuple]:
    raw_timestamps = [
        *(
            f"2024-03-10{sep}02:30:00{suffix}"
            for sep in "T "
            for suffix in ("", "Z", "+01:00")
        ),
        *(
            f"2024-10-27T02:00:00{suffix}"
            for suffix in ("+02:00", "+01:00", "-05:30", "-00:45")
        ),
        *(
            f"2024-01-01T{time}"
            for time in ("24:00:00", "10:60:00", "10:00:60", "10:00")
        ),
        *(
            f"2024-01-01T10:00:00{suffix}"
            for suffix in (" ", "\n", "z", ".5", "+0100", "+01:60")
        ),
        *(
            "2024-02-29 23:59:59",
            "2023-02-29 10:00:00",
            "2024-13-01 10:00:00",
            "n/a",
            "",
            None,
        ),
    ]
    rows = []
    for file_id in range(40):
        zone_id = rng.choice([1, 2, 99])
        series = rng.choice([*SERIES, "hydro"])
        column_options = [
            rng.choice([[None], [None], [None, NAN], [None, 1.0, 2.0]])
            for _ in range(5)
        ]
        for row_no in range(1, 16):
            values = [rng.choice(options) for options in column_options]
            rows.append(
                (file_id, row_no, zone_id, series, rng.choice(raw_timestamps), *values)
            )
    return rows


def _make_forecasts(rng: Random) -> list[tuple]:
    rows = []
    for zone_row in [*ZONES[:FEED_ONLY_ZONE], UNLISTED_ZONE]:
        for timestamp in _zone_hours(zone_row, margin=30):
            value = _synthetic_value("da_prices", timestamp, rng) + rng.random()
            value = rng.choice([None, NAN]) if rng.random() < 0.03 else value
            models = ["incumbent", "outside_a", "Outside_b", "seasonal_naive"][
                : 2 + zone_row[0] % 3
            ]
            if rng.random() < 0.9 and (
                zone_row[0],
                timestamp.hour,
                timestamp.month,
            ) != (4, 3, 3):
                rows += [(zone_row[0], model, timestamp, value) for model in models]
        rows.append(
            (
                zone_row[0],
                "incumbent",
                timestamp + timedelta(milliseconds=120),
                1e-7 / 3,
            )
        )
    return _with_duplicates(rows, rng)


def _make_quotes(rng: Random) -> list[tuple]:
    products = ["DA_BASELOAD"] * 6 + ["da_baseload", "DA_BASELOAD ", "DA_PEAK", None]
    rows = []
    for quote_id in range(400):
        zone_row = rng.choice([*ZONES, *ZONES[:1] * 3, UNLISTED_ZONE])
        delivery_date = zone_row[7] + timedelta(
            rng.choice([0, 1, 1, 1, 2, 5, 7, 15, 40])
        )
        price = rng.choice(
            [None, NAN, *(round(rng.gauss(60, 12), 2) for _ in range(8))]
        )
        quoted_at = ts("2024-01-01") + rng.randrange(3) * HOUR
        rows.append(
            (
                quote_id,
                zone_row[0],
                delivery_date,
                rng.choice(products),
                price,
                quoted_at,
            )
        )
    return _with_duplicates(rows, rng)


def _drop_random_fields(document: dict, rng: Random) -> dict:
    """Return a copy of the document with random fields dropped or set to null, at any depth."""
    result = {}
    for key, value in document.items():
        random_value = rng.random()
        if random_value > 0.12:
            result[key] = (
                _drop_random_fields(value, rng) if isinstance(value, dict) else value
            )
        elif random_value > 0.06:
            result[key] = None
    return result


def _serialize_with_corruption(document: dict, rng: Random) -> str | None:
    payload = {**_drop_random_fields(document, rng), "ünknown": [{"series": "}"}]}
    text = json.dumps(payload, indent=rng.choice([None, 2]), ensure_ascii=False)
    malformed = [
        None,
        "",
        " ",
        "null",
        "[]",
        f"[{text}]",
        "7",
        text[:-1],
        text[: len(text) // 2],
    ]
    malformed += [
        text + "}",
        text + " x",
        text + text,
        f"{text},{text}",
        text.replace('"', "'"),
    ]
    return (
        rng.choice(malformed)
        if rng.random() < 0.25
        else rng.choice([text, f"\n{text} "])
    )


def _make_archive(rng: Random) -> list[tuple]:
    rows = []
    for run_id in range(160):
        series_stats = {
            "coverage_pct": 99,
            "gaps_gt2h": 1,
            "outliers": run_id,
            "duplicate_utc": False,
        }
        qa_summary = {
            "run_date": "2024-03-10",
            "series": {
                name: series_stats
                for name in rng.sample([*SERIES, "a.b", ""], run_id % 5)
            },
            "common_end": "2024-03-10 02:00:00+00:00",
            "all_checks_passed": rng.random() < 0.8,
        }
        scores = {
            "label": "x",
            "n_samples": 5,
            "mae": 3.25,
            "rmse": rng.choice([4, 10.0]),
        }
        labels = ["naive_validation", "extra_trees_validation"]
        labels += ["naive_holdout", "extra_trees_holdout"]
        metrics = {
            **dict.fromkeys(labels, scores),
            "rolling_validation_summary": {"n_folds": 2},
        }
        curve = {
            "forecast_date": "2024-03-11",
            "production": {
                "da_baseload_eur_mwh": 50,
                "da_peak_eur_mwh": 61.5,
                "confidence_p10_eur_mwh": 40.0,
                "confidence_p90_eur_mwh": rng.choice([60.0, 70.0, 70.0, 70.5]),
                "output_type": rng.choice(["PRODUCTION"] * 4 + ["production"]),
            },
            "scenario": {"output_type": "SCENARIO_FAIR_VALUE"},
            "market_forward_quote": {
                "product": rng.choice(["DA_BASELOAD"] * 4 + ["DA_PEAK"]),
                "price_eur_mwh": rng.choice([40.0, 45.0, 48, 52.0, 55.0, 60.0]),
            },
        }
        documents = (
            _serialize_with_corruption(document, rng)
            for document in (qa_summary, metrics, curve)
        )
        zone_id = rng.choice([1, 2, 5, EMPTY_ZONE, 99])
        rows.append((run_id, zone_id, ts("2024-03-10"), *documents))
    return rows


def _make_llm_calls(rng: Random) -> list[tuple]:
    context = json.dumps(
        {"forecast_date": "2025-01-03", "base": -10.5, "gw": 2.0, "n": 234}
    )
    words = [
        "10.5",
        "10.55",
        "-2",
        "1,234",
        "2025-01-03",
        "20.5",
        "p10",
        "7d",
        "7-day",
        "€2.05.",
    ]
    words += [
        "30\u00a0-\u00a0DAY",
        "基荷3欧",
        "é4",
        '"\\"',
        "\r\n",
        "\u2028",
        "5²",
        "1e5",
        "x_9",
    ]
    words += ["11.2", "3.13GW", "7-days", "9٣", "⚡"]
    rows = []
    for call_id in range(200):
        text = " ".join(rng.choices(words, k=rng.randrange(1, 6)))
        text = rng.choice([None, "", "\u00a0\t\u3000", f"\u2003{text}\n", *[text] * 6])
        called_at = ts("2024-02-29 23:00:00.000250") + rng.choice([0, 1, 219]) * HOUR
        metadata = (
            rng.choice([1, 2, 99]),
            called_at,
            f"2024-10-{rng.randrange(10, 30)}",
        )
        metrics = [rng.choice([None, 2_000_000_000, 7]) for _ in range(4)]
        outcome = (rng.random() < 0.8, rng.choice([None, "timed out\n"]))
        model = rng.choice(["small", "large"])
        rows.append(
            (
                call_id,
                *metadata,
                model,
                0.0,
                "Be brief.",
                context,
                text,
                *metrics,
                *outcome,
            )
        )
    return _with_duplicates(rows, rng)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    fetch_log, feed_points = _make_fetch_log_and_points(rng)
    return write_tables(
        output_dir,
        market_zones=ZONES,
        hourly_series=_make_hourly_series(rng),
        fetch_log=fetch_log,
        feed_points=feed_points,
        local_responses=_make_local_responses(),
        legacy_cache=_make_legacy_cache(rng),
        price_forecasts=_make_forecasts(rng),
        market_quotes=_make_quotes(rng),
        run_archive=_make_archive(rng),
        commentary_calls=_make_llm_calls(rng),
    )
