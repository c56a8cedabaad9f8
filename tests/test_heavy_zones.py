"""Check operators that split skewed zones across tasks against plain Python reference results."""

import statistics
from datetime import timedelta
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import HOUR, ts, column, records
from wattcurve.operators import skew
from wattcurve.operators.lookup import lookup_join
from wattcurve.operators.percentiles import exact_percentiles, with_percentiles
from wattcurve.operators.rolling import trailing_means, trailing_moments
from wattcurve.operators.skew import Skew
from wattcurve.operators.timeline import Timeline
from wattcurve.sources.tables import create_small_dataframe

STAMP = "delivery_start_utc"
SCHEMA = f"zone_id bigint, {STAMP} timestamp_ntz, value double"
QUANTILES = {"lowest": 0.0, "p10": 0.1, "median": 0.5, "p95": 0.95, "highest": 1.0}


def series(values: list, intervals: list[timedelta], zone_id: int = 1) -> list[tuple]:
    timestamps = accumulate(intervals, initial=ts("2024-01-01"))
    return [(zone_id, timestamp, value) for timestamp, value in zip(timestamps, values)]


def test_only_zones_above_row_threshold_are_skewed(spark, heavy_zone_rows, monkeypatch):
    df = create_small_dataframe(
        spark, [(1,)] * 5 + [(2,)] * 4 + [(3,)] * 9, "zone_id bigint"
    )
    assert Skew.of(df).is_heavy is None
    heavy_zone_rows(4)
    assert set(column(df.filter(Skew.of(df).is_heavy), "zone_id")) == {1, 3}
    monkeypatch.setattr(skew, "MAX_NAMED_ZONES", 1)
    assert set(column(df.filter(Skew.of(df).is_heavy), "zone_id")) == {1, 2, 3}


def test_lookup_join_spreads_hot_key_across_partitions(spark, no_broadcasts):
    rows = series([1.0], []) * 20_000 + series([2.0], [], zone_id=2)
    lookup_df = create_small_dataframe(
        spark, [(1, "hot"), (3, "idle")], "zone_id bigint, name string"
    )
    joined_df = lookup_join(
        create_small_dataframe(spark, rows, SCHEMA).repartition(40),
        lookup_df,
        ["zone_id"],
        "left",
    )
    assert dict(joined_df.groupBy("name").count().collect()) == {"hot": 20_000, None: 1}

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = column(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes) < 20_000 / 3


@pytest.mark.parametrize("back", [1, 7, 168])
def test_lag_spans_window_partitions_and_long_gaps(spark, heavy_zone_rows, back):
    intervals = Random(back).choices(
        [HOUR / 4, HOUR, 30 * HOUR, 4_000 * HOUR], [30, 60, 9, 1], k=1_500
    )
    values = [float(i) for i in range(1_500)]
    skewed_rows = series(values, intervals)
    regular_rows = series(values[:180], intervals, zone_id=2)
    df = create_small_dataframe(
        spark,
        skewed_rows + skewed_rows[700:701] * 900 + regular_rows + regular_rows[:5],
        SCHEMA,
    )
    heavy_zone_rows(200)

    timeline = Timeline.of(df, ["zone_id"], Skew.of(df), rows_back=back)
    lagged_df = timeline.derive(lagged=timeline.lag("value", back)).result()

    expected = [None] * back + values[:-back]
    assert column(lagged_df, "lagged", "zone_id", STAMP) == expected + expected[:180]


def test_sparse_column_lag_spans_many_window_partitions(spark, heavy_zone_rows):
    rng = Random(1)
    non_null_mask = [
        rng.random() < 0.1 and not 500 < hour < 1_500 for hour in range(2_000)
    ]
    values = [
        float(hour) if has_value else None
        for hour, has_value in enumerate(non_null_mask)
    ]
    df = create_small_dataframe(spark, series(values, [HOUR] * len(values)), SCHEMA)
    heavy_zone_rows(800)

    timeline = Timeline.of(df, ["zone_id"], Skew.of(df), rows_back=9, counted=["value"])
    lagged_df = (
        timeline.derive(lagged=timeline.known_lag("value", 9))
        .result()
        .dropna(subset="value")
    )

    non_null_values = [value for value in values if value is not None]
    assert column(lagged_df, "lagged", STAMP) == [None] * 9 + non_null_values[:-9]


def test_window_partition_sizes_are_balanced(spark, heavy_zone_rows):
    rows = series([1.0] * 20_000, [HOUR] * 20_000)
    df = create_small_dataframe(spark, rows + rows[:1] * 10_000, SCHEMA)
    heavy_zone_rows(16_000)
    timeline = Timeline.of(df, ["zone_id"], Skew.of(df), rows_back=168)
    partition_sizes = column(
        timeline.rows.groupBy(*timeline.partition).count(), "count"
    )
    assert len(partition_sizes) == 20
    assert max(partition_sizes) <= 1_000 + 168 + 2 * 24


@pytest.mark.parametrize("limit", [10**6, 100])
def test_rolling_stats_are_stable_for_outliers_and_constant_values(
    spark, heavy_zone_rows, limit
):
    rng = Random(2)
    noisy_values = [
        rng.choice([None, rng.gauss(5e4, 1), rng.gauss(5e4, 1)]) for _ in range(200)
    ]
    values = [
        *noisy_values[:50],
        1e18,
        *noisy_values[50:],
        *[0.1] * 70,
        *[None] * 40,
        3.0,
    ]
    df = create_small_dataframe(spark, series(values, [HOUR] * len(values)), SCHEMA)
    heavy_zone_rows(limit)

    timeline = Timeline.of(df, ["zone_id"], Skew.of(df), rows_back=30)
    timeline = trailing_means(
        trailing_moments(timeline, 30, "value"), 30, {"mean": "value"}
    )

    actual = records(timeline.result(), STAMP)
    assert len(actual) == len(values)
    for end, row in enumerate(actual, start=1):
        window = [
            value for value in values[max(end - 30, 0) : end] if value is not None
        ]
        mean = pytest.approx(statistics.mean(window), rel=1e-12) if window else None
        stddev = (
            pytest.approx(statistics.stdev(window), rel=1e-9, abs=0)
            if window[1:]
            else None
        )
        assert row["rolling_n"] == len(window)
        assert (row["rolling_mean"], row["mean"], row["rolling_std"]) == (
            mean,
            mean,
            stddev,
        )


@pytest.mark.parametrize("limit", [10**6, 10])
def test_percentiles_are_exact(spark, heavy_zone_rows, limit):
    rng = np.random.default_rng(4)
    groups = {
        1: rng.standard_cauchy(60_001),
        2: rng.integers(3, size=9_000).astype(float),
        3: np.sort(rng.normal(size=4_000)),
        4: rng.normal(size=37),
        5: np.array([2.5]),
    }
    rows = [
        (zone_id, value)
        for zone_id, group in groups.items()
        for value in [*group.tolist(), None]
    ]
    df = create_small_dataframe(
        spark, rows, "zone_id bigint, value double"
    ).repartition(12)
    heavy_zone_rows(limit)
    args = (df, ["zone_id"], "value", QUANTILES, Skew.of(df))

    per_row_df = with_percentiles(*args).drop("value").distinct()
    for result_df in (exact_percentiles(*args), per_row_df):
        for row, group in zip(
            records(result_df, "zone_id"), groups.values(), strict=True
        ):
            expected = np.quantile(group, list(QUANTILES.values()))
            assert [row[name] for name in QUANTILES] == pytest.approx(
                expected, rel=1e-12
            )
