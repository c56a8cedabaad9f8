"""The approximate jobs stay within their error bounds."""

import numpy as np
import pytest

from tests.helpers import query, records
from wattcurve.plans import evaluation, quality
from wattcurve.plans.shared_sql import SHARED_CTES


def zip_rows_by_key(actual, expected, *key_cols: str):
    for row, expected_row in zip(
        records(actual, *key_cols), records(expected, *key_cols), strict=True
    ):
        assert [row[name] for name in key_cols] == [
            expected_row[name] for name in key_cols
        ]
        yield row, expected_row


def assert_approx_quantile(
    estimate: float, values: list[float], quantile: float
) -> None:
    assert estimate in values
    assert np.mean(np.less(values, estimate)) <= quantile + 0.01
    assert np.mean(np.less_equal(values, estimate)) >= quantile - 0.01


def test_approx_feed_percentiles(spark, data_dir):
    sql = """SELECT zone_id, series, list(value) AS landed
        FROM feed_points WHERE NOT isnan(value) GROUP BY ALL"""
    profile_df = quality.approx_feed_distribution(spark, data_dir)
    for row, expected in zip_rows_by_key(
        profile_df, query(data_dir, sql), "zone_id", "series"
    ):
        values = expected["landed"]
        exact_stats = [
            row[name] for name in ("n_values", "mean", "min_value", "max_value")
        ]
        assert exact_stats == pytest.approx(
            [len(values), np.mean(values), min(values), max(values)]
        )
        for percentile in (5, 25, 50, 75, 95):
            assert_approx_quantile(row[f"p{percentile}"], values, percentile / 100)


def test_approx_pooled_residual_bands(spark, data_dir):
    sql = f"""{SHARED_CTES}
        SELECT model, hour_of_day, count(DISTINCT zone_id) AS zones, list(miss) AS misses
        FROM pairs WHERE split = 'validation' GROUP BY ALL"""
    bands_df = evaluation.approx_residual_bands(spark, data_dir)
    for row, expected in zip_rows_by_key(
        bands_df, query(data_dir, sql), "model", "hour_of_day"
    ):
        assert (row["zones"], row["n_samples"]) == (
            expected["zones"],
            len(expected["misses"]),
        )
        assert_approx_quantile(row["p10_residual"], expected["misses"], 0.1)
        assert_approx_quantile(row["p90_residual"], expected["misses"], 0.9)


def test_approx_distinct_timestamp_counts(spark, data_dir):
    sql = """SELECT series, date_trunc('month', delivery_start_utc)::DATE AS month_start,
        count(*) AS total, count(DISTINCT (zone_id, delivery_start_utc)) AS stamps
        FROM feed_points GROUP BY ALL"""
    counts_df = quality.approx_feed_stamps(spark, data_dir)
    for row, expected in zip_rows_by_key(
        counts_df, query(data_dir, sql), "series", "month_start"
    ):
        assert 1 <= row["approx_stamps"] <= row["total_rows"] == expected["total"]
        assert row["approx_stamps"] == pytest.approx(
            expected["stamps"], rel=0.02, abs=1
        )
        distinct_ratio = row["approx_stamps"] / row["total_rows"]
        assert row["redundancy_pct"] == pytest.approx(100 * (1 - distinct_ratio))
