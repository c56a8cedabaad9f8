from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    arrow_table,
    assert_same_rows,
    ts,
    column,
    hourly_rows,
    query,
    records,
    write_tables,
    read_output_json,
    zone,
)
from wattcurve.operators.features import feature_rows
from wattcurve.operators.leakage import assert_no_leakage
from wattcurve.plans import evaluation, features, ingestion, modelling
from wattcurve.plans.features_sql import SPLIT_COUNTS
from wattcurve.run import RunContext
from wattcurve.settings import ForestSettings, Settings

STAMP = "delivery_start_utc"


def test_forward_fill_is_limited_to_two_rows(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, hourly_series=hourly_rows("wind", [None, 1.0, None, None, None, 5.0])
    )
    filled_df = features.bounded_forward_fill(spark, input_dir)
    assert column(filled_df, "value", STAMP) == [None, 1.0, 1.0, 1.0, None, 5.0]


def test_seasonal_naive_repeats_previous_week(spark, tmp_path):
    prices = hourly_rows("da_prices", map(float, range(200)), "2024-01-21")
    input_dir = write_tables(tmp_path, market_zones=[zone()], hourly_series=prices)
    forecasts = column(evaluation.seasonal_naive(spark, input_dir), "y_pred", STAMP)
    assert forecasts == [None] * 168 + list(range(32))


def test_multi_year_calendar_split_sizes_and_dst_hours(spark, tmp_path):
    multi_year_zone = zone(1, "2019-01-01", "2023-12-31", "2024-12-31", "2025-09-30")
    calendar_df = features.delivery_calendar(
        spark, write_tables(tmp_path, market_zones=[multi_year_zone])
    )

    split_sizes = dict(calendar_df.groupBy("split").count().collect())
    assert split_sizes == {"train": 43_824, "validation": 8_784, "holdout": 6_550}
    dst_rows = records(
        calendar_df.filter("delivery_date_local = '2024-10-27' AND hour_of_day = 2"),
        STAMP,
    )
    assert [row[STAMP] for row in dst_rows] == [
        ts("2024-10-27 00:00"),
        ts("2024-10-27 01:00"),
    ]
    assert [row["hours_in_day"] for row in dst_rows] == [25, 25]


def test_rows_without_a_price_are_dropped_and_counted(spark, tmp_path):
    prices = hourly_rows("da_prices", [1.0, None, float("nan"), 4.0])
    input_dir = write_tables(
        tmp_path / "data", market_zones=[zone()], hourly_series=prices * 2
    )
    features_df = features.build_features(spark, input_dir, output_dir=tmp_path)
    assert column(features_df, "target", STAMP) == [1.0, 4.0]
    assert [row["dropped_rows"] for row in read_output_json(tmp_path / "reports")] == [
        2
    ]


@pytest.mark.parametrize("limit", [10**6, 60], ids=["light", "heavy"])
def test_row_counts_collected_on_write_match_reference_sql(
    spark, awkward_dir, tmp_path, heavy_zone_rows, limit
):
    heavy_zone_rows(limit)
    features.build_features(spark, awkward_dir, output_dir=tmp_path)
    expected = query(awkward_dir, SPLIT_COUNTS)
    before, after = (
        sum(expected[name].to_pylist()) for name in ("price_rows", "feature_rows")
    )
    [counts] = read_output_json(tmp_path / features.ROW_COUNTS)
    assert list(counts.values()) == [before, after, before - after] and before > after


def test_leakage_check_fails_on_feature_available_after_origin(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, market_zones=[zone()], hourly_series=hourly_rows("da_prices", [1.0])
    )
    leaky_df = feature_rows(RunContext(spark, input_dir).panel).withColumn(
        "feature_available_at_utc", F.col(STAMP)
    )
    with pytest.raises(Exception, match="available after its origin"):
        assert_no_leakage(leaky_df).collect()


def test_incremental_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    def refresh_and_verify() -> int:
        change_count = features.refresh_features(
            spark, awkward_dir, output_dir=tmp_path
        ).count()
        run = RunContext(spark, awkward_dir, tmp_path)
        assert_same_rows(features.feature_table(run).read(), feature_rows(run.panel))
        return change_count

    assert refresh_and_verify() > 0
    assert refresh_and_verify() == 0
    ingestion.upsert_revisions(spark, awkward_dir, output_dir=tmp_path)
    assert refresh_and_verify() > 0


def assert_matches_full_rebuild(spark, input_dir: str, output_dir) -> None:
    run = RunContext(spark, input_dir, output_dir)
    assert_same_rows(features.feature_table(run).read(), feature_rows(run.panel))


def test_refresh_detects_zone_and_input_series_changes(spark, tmp_path):
    prices = [
        row
        for n in (1, 2, 3, 4)
        for row in hourly_rows("da_prices", [5.0] * 30, zone_id=n)
    ]
    zones = [zone(1), zone(2), zone(3)]
    input_dir = write_tables(
        tmp_path / "data", market_zones=zones, hourly_series=prices
    )
    features.build_features(spark, input_dir, output_dir=tmp_path)

    def overwrite_and_refresh(table: str, rows: list[tuple]) -> dict:
        pq.write_table(arrow_table(table, rows), f"{input_dir}/{table}.parquet")
        changes_df = features.refresh_features(spark, input_dir, output_dir=tmp_path)
        assert_matches_full_rebuild(spark, input_dir, tmp_path)
        return Counter(
            map(tuple, changes_df.select("zone_id", "change_type").collect())
        )

    zones = [zone(1), zone(2, tz_name="Asia/Tokyo"), zone(4)]
    assert overwrite_and_refresh("market_zones", zones) == {
        (3, "DELETED"): 30,
        (4, "INSERTED"): 30,
    }
    new_prices = hourly_rows("da_prices", [6.0], "2024-01-05")
    assert overwrite_and_refresh("hourly_series", prices + new_prices) == {
        (1, "INSERTED"): 1
    }


def test_daily_sync_recomputes_from_new_rows_and_lookback_only(spark, tmp_path):
    values = [float(hour) for hour in range(300)]
    prices = hourly_rows("da_prices", values) + hourly_rows(
        "da_prices", values[:100], "2024-01-20"
    )
    new_prices = hourly_rows("da_prices", [7.0] * 24, "2024-01-25")
    points = [
        (*row, None, ts("2024-01-24"), 1, position)
        for position, row in enumerate(new_prices)
    ]
    input_dir = write_tables(
        tmp_path / "data",
        market_zones=[zone()],
        hourly_series=prices * 2,
        feed_points=points,
    )
    assert (
        features.refresh_features(spark, input_dir, output_dir=tmp_path).count() == 24
    )
    assert_matches_full_rebuild(spark, input_dir, tmp_path)
    recompute_input_df = spark.read.parquet(str(tmp_path / "features/recomputed_from"))
    assert recompute_input_df.distinct().count() == 168 + 24


def test_prediction_after_sync_refreshes_features_and_logs_stale_model(
    spark, awkward_dir, tmp_path, caplog
):
    options = {
        "output_dir": tmp_path,
        "settings": Settings(forest=ForestSettings(trees=2)),
    }
    modelling.predict_holdout(spark, awkward_dir, **options)
    assert "changed" not in caplog.text
    ingestion.sync_prices(spark, awkward_dir, **options)
    modelling.predict_holdout(spark, awkward_dir, **options)
    assert_matches_full_rebuild(spark, awkward_dir, tmp_path)
    assert "changed since the saved model was trained" in caplog.text
