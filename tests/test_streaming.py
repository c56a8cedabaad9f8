"""Arrival order, batch sizes, duplicates and restarts must not change a stream's final table."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, query
from wattcurve.jobs import JOBS
from wattcurve.plans import features, ingestion, modelling
from wattcurve.settings import ForestSettings, Settings
from wattcurve.sources.tables import create_small_dataframe
from wattcurve.streaming.monitoring import months_to_redo
from wattcurve.streaming.scoring import stream_price_scoring

FILES = 4


def test_streaming_scores_match_batch_after_feature_updates(
    spark, awkward_dir, tmp_path
):
    options = {
        "output_dir": tmp_path,
        "settings": Settings(forest=ForestSettings(trees=10)),
    }

    def verify_and_count_scores() -> int:
        streamed_df = stream_price_scoring(spark, awkward_dir, **options).drop(
            "p10_band", "p90_band"
        )
        assert_same_rows(
            streamed_df, modelling.predict_holdout(spark, awkward_dir, **options)
        )
        return streamed_df.count()

    counts = [verify_and_count_scores()]
    features.refresh_features(spark, awkward_dir, **options)
    counts.append(verify_and_count_scores())
    ingestion.upsert_revisions(spark, awkward_dir, **options)
    features.build_features(spark, awkward_dir, **options)
    counts.append(verify_and_count_scores())
    assert len(set(counts)) == 3


def test_late_load_row_reprocesses_only_months_within_rolling_window(spark):
    row_counts = [744, 600, 71, 720, 670, 744, 744, 744]
    months = [
        (date(2024, n, 1), zone, size)
        for n, size in enumerate(row_counts, 1)
        for zone in (1, 2)
    ]
    sizes_df = create_small_dataframe(
        spark, months, "delivery_month date, zone_id bigint, row_count bigint"
    )
    reprocess_df = months_to_redo(
        sizes_df, sizes_df.filter("zone_id = 1 AND month(delivery_month) = 4")
    )
    assert {
        (zone, day.month): is_affected
        for day, zone, is_affected in reprocess_df.collect()
    } == {
        **{(1, month): False for month in (2, 3)},
        **{(1, month): True for month in (4, 5, 6)},
    }
