"""Streaming inference: score newly written feature rows with the saved price model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcurve.models.forest import ZoneSizes
from wattcurve.names import HOLDOUT, HOUR_OF_DAY
from wattcurve.operators.bands import with_bands
from wattcurve.operators.features import FEATURE_KEY, has_all_inputs
from wattcurve.operators.panel import with_split
from wattcurve.plans import modelling
from wattcurve.plans.features import load_feature_table
from wattcurve.run import RunContext
from wattcurve.sources.keyed_table import DELETED, VERSION
from wattcurve.streaming.upkeep import Upkeep

_PREDICTION_SCHEMA = """
    zone_id bigint, delivery_start_utc timestamp_ntz, target double, da_price_lag_168h double,
    y_pred double, p10_band double, p90_band double, feature_version int"""


def stream_price_scoring(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Sync holdout forecasts and prediction bands with the feature table, using the saved model."""
    run = RunContext(spark, data_dir, **options)
    upkeep = Upkeep(run, "predictions")
    features = load_feature_table(run)
    # Load the bands first so that, if the model needs training, both share the same row counts.
    bands = modelling.load_residual_bands(run)
    forest = modelling.load_forest(run)
    predictions = upkeep.table("current", _PREDICTION_SCHEMA, FEATURE_KEY)

    def process_batch(commits: DataFrame) -> None:
        changes = with_split(features.written_by(commits), run.zones, HOLDOUT)
        holdout = features.latest(changes).withColumnRenamed(VERSION, "feature_version")
        # A feature table rebuild invalidates all earlier rows, even those not in the new snapshot.
        is_stale = F.col("feature_version") < features.snapshot_version
        is_scorable = ~is_stale & ~F.col(DELETED) & has_all_inputs()
        orphaned = (
            predictions.read().filter(is_stale).join(holdout, FEATURE_KEY, "left_anti")
        )
        keys_to_delete = (
            holdout.filter(~is_scorable)
            .select(FEATURE_KEY)
            .union(orphaned.select(FEATURE_KEY))
        )

        output_columns = [*modelling.FORECAST_COLUMNS, HOUR_OF_DAY, "feature_version"]
        scored = forest.predict(
            holdout.filter(is_scorable), output_columns, ZoneSizes.of(changes)
        )
        predictions.merge(
            with_bands(scored, bands, modelling.BAND_KEY), deleted=keys_to_delete
        )

    upkeep.follow(
        features.stream_commits(run.settings.stream.files_per_batch), process_batch
    )
    return predictions.read().drop("feature_version")
