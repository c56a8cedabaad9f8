"""Jobs that evaluate a challenger without modifying the current price model."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcurve.models import challenger
from wattcurve.models.challenger import CHALLENGER, CURRENT
from wattcurve.names import HOLDOUT, PREDICTION, TIMESTAMP, TARGET, TRAIN, ZONE
from wattcurve.operators.features import MODEL_INPUTS, WEEK_LAG
from wattcurve.operators.panel import filter_splits, with_settings
from wattcurve.plans.features import feature_table
from wattcurve.plans.modelling import (
    FORECAST_COLUMNS,
    load_forest,
    load_usable_rows,
    zone_sizes,
)
from wattcurve.run import RunContext
from wattcurve.session import run_concurrently

logger = logging.getLogger(__name__)

PIPELINE_PATH = "challenger/pipeline"
TRAINING_METADATA = "challenger/trained_on"
COMPARISON_FORECASTS = "challenger/both_forecasts"
RECOMMENDATIONS = "challenger/recommendations"


def _train_and_save(run: RunContext, usable_df: DataFrame) -> None:
    """Train and save the challenger, writing metadata last so a partial save is never loaded."""
    model = challenger.fit(filter_splits(usable_df, TRAIN), run.settings.forest)
    run.workspace.save_note(TRAINING_METADATA)
    if model:
        model.write().overwrite().save(run.workspace.path(PIPELINE_PATH))
        run.workspace.save_note(
            TRAINING_METADATA, feature_version=feature_table(run).version
        )


def load_challenger(run: RunContext) -> PipelineModel | None:
    """Load the saved challenger pipeline, or return None if there is none."""
    if not (metadata := run.workspace.note(TRAINING_METADATA)):
        return None
    if metadata["feature_version"] != feature_table(run).version:
        logger.warning(
            "The features have changed since the saved challenger was trained."
        )
    return PipelineModel.load(run.workspace.path(PIPELINE_PATH))


def challenge_price_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Train and save a challenger, and recommend it where it clearly lowers the holdout MAE.

    Both models are loaded from storage and scored on the same hours.
    """
    run = RunContext(spark, data_dir, **options)
    usable_df = load_usable_rows(run)
    save = run.workspace.save
    sizes = zone_sizes(usable_df)
    holdout = filter_splits(usable_df, HOLDOUT)
    current_model, _ = run_concurrently(
        spark, lambda: load_forest(run, sizes), lambda: _train_and_save(run, usable_df)
    )
    scored = current_model.predict(
        holdout, [ZONE, TIMESTAMP, TARGET, *MODEL_INPUTS], sizes
    )
    scored = scored.drop("train_rows").withColumnRenamed(PREDICTION, CURRENT)
    comparison = challenger.predict(load_challenger(run), scored).select(
        ZONE,
        TIMESTAMP,
        "train_rows",
        TARGET,
        WEEK_LAG,
        CURRENT,
        F.col(PREDICTION).alias(CHALLENGER),
    )
    comparison = save(COMPARISON_FORECASTS, comparison)

    recommendations = challenger.recommendations(
        comparison, run.settings.min_mae_gain_eur_mwh
    )
    return with_settings(
        comparison,
        save(RECOMMENDATIONS, recommendations, "json"),
        "mae_gain",
        "replace_model",
    )


def predict_with_challenger(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast every usable holdout hour with the saved challenger, and write the predictions.

    The challenger is trained on all zones, so it also covers those with too little history for
    a per-zone model. It is trained and saved first if missing.
    """
    run = RunContext(spark, data_dir, **options)
    usable_df = load_usable_rows(run)
    if not run.workspace.note(TRAINING_METADATA):
        _train_and_save(run, usable_df)
    scored = challenger.predict(load_challenger(run), filter_splits(usable_df, HOLDOUT))
    predictions = scored.select(*FORECAST_COLUMNS, PREDICTION)
    return run.workspace.save("challenger/holdout_predictions", predictions)
