"""The daily pipeline: six stages, from sync to commentary, that share data via the workspace."""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcurve.names import ALL_SERIES, ZONE
from wattcurve.operators.curve import FORECAST_DATE
from wattcurve.operators.panel import filter_series
from wattcurve.operators.products import BASELOAD
from wattcurve.plans import (
    acceptance,
    commentary,
    curve,
    features,
    ingestion,
    modelling,
    quality,
)
from wattcurve.run import RunContext
from wattcurve.session import run_concurrently
from wattcurve.sources import market_data, tables

logger = logging.getLogger(__name__)

MANIFEST = "manifest"
FINISHED_STAGES = "finished_stages"
REQUIRED_OUTPUTS = {
    quality.REPORTS: "text",
    quality.SUMMARIES: "text",
    modelling.FOREST: "parquet",
    modelling.BANDS: "parquet",
    modelling.METRICS: "text",
    modelling.SUBMISSION: "csv",
    modelling.FORECAST_VS_ACTUAL: "parquet",
    modelling.IMPORTANCE: "parquet",
    curve.DOCUMENTS: "text",
    commentary.PAGES: "text",
}


def _run_sync(run: RunContext) -> None:
    if source := market_data.create_source(run.settings.feed):
        ingestion.run_fetch_stage(run, source)
    ingestion.run_sync_stage(run)


def _run_quality(run: RunContext) -> None:
    failed_df = quality.run_quality_stage(run).filter(~F.col("all_checks_passed"))
    run.workspace.report(
        "zones_failing_quality", failed_df.select(ZONE).distinct(), logging.WARNING
    )


STAGES = {
    "sync": _run_sync,
    "quality": _run_quality,
    "features": features.run_feature_stage,
    "model": modelling.run_model_stage,
    "curve": curve.run_curve_stage,
    "commentary": commentary.run_commentary_stage,
}


def _finished_stages(run: RunContext) -> set[str]:
    return set(run.workspace.note(FINISHED_STAGES).get("names", ()))


def _write_manifest(run: RunContext) -> None:
    def check_output(name: str, file_format: str) -> tuple[str, str]:
        return name, "OK" if run.workspace.has_rows(name, file_format) else "MISSING"

    entries = run_concurrently(
        run.spark,
        *(partial(check_output, *output) for output in REQUIRED_OUTPUTS.items()),
    )
    for name, status in entries:
        logger.log(
            logging.INFO if status == "OK" else logging.WARNING, "%s %s", status, name
        )
    manifest = tables.create_small_dataframe(
        run.spark, entries, "output string, status string"
    )
    run.workspace.save(MANIFEST, manifest.coalesce(1), "json")


def _build_overview(run: RunContext) -> DataFrame:
    """Summarize the saved outputs in one row per zone; columns of missing outputs are null."""

    def load_or_empty(name: str, fields: str) -> DataFrame:
        schema = f"{ZONE} bigint, {fields}"
        if run.workspace.has(name):
            return run.workspace.load(name, schema)
        return tables.empty_table(run.spark, schema)

    def count_by_zone(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(ZONE).agg(F.count("*").alias(alias))

    metrics = load_or_empty(modelling.METRICS_TABLE, "label string, mae double")
    holdout_mae = metrics.filter(F.col("label") == "model_holdout").select(ZONE, "mae")
    zone_results = (
        load_or_empty(
            curve.VIEWS, f"{FORECAST_DATE} date, {BASELOAD} double, signal string"
        )
        .join(holdout_mae.withColumnRenamed("mae", "holdout_mae"), ZONE, "left")
        .join(load_or_empty(commentary.PUBLISHED, "commentary string"), ZONE, "left")
    )
    return (
        run.zones.select(ZONE)
        .join(
            count_by_zone(filter_series(run.store.read(), ALL_SERIES), "synced_rows"),
            ZONE,
            "left",
        )
        .join(
            load_or_empty(
                quality.QUALITY_METRICS, "all_checks_passed boolean"
            ).distinct(),
            ZONE,
            "left",
        )
        .join(
            count_by_zone(features.feature_table(run).read(), "feature_rows"),
            ZONE,
            "left",
        )
        .join(zone_results, ZONE, "left")
        .fillna(0, ["synced_rows", "feature_rows"])
    )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Collection[str] = tuple(STAGES),
    **options,
) -> DataFrame:
    """Run sync, quality, features, model, curve and commentary, and return a per-zone summary.

    Every stage overwrites its own outputs, so a run can be repeated or restarted at any point.
    ``stages`` selects a subset to run, resuming from earlier stages' outputs in ``output_dir``.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose from {list(STAGES)}."
        )
    run = RunContext(spark, data_dir, **options)
    finished_stages = _finished_stages(run) - set(stages)
    run.workspace.save_note(FINISHED_STAGES, names=sorted(finished_stages))
    for name, stage in STAGES.items():
        if name in stages:
            logger.info("Stage %s, writing to %s", name, run.workspace.root)
            stage(run.reopened())
            finished_stages.add(name)
            run.workspace.save_note(FINISHED_STAGES, names=sorted(finished_stages))
    _write_manifest(run)
    return _build_overview(run)


def check_run_outputs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Validate that each zone's outputs all exist and are non-empty, well formed and long enough.

    Runs the full pipeline first unless every stage has finished. Validation does not modify the
    outputs.
    """
    run = RunContext(spark, data_dir, **options)
    if _finished_stages(run) != set(STAGES):
        run_all_stages(
            spark, data_dir, output_dir=run.workspace.root, settings=run.settings
        )
    statuses = run.workspace.save("output_statuses", acceptance.output_statuses(run))
    run.workspace.report(
        "deficient_outputs", statuses.filter("status != 'OK'"), logging.WARNING
    )
    return statuses
