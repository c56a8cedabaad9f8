"""Jobs that request, verify, publish and log the daily commentary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcurve.names import ZONE
from wattcurve.operators import archive, briefing, call_log, features, grounding
from wattcurve.operators.curve import FORECAST_DATE
from wattcurve.operators.grounding import CALL, COMMENTED_DAY, PASSED
from wattcurve.plans.curve import load_curve_documents
from wattcurve.plans.features import load_feature_table
from wattcurve.plans.modelling import load_validation_scores
from wattcurve.plans.quality import load_summaries
from wattcurve.run import RunContext
from wattcurve.session import run_concurrently
from wattcurve.sources import tables, text_service
from wattcurve.sources.keyed_table import KeyedTable
from wattcurve.sources.text_service import REQUEST_COLUMNS, ChatService, Service

CALLS = "commentary_calls"
# Output folders for calls verified against their request context and the run context, respectively.
AS_CALLED = "commentary"
DAILY = "daily_commentary"
PUBLISHED = f"{DAILY}/published"
PAGES = f"{DAILY}/pages"
RUN_CONTEXT = "run_context_json"


def _log_table(run: RunContext, name: str, key: list[str]) -> KeyedTable:
    path = run.workspace.path(f"call_log/{name}")
    return KeyedTable(run.spark, path, call_log.RECORD_SCHEMA, key, file_format="json")


def _upsert_dated_log(run: RunContext, verified_calls: DataFrame) -> DataFrame:
    """Upsert one call per zone and date, unless a newer one is already logged; return the log."""
    log_table = _log_table(run, "dated", COMMENTED_DAY)
    log_table.merge(
        call_log.superseding_records(
            call_log.log_records(verified_calls), log_table.read()
        )
    )
    return log_table.read()


def _log_samples(run: RunContext, calls: DataFrame) -> DataFrame:
    """Log the earliest call of each zone that has no sample yet; return all samples."""
    samples = _log_table(run, "samples", [ZONE])
    new_samples = call_log.earliest_calls(calls).join(samples.read(), ZONE, "left_anti")
    samples.merge(call_log.log_records(grounding.verified(new_samples)))
    return samples.read()


def _publish(run: RunContext, commentary_df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the folder's Markdown pages and JSON log, given one checked call per zone and date."""
    workspace = run.workspace
    partition_cols = [FORECAST_DATE]
    commentary_df = workspace.save(f"{folder}/published", commentary_df)
    pages = commentary_df.select(
        *COMMENTED_DAY, grounding.commentary_page().alias("text")
    )
    records = call_log.log_records(commentary_df.filter(F.col(CALL).isNotNull()))
    run_concurrently(
        run.spark,
        lambda: workspace.save_per_zone(
            f"{folder}/pages", pages, ["text"], "text", partition_cols
        ),
        lambda: workspace.save(f"{folder}/log", records, "json"),
    )
    return commentary_df


def _call_service(
    run: RunContext, requests: DataFrame, service: Service | None
) -> DataFrame:
    """Send each distinct request that has not yet succeeded, and append to the calls table."""
    service = service or ChatService.configured(run.settings.commentary)
    existing_calls = run.landed(CALLS, missing_ok=True)
    successful_requests = (
        existing_calls.filter("success").select(REQUEST_COLUMNS).distinct()
    )
    prompts = requests.select(*REQUEST_COLUMNS, "user_prompt").distinct()
    pending_requests = prompts.join(successful_requests, REQUEST_COLUMNS, "left_anti")
    first_id = tables.next_id(existing_calls, CALL)
    calls = text_service.send_prompts(
        pending_requests, service, run.settings.commentary, first_id
    )
    calls = run.workspace.save("commentary/last_calls", calls)
    run.land(CALLS, calls)
    return calls


def run_commentary_stage(run: RunContext, service: Service | None = None) -> DataFrame:
    """Publish a commentary for every curve view, verified against this run's context metrics.

    If a ``service`` is passed or configured, pending requests are sent first. Otherwise,
    only previously recorded calls are used.
    """
    documents = (
        load_curve_documents(run)
        .select(ZONE, F.struct("*").alias("curve"))
        .join(
            load_summaries(run).select(ZONE, F.struct("*").alias("quality")),
            ZONE,
            "left",
        )
        .join(load_validation_scores(run), ZONE, "left")
    )
    requests = briefing.commentary_requests(
        documents, load_feature_table(run).read(), [ZONE]
    )
    requests = run.workspace.save("commentary/requests", requests)
    if service or run.settings.commentary.endpoint:
        _call_service(run, requests, service)
    latest_calls = grounding.latest_calls(run.landed(CALLS, missing_ok=True))
    contexts = requests.select(*COMMENTED_DAY, F.col("context_json").alias(RUN_CONTEXT))
    calls = contexts.join(latest_calls, COMMENTED_DAY, "left")
    return _publish(run, grounding.with_commentary(calls, RUN_CONTEXT), DAILY)


def daily_commentary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish the commentary on each zone's curve view, verified against that view's metrics."""
    published = run_commentary_stage(RunContext(spark, data_dir, **options))
    context = F.col(RUN_CONTEXT).alias("context_json")
    return published.select(*COMMENTED_DAY, context, CALL, PASSED, "commentary")


def _archive_requests(run: RunContext) -> DataFrame:
    documents = archive.run_documents(run.table("run_archive"))
    key_cols = [archive.RUN, ZONE]
    requests = briefing.commentary_requests(
        documents, features.feature_rows(run.panel), key_cols
    )
    skipped_runs = documents.filter(~briefing.has_forecast_date()).select(key_cols)
    workspace = run.workspace
    saved_requests, _ = run_concurrently(
        run.spark,
        lambda: workspace.save("commentary/archive_requests", requests),
        lambda: workspace.report("runs_without_curve_document", skipped_runs),
    )
    return saved_requests


def commentary_requests(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build and save the context metrics and commentary prompt for each archived run."""
    return _archive_requests(RunContext(spark, data_dir, **options)).drop(
        "context_json", "system_prompt"
    )


def call_commentary_service(
    spark: SparkSession, data_dir: str, service: Service | None = None, **options
) -> DataFrame:
    """Send every archived run's prompt to the text service, and log each response or failure."""
    run = RunContext(spark, data_dir, **options)
    return _call_service(run, _archive_requests(run), service)


def publish_commentary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Publish each day's latest commentary if it passes number verification."""
    run = RunContext(spark, data_dir, **options)
    commentary_df = grounding.with_commentary(grounding.latest_calls(run.landed(CALLS)))
    published = _publish(run, commentary_df, AS_CALLED)
    return published.select(*COMMENTED_DAY, CALL, PASSED, "commentary")


def call_log_records(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Update the JSON audit log: the latest call per date and a write-once sample per zone."""
    run = RunContext(spark, data_dir, **options)
    calls = run.landed(CALLS)
    dated_log, sample_log = run_concurrently(
        spark,
        lambda: _upsert_dated_log(
            run, grounding.verified(grounding.latest_calls(calls))
        ),
        lambda: _log_samples(run, calls),
    )

    def format_log(records: DataFrame, log_kind: str) -> DataFrame:
        output_cols = records.drop(ZONE, "system_prompt", "user_prompt", PASSED).columns
        return records.select(ZONE, F.lit(log_kind).alias("log_kind"), *output_cols)

    return format_log(dated_log, "DATED").union(format_log(sample_log, "SAMPLE"))


def daily_driver_figures(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute daily and weekly load, wind and solar averages for each delivery day's commentary."""
    panel = RunContext(spark, data_dir, **options).panel
    return briefing.daily_levels(features.feature_rows(panel), panel.skew)


def extract_numbers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Extract the numbers in each commentary, excluding years and horizons such as "7-day"."""
    calls = grounding.distinct_calls(
        RunContext(spark, data_dir, **options).landed(CALLS)
    )
    return grounding.written_numbers(calls)


def verify_numbers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report the numbers in each response that match no value in its request context."""
    calls = (
        RunContext(spark, data_dir, **options)
        .landed(CALLS)
        .filter(grounding.is_answered())
    )
    verified_calls = grounding.verified(grounding.distinct_calls(calls))
    return verified_calls.select(CALL, ZONE, "numbers_found", "untraced", PASSED)


def commentary_usage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Aggregate service calls, failures, rejections, tokens and latency by model and month."""
    return call_log.monthly_usage(RunContext(spark, data_dir, **options).landed(CALLS))
