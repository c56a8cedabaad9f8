"""Jobs that archive a run's JSON documents and audit the documents of all archived runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcurve.names import ZONE
from wattcurve.operators import archive
from wattcurve.operators.archive import RUN
from wattcurve.plans import curve, modelling, quality
from wattcurve.run import RunContext
from wattcurve.sources import tables

ARCHIVE = "run_archive"
ARCHIVE_FOLDER = "archive"
FINISHED_AT = "finished_at"
DOCUMENT_OUTPUTS = {
    "qa_summary": quality.SUMMARIES,
    "metrics": modelling.METRICS,
    "curve_doc": curve.DOCUMENTS,
}


def read_raw_documents(run: RunContext, document: str) -> DataFrame:
    """Read each zone's document as raw text, whether or not it is valid JSON."""
    lines = run.workspace.load(DOCUMENT_OUTPUTS[document], f"{document} string", "text")
    zone = F.regexp_extract(document, rf'"{ZONE}"\s*:\s*(-?[0-9]+)', 1).try_cast(
        "bigint"
    )
    return lines.select(zone.alias(ZONE), document)


def _read_workspace_archive(run: RunContext) -> DataFrame:
    archive_dir = run.workspace.path(ARCHIVE_FOLDER)
    return tables.read_table(run.spark, archive_dir, ARCHIVE, missing_ok=True)


def _find_uncopied_runs(run: RunContext) -> DataFrame:
    input_archive = run.table(ARCHIVE, missing_ok=True)
    return input_archive.join(
        _read_workspace_archive(run), [RUN, ZONE, FINISHED_AT], "left_anti"
    )


def load_archive(run: RunContext) -> DataFrame:
    """Load the input archive together with any runs archived in this workspace."""
    archive_dir = (
        None if run.workspace.is_unused else run.workspace.path(ARCHIVE_FOLDER)
    )
    if not archive_dir or not tables.has_table(run.spark, archive_dir, ARCHIVE):
        return run.table(ARCHIVE)
    return _read_workspace_archive(run).union(_find_uncopied_runs(run))


def archive_finished_run(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append each zone's quality, metrics and curve documents to the archive, then audit them.

    Missing documents are generated first. The job is idempotent: a zone's run is identified by the
    digest of its three documents, so identical documents are archived once, even if rewritten.
    """
    run = RunContext(spark, data_dir, **options)
    if not all(map(run.workspace.has, DOCUMENT_OUTPUTS.values())):
        curve.run_curve_stage(run)
    finished_at = max(map(run.workspace.written_at, DOCUMENT_OUTPUTS.values()))
    finished_at = F.lit(finished_at.isoformat()).cast("timestamp_ntz")

    existing_runs = _read_workspace_archive(run).union(_find_uncopied_runs(run))
    documents = (read_raw_documents(run, document) for document in DOCUMENT_OUTPUTS)
    current = reduce(lambda acc, df: acc.join(df, ZONE, "left"), documents)
    current = archive.with_digest(current)
    join_key = [ZONE, "digest"]
    new_runs = (
        current.join(archive.with_digest(existing_runs), join_key, "left_anti")
        .drop("digest")
        .withColumn(
            RUN, tables.next_id(existing_runs, RUN) + F.monotonically_increasing_id()
        )
        .withColumn(FINISHED_AT, finished_at)
    )
    runs_to_append = _find_uncopied_runs(run).unionByName(new_runs)
    tables.append_to_table(runs_to_append, run.workspace.path(ARCHIVE_FOLDER), ARCHIVE)

    updated_archive = _read_workspace_archive(run)
    run_counts = updated_archive.groupBy(ZONE).agg(F.count("*").alias("zone_runs"))
    matching_runs = archive.with_digest(updated_archive).join(
        current, join_key, "left_semi"
    )
    return archive.audited_runs(matching_runs, run.settings.signal).join(
        run_counts, ZONE
    )


def archived_run_signals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the invalidation flags, edge and signal from each archived run's documents."""
    run = RunContext(spark, data_dir, **options)
    return archive.run_signals(load_archive(run), run.settings.signal)


def flatten_qa_summaries(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flatten archived quality summaries into a history table, quarantining unparseable ones."""
    run = RunContext(spark, data_dir, **options)
    runs = load_archive(run)
    run.workspace.report(
        "unreadable_quality_summaries", archive.unreadable_runs(runs, "qa_summary")
    )
    return archive.quality_history(runs)


def run_output_manifest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report whether each archived run's three documents are present, parseable and complete."""
    return archive.document_manifest(
        load_archive(RunContext(spark, data_dir, **options))
    )
