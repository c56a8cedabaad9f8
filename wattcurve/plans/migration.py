"""Jobs that migrate cache files and run outputs from a legacy installation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattcurve.operators import archive, legacy
from wattcurve.plans.ingestion import import_validated_cache
from wattcurve.run import RunContext
from wattcurve.session import run_concurrently
from wattcurve.sources import cache_files, run_folders

CACHE_FOLDER = "cache_files"
RUNS_FOLDER = "run_folders"
CACHE_IMPORT_SUMMARY = "migration/cache_files"
RUN_HISTORY = "migration/run_history"


def migrate_cache_folder(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Import a folder of Parquet cache files with varying schemas and return a per-file summary.

    ``folder`` defaults to ``cache_files`` under ``data_dir`` and is never modified. Rows follow
    the same import rules as the ``legacy_cache`` table. Empty files are omitted from the summary.
    """
    run = RunContext(spark, data_dir, **options)
    cache_rows = cache_files.read_cache_files(
        spark, folder or f"{data_dir}/{CACHE_FOLDER}"
    )
    validated, imported = import_validated_cache(
        run, legacy.validate_cache_rows(cache_rows, run.zones)
    )
    return run.workspace.save(
        CACHE_IMPORT_SUMMARY, legacy.summarize_file_imports(validated, imported)
    )


def migrate_run_folders(
    spark: SparkSession, data_dir: str, folder: str | None = None, **options
) -> DataFrame:
    """Load JSON files from previous runs into a typed history table and report unreadable files.

    ``folder`` defaults to ``run_folders`` under ``data_dir`` and is never modified. Archived runs
    are included even if they have no files, but all metrics come from the files.
    """
    run = RunContext(spark, data_dir, **options)
    workspace = run.workspace
    archived_runs = run.table("run_archive", missing_ok=True)
    runs = run_folders.read_run_folders(
        spark, folder or f"{data_dir}/{RUNS_FOLDER}", archived_runs
    )
    runs = workspace.save("migration/run_documents", runs)
    history, _ = run_concurrently(
        spark,
        lambda: workspace.save(RUN_HISTORY, archive.run_history(runs)),
        lambda: workspace.report(
            "unreadable_run_files", archive.unreadable_files(runs)
        ),
    )
    return history
