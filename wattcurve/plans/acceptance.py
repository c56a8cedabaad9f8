"""Acceptance checks that read back a run's outputs and validate them per zone."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.functions.basic import lookup_by_key, explode_literals
from wattcurve.functions.documents import parse_json_document
from wattcurve.names import TRAIN, ZONE
from wattcurve.operators import archive
from wattcurve.operators.features import SERIES_COLUMNS, usable_rows
from wattcurve.plans import commentary, curve, modelling, quality
from wattcurve.plans.archive import read_raw_documents
from wattcurve.plans.features import feature_table
from wattcurve.run import RunContext
from wattcurve.session import (
    run_concurrently,
    clone_session,
    materialize,
    get_parallelism,
)
from wattcurve.sources import submission
from wattcurve.sources.workspace import READ_ERRORS

logger = logging.getLogger(__name__)

OUTPUT = "output_name"
# Minimum rows per zone for the outputs that have a row count check.
MIN_ROWS = {"features": 1_001, "residual_bands": 1, "submission": 6_000}

# A reader returns check rows for an output, each with a zone, a row count and a malformed flag.
Reader = Callable[[RunContext], DataFrame]


def _to_check_rows(
    df: DataFrame, row_count: Column | int = 1, is_flawed: Column | bool = False
) -> DataFrame:
    return df.select(
        ZONE, F.lit(row_count).alias("rows"), F.lit(is_flawed).alias("is_flawed")
    )


def _force_full_scan(df: DataFrame) -> DataFrame:
    """Prevent column pruning with an always-true filter that reads every column."""
    return df.filter(F.hash(*df.columns).cast("long") + 2**32 > 0)


def _check_table(name: str, run: RunContext) -> DataFrame:
    return _to_check_rows(_force_full_scan(run.workspace.load(name)))


def _check_pages(name: str, run: RunContext) -> DataFrame:
    lines = run.workspace.load(name, f"value string, {ZONE} bigint", "text")
    return _to_check_rows(lines.filter(F.col("value").rlike(r"^\s*[^#\s]")))


def _check_documents(document: str, name: str, run: RunContext) -> DataFrame:
    raw_documents = read_raw_documents(run, document)
    is_flawed = archive.document_status(document) != "OK"
    if name == curve.DOCUMENTS:
        flags = parse_json_document(document, "invalidation_flags string")[
            "invalidation_flags"
        ]
        is_flawed |= flags.isNull()
    return _to_check_rows(
        archive.with_parsed_documents(raw_documents, document), is_flawed=is_flawed
    )


def _check_submission(name: str, run: RunContext) -> DataFrame:
    reader = run.spark.read.schema(f"value string, {ZONE} bigint")
    files = reader.text(run.workspace.path(name), wholetext=True)
    lines = F.array_remove(F.split("value", r"\r?\n"), "")
    records = F.slice(lines, 2, F.size(lines))

    def is_malformed(record: Column) -> Column:
        return (
            F.regexp_extract(record, "^[^,]+,([^,]+)$", 1).try_cast("double").isNull()
        )

    has_invalid_header = F.get(lines, 0) != ",".join(submission.COLUMNS)
    return _to_check_rows(
        files, F.size(records), has_invalid_header | F.exists(records, is_malformed)
    )


def _check_features(run: RunContext) -> DataFrame:
    table = feature_table(run)
    missing_columns = {*SERIES_COLUMNS, "residual_load_mw"} - set(
        table.snapshot_files().columns
    )
    return _to_check_rows(
        _force_full_scan(table.read()), is_flawed=bool(missing_columns)
    )


def _check_importance(name: str, run: RunContext) -> DataFrame:
    return _to_check_rows(run.zones, _force_full_scan(run.workspace.load(name)).count())


def _folder(read: Callable[[str, RunContext], DataFrame], name: str) -> Reader:
    return lambda run: (
        read(name, run)
        if run.workspace.has_files(name)
        else _to_check_rows(run.zones, 0)
    )


_READERS: dict[str, Reader] = {
    "qa_report": _folder(_check_pages, quality.REPORTS),
    "qa_summary": _folder(partial(_check_documents, "qa_summary"), quality.SUMMARIES),
    "features": _check_features,
    "model": _folder(_check_table, modelling.FOREST),
    "residual_bands": _folder(_check_table, modelling.BANDS),
    "metrics": _folder(partial(_check_documents, "metrics"), modelling.METRICS),
    "submission": _folder(_check_submission, modelling.SUBMISSION),
    "forecast_vs_actual": _folder(_check_table, modelling.FORECAST_VS_ACTUAL),
    "feature_importance": _folder(_check_importance, modelling.IMPORTANCE),
    "curve_view": _folder(partial(_check_documents, "curve_doc"), curve.DOCUMENTS),
    "commentary": _folder(_check_pages, commentary.PAGES),
}
# Outputs that exist only for zones with usable training rows, even when zones share the files.
_MODEL_OUTPUTS = list(_READERS)[3:9]
_TRAIN_ROWS = "train_rows"


def _check_train_rows(run: RunContext) -> DataFrame:
    return _to_check_rows(usable_rows(feature_table(run).read(), run.zones, TRAIN))


def _summarize_output(run: RunContext, name: str, read: Reader) -> DataFrame:
    """Return an output's row count and malformed flag per zone. The count is null if unreadable."""
    try:
        aggs = F.sum("rows").alias("rows"), F.max("is_flawed").alias("is_flawed")
        summary = materialize(read(run).groupBy(ZONE).agg(*aggs), "output-tally")
    except READ_ERRORS as error:
        logger.error(
            "Output %s cannot be read: %s", name, str(error).partition("\n")[0]
        )
        summary = _to_check_rows(run.zones, F.lit(None).cast("long"), is_flawed=True)
    return summary.withColumn(OUTPUT, F.lit(name))


def _tune_for_small_files(run: RunContext) -> RunContext:
    """Return a run context whose session avoids Spark's default of one task per zone directory."""
    config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(run.spark)
        ),
        "spark.sql.files.openCostInBytes": "512k",
    }
    return RunContext(
        clone_session(run.spark, config), run.data_dir, run.workspace.root, run.settings
    )


def output_statuses(run: RunContext) -> DataFrame:
    """Return MISSING, MALFORMED, SHORT or OK per zone and output, with row counts where checked."""
    run, readers = _tune_for_small_files(run), {
        **_READERS,
        _TRAIN_ROWS: _check_train_rows,
    }
    summaries = run_concurrently(
        run.spark,
        *(partial(_summarize_output, run, *entry) for entry in readers.items()),
    )

    name = F.col(OUTPUT)
    actual_rows = F.col("rows")
    min_rows = lookup_by_key(OUTPUT, MIN_ROWS)
    indicates_training = name.isin(_TRAIN_ROWS, "model", "metrics") & (actual_rows > 0)
    is_trained = F.count_if(indicates_training).over(Window.partitionBy(ZONE)) > 0
    is_missing = F.col("is_flawed").isNull() | (
        name.isin(*_MODEL_OUTPUTS) & ~is_trained
    )
    status = (
        F.when(actual_rows == 0, "MISSING")
        .when(F.col("is_flawed"), "MALFORMED")
        .when(actual_rows < min_rows, "SHORT")
        .otherwise("OK")
    )
    row_count = F.when(min_rows.isNotNull(), F.zeroifnull(actual_rows))
    return (
        run.zones.select(ZONE, explode_literals(readers).alias(OUTPUT))
        .join(reduce(DataFrame.union, summaries), [ZONE, OUTPUT], "left")
        .withColumn("rows", F.when(is_missing, 0).otherwise(actual_rows))
        .filter(name != _TRAIN_ROWS)
        .select(ZONE, OUTPUT, row_count.alias("row_count"), status.alias("status"))
    )
