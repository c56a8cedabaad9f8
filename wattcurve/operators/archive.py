"""Reading the quality, metrics and curve documents that earlier runs have left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcurve.functions.clock import parse_instant
from wattcurve.functions.documents import parse_json_document
from wattcurve.functions.signals import (
    INVALIDATION_FLAGS,
    signal_columns,
    confidence_columns,
)
from wattcurve.names import SERIES, ZONE
from wattcurve.operators import curve, quality
from wattcurve.operators.scenario import SCENARIO_OUTPUT
from wattcurve.settings import SignalSettings

RUN = "run_id"

_SCORES_SCHEMA = "struct<mae double, rmse double>"
DOCUMENT_FIELDS = {
    "qa_summary": quality.SUMMARY_FIELDS,
    "metrics": f"""
        naive_validation {_SCORES_SCHEMA}, extra_trees_validation {_SCORES_SCHEMA},
        naive_holdout {_SCORES_SCHEMA}, extra_trees_holdout {_SCORES_SCHEMA},
        rolling_validation_summary struct<n_folds double>""",
    "curve_doc": curve.DOCUMENT_FIELDS,
}
# What each document is called in a run's output folder.
FILE_NAMES = {
    "qa_summary": "qa_summary.json",
    "metrics": "metrics.json",
    "curve_doc": "curve_view.json",
}

# The keys that each document must have, with the value demanded of them if there is one.
REQUIRED_KEYS = {
    "qa_summary": {"series": None, "all_checks_passed": None},
    "metrics": {
        "naive_validation": None,
        "extra_trees_validation": None,
        "naive_holdout": None,
        "extra_trees_holdout": None,
        "rolling_validation_summary": None,
    },
    "curve_doc": {
        "production.output_type": curve.PRODUCTION_OUTPUT,
        "scenario.output_type": SCENARIO_OUTPUT,
    },
}


def with_parsed_documents(archive: DataFrame, *documents: str) -> DataFrame:
    """Add the struct ``parsed`` with the named documents, each null unless it is valid JSON."""
    parsed = F.struct(
        [parse_json_document(doc, DOCUMENT_FIELDS[doc]).alias(doc) for doc in documents]
    )
    # Coming from a generator, the struct is not parsed again for each filter that reads it.
    return archive.withColumn("parsed", F.explode(F.array(parsed)))


def run_documents(archive: DataFrame) -> DataFrame:
    """Each run's ``quality`` and ``curve`` documents and its model's ``validation`` scores."""
    return with_parsed_documents(archive, *DOCUMENT_FIELDS).select(
        RUN,
        ZONE,
        F.col("parsed.qa_summary").alias("quality"),
        F.col("parsed.metrics.extra_trees_validation").alias("validation"),
        F.col("parsed.curve_doc").alias("curve"),
    )


def run_signals(archive: DataFrame, settings: SignalSettings) -> DataFrame:
    """Flags, edge and signal of every run whose curve document states a fair value."""
    production = F.col("curve.production")
    fair_value = production["da_baseload_eur_mwh"]
    width = production["confidence_p90_eur_mwh"] - production["confidence_p10_eur_mwh"]
    return (
        run_documents(archive)
        .filter(fair_value.isNotNull())
        .select("*", "curve.market_forward_quote.*")
        .withColumns(
            confidence_columns(
                "quality.all_checks_passed", width, "validation.rmse", settings
            )
        )
        .withColumns(signal_columns(fair_value))
        .select(
            RUN,
            ZONE,
            *INVALIDATION_FLAGS,
            "threshold_eur_mwh",
            "edge_eur_mwh",
            "signal",
        )
    )


def quality_history(archive: DataFrame) -> DataFrame:
    """One typed row per run and series of its quality summary."""
    summary = F.col("parsed.qa_summary")
    entry = F.col("entry")
    return (
        with_parsed_documents(archive, "qa_summary")
        .withColumn("outliers_flagged", quality.count_flagged_outliers(summary[SERIES]))
        .select("*", F.explode(summary[SERIES]).alias(SERIES, "entry"))
        .select(
            RUN,
            SERIES,
            ZONE,
            summary["run_date"].try_cast("date").alias("run_date"),
            entry["coverage_pct"].alias("coverage_pct"),
            entry["gaps_gt2h"].alias("gaps_gt2h"),
            F.zeroifnull(entry["outliers"]).alias("outliers"),
            entry["duplicate_utc"].alias("duplicate_utc"),
            "outliers_flagged",
            parse_instant(summary["common_end"]).alias("common_end"),
            F.coalesce(summary["all_checks_passed"], F.lit(True)).alias(
                "all_checks_passed"
            ),
        )
    )


def _unreadable_reason(document: str) -> Column:
    """Why a document cannot be read; null if it can."""
    return (
        F.when(F.col(document).isNull(), "MISSING")
        .when(F.col(document) == "", "EMPTY")
        .when(F.col(f"parsed.{document}").isNull(), "INVALID")
    )


def unreadable_runs(archive: DataFrame, document: str) -> DataFrame:
    """The runs whose document cannot be read, with the reason and the text as it is."""
    flawed = with_parsed_documents(archive, document).withColumn(
        "reason", _unreadable_reason(document)
    )
    return flawed.filter(F.col("reason").isNotNull()).select(
        RUN, ZONE, "reason", document
    )


def _failed_keys(document: str) -> Column:
    def name_if_failing(key: str, demanded: str | None) -> Column:
        found = F.col(f"parsed.{document}.{key}")
        return F.when(
            found.isNull() if demanded is None else ~found.eqNullSafe(demanded), key
        )

    failing = [
        name_if_failing(*required)
        for required in sorted(REQUIRED_KEYS[document].items())
    ]
    return F.when(
        _unreadable_reason(document).isNull(), F.array_compact(F.array(*failing))
    ).otherwise(F.array())


def document_status(document: str) -> Column:
    """MISSING, EMPTY, INVALID, INCOMPLETE or OK, for a document of :func:`with_parsed`."""
    completeness = F.when(F.size(_failed_keys(document)) > 0, "INCOMPLETE").otherwise(
        "OK"
    )
    return F.coalesce(_unreadable_reason(document), completeness)


def document_manifest(archive: DataFrame) -> DataFrame:
    """Per run and document: its size, and whether it is there, readable and complete."""

    def audit(document: str) -> Column:
        return F.struct(
            F.lit(document).alias("document"),
            ZONE,
            F.octet_length(document).cast("bigint").alias("size_bytes"),
            document_status(document).alias("status"),
            _failed_keys(document).alias("failed_keys"),
        )

    audits = F.inline(F.array(*map(audit, DOCUMENT_FIELDS)))
    return with_parsed_documents(archive, *DOCUMENT_FIELDS).select(RUN, audits)


def _status_columns() -> list[Column]:
    return [
        document_status(name).alias(f"{name.partition('_')[0]}_status")
        for name in DOCUMENT_FIELDS
    ]


def _forecast_date() -> Column:
    return (
        F.col("parsed.curve_doc.forecast_date")
        .try_cast("date")
        .alias(curve.FORECAST_DATE)
    )


def audited_runs(archive: DataFrame, settings: SignalSettings) -> DataFrame:
    """Each run's documents with their statuses, and the verdict, day and signal that they state."""
    signals = run_signals(archive, settings).select(RUN, "threshold_eur_mwh", "signal")
    stated = ["parsed.qa_summary.all_checks_passed", _forecast_date()]
    parsed = with_parsed_documents(archive, *DOCUMENT_FIELDS)
    runs = parsed.select(RUN, ZONE, *DOCUMENT_FIELDS, *_status_columns(), *stated)
    return runs.join(signals, RUN, "left")


def with_digest(runs: DataFrame) -> DataFrame:
    """Add a ``digest`` of the three documents, which tells a zone's runs apart."""
    return runs.withColumn("digest", F.sha2(F.to_json(F.array(*DOCUMENT_FIELDS)), 256))


def run_history(runs: DataFrame) -> DataFrame:
    """One typed row per run: its documents' statuses, and the figures of the readable ones."""
    errors = {
        "validation_mae": "extra_trees_validation.mae",
        "validation_rmse": "extra_trees_validation.rmse",
        "holdout_mae": "extra_trees_holdout.mae",
        "naive_holdout_mae": "naive_holdout.mae",
    }
    production = ["da_baseload_eur_mwh", "da_peak_eur_mwh", *curve.CONFIDENCE_LEVELS]
    return with_parsed_documents(runs, *DOCUMENT_FIELDS).select(
        RUN,
        ZONE,
        *_status_columns(),
        "parsed.qa_summary.all_checks_passed",
        *(F.col(f"parsed.metrics.{key}").alias(name) for name, key in errors.items()),
        _forecast_date(),
        *(f"parsed.curve_doc.production.{name}" for name in production),
        *(f"parsed.curve_doc.scenario.{name}" for name in curve.SCENARIO_VALUES),
    )


def unreadable_files(runs: DataFrame) -> DataFrame:
    """The files in each run's ``folder`` that are empty or no JSON object, with path and text."""

    def file(document: str) -> Column:
        return F.struct(
            F.concat_ws("/", "folder", F.lit(FILE_NAMES[document])).alias("path"),
            _unreadable_reason(document).alias("reason"),
            F.col(document).alias("text"),
        )

    files = F.inline(F.array(*map(file, DOCUMENT_FIELDS)))
    listed = with_parsed_documents(runs, *DOCUMENT_FIELDS).select(RUN, ZONE, files)
    return listed.dropna(subset=["reason", "text"])
