"""Data quality jobs for the stored series and the landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcurve.names import (
    LOAD,
    LOCAL_DATE,
    LOCAL_TIME,
    POINT_KEY,
    SERIES_KEY,
    VALUE,
    ZONE,
)
from wattcurve.operators import (
    coverage,
    distribution,
    feed_profile,
    gaps,
    outliers,
    quality,
    quality_report,
)
from wattcurve.operators.lookup import lookup_join
from wattcurve.operators.panel import filter_zones, with_local_time
from wattcurve.run import RunContext
from wattcurve.session import run_concurrently
from wattcurve.sources import tables

QUALITY_METRICS = "quality/figures"
REPORTS = "quality/report"
SUMMARIES = "quality/summary"


def _save_quality_metrics(run: RunContext) -> DataFrame:
    return run.workspace.save(
        QUALITY_METRICS,
        quality.compute_quality_metrics(run.panel, with_distribution=True),
    )


def _save_reports(run: RunContext, metrics: DataFrame) -> None:
    reports = quality_report.render_reports(
        quality_report.build_report_items(metrics), run.run_date
    )
    run.workspace.save_per_zone(REPORTS, reports, ["text"], "text")


def _save_summaries(run: RunContext, metrics: DataFrame) -> None:
    run.workspace.save(
        SUMMARIES, quality.build_summary_documents(metrics, run.run_date), "json"
    )


def load_summaries(run: RunContext) -> DataFrame:
    """Load the quality summaries, one row per zone, computing and saving them first if missing."""
    if not run.workspace.has(SUMMARIES):
        _save_summaries(run, quality.compute_quality_metrics(run.panel))
    return run.workspace.load(
        SUMMARIES, f"{ZONE} bigint, {quality.SUMMARY_FIELDS}", "json"
    )


def run_quality_stage(run: RunContext) -> DataFrame:
    """Compute the quality metrics once, and use them to write each zone's report and summary."""
    metrics = _save_quality_metrics(run)
    duplicate_counts = metrics.select(*SERIES_KEY, "duplicate_utc_count")
    run_concurrently(
        run.spark,
        lambda: _save_reports(run, metrics),
        lambda: _save_summaries(run, metrics),
        lambda: run.workspace.report(
            "series_with_repeated_stamps",
            duplicate_counts.filter(F.col("duplicate_utc_count") > 0),
        ),
    )
    return metrics.select(quality.QUALITY_CHECK_COLUMNS)


def quality_checks(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Check all series for coverage, gaps, duplicates and outliers; write reports and summaries."""
    return run_quality_stage(RunContext(spark, data_dir, **options))


def qa_summary_documents(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write each zone's quality summary as JSON, then reload and return the documents."""
    run = RunContext(spark, data_dir, **options)
    _save_summaries(run, quality.compute_quality_metrics(run.panel))
    return quality.with_series_list(load_summaries(run))


def qa_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Write each zone's quality report as Markdown, and return one row per report item."""
    run = RunContext(spark, data_dir, **options)
    metrics = _save_quality_metrics(run)
    _save_reports(run, metrics)
    return quality_report.build_report_items(metrics).select(
        quality_report.ITEM_COLUMNS
    )


def load_series_strict(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load stored series filtered to expected hours, rejecting series with duplicate timestamps."""
    run = RunContext(spark, data_dir, **options)
    tables.check_layout(spark, data_dir, "hourly_series")
    series_with_duplicates = coverage.series_with_duplicates(
        filter_zones(run.series, run.zones)
    )
    rejected_series = run.workspace.report("refused_series", series_with_duplicates)
    valid_rows = lookup_join(
        run.panel.on_grid(None), rejected_series, SERIES_KEY, "left_anti"
    )
    localized_rows = with_local_time(valid_rows, run.zones)
    return localized_rows.select(*POINT_KEY, LOCAL_TIME, LOCAL_DATE, VALUE)


def daily_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute each series' coverage per local delivery day."""
    return coverage.daily_coverage(RunContext(spark, data_dir, **options).panel)


def series_alignment(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Check whether each zone's four series cover the same hours."""
    return coverage.alignment(RunContext(spark, data_dir, **options).panel)


def gap_runs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each range of consecutive missing hours to backfill."""
    return gaps.grid_gaps(RunContext(spark, data_dir, **options).panel)


def gap_summary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Summarize short and long gaps per series, listing the first ten long gaps."""
    return gaps.gap_summary(RunContext(spark, data_dir, **options).panel)


def bound_outliers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return stored values outside the plausible range for their series."""
    return outliers.bound_outliers(
        RunContext(spark, data_dir, **options).panel.on_grid()
    )


def rolling_load_outliers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return hourly loads more than three standard deviations from their trailing 28-day mean."""
    panel = RunContext(spark, data_dir, **options).panel
    return outliers.rolling_outliers(panel.on_grid([LOAD]), panel.skew)


def outlier_summary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count outliers per series under the bound and rolling rules, listing the first five."""
    return outliers.outlier_summary(RunContext(spark, data_dir, **options).panel)


def value_distribution(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the exact mean, standard deviation, min, max and percentiles per stored series."""
    return distribution.value_distribution(RunContext(spark, data_dir, **options).panel)


def feed_duplicates(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count duplicate timestamps in the landed feed and how many have conflicting values."""
    return feed_profile.duplicate_counts(
        RunContext(spark, data_dir, **options).landed("feed_points")
    )


def approx_feed_distribution(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute approximate percentiles of the landed feed per zone and series in a single pass."""
    return feed_profile.approx_distribution(
        RunContext(spark, data_dir, **options).landed("feed_points")
    )


def approx_feed_stamps(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the feed's duplicate rate per series and month in a single pass."""
    return feed_profile.approx_redundancy(
        RunContext(spark, data_dir, **options).landed("feed_points")
    )
