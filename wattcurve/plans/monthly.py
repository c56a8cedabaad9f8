"""Jobs that maintain the series store partitioned by delivery month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcurve.names import ALL_SERIES, MONTH, POINT_KEY, SERIES_KEY, TIMESTAMP
from wattcurve.operators import month_index, sync
from wattcurve.operators.lookup import lookup_join
from wattcurve.operators.panel import filter_series, filter_zones, with_month
from wattcurve.plans import ingestion
from wattcurve.run import RunContext
from wattcurve.session import run_concurrently
from wattcurve.sources import market_data
from wattcurve.sources.monthly_store import MonthlyStore, collect_distinct_months
from wattcurve.sources.workspace import Workspace

STORE = "store/monthly"
IMPORTED_SERIES = f"{STORE}/taken_over"
LAST_SYNC = f"{STORE}/last_sync"
LAST_BACKFILL = f"{STORE}/last_backfill"
LAST_AUDIT = f"{STORE}/last_audit"


def get_monthly_store(run: RunContext) -> MonthlyStore:
    return MonthlyStore(Workspace(run.spark, run.workspace.path(STORE)))


def _prepare_store(run: RunContext) -> MonthlyStore:
    """Return the store after completing any interrupted write and importing missing series.

    The check for missing series runs only if the source series or the zones have changed.
    """
    store = get_monthly_store(run)
    source_state = run.series_basis()
    store.complete()
    if run.workspace.note(IMPORTED_SERIES) != source_state:
        source_rows = filter_zones(
            filter_series(run.store.read(with_copies=True), ALL_SERIES), run.zones
        )
        missing_rows = lookup_join(
            source_rows, store.latest_stamps(), SERIES_KEY, "left_anti"
        )
        store.put(with_month(missing_rows, TIMESTAMP), with_copies=True)
        run.workspace.save_note(IMPORTED_SERIES, **source_state)
    return store


def maintain_monthly_store(
    spark: SparkSession,
    data_dir: str,
    source: market_data.Source | None = None,
    **options,
) -> DataFrame:
    """Sync the monthly store, rewriting only changed partitions, and return a per-month summary.

    The index identifies both the missing windows and the partitions to trim to the target range,
    so unaffected partitions are not read. If a source is passed or configured, the missing windows
    are fetched from it first. The result includes the start of each series' next missing window.
    """
    run = RunContext(spark, data_dir, **options)
    store = _prepare_store(run)

    def save_sync_table(name: str, df: DataFrame) -> DataFrame:
        return run.workspace.save(f"{LAST_SYNC}/{name}", df)

    index_before, windows = run_concurrently(
        spark,
        lambda: save_sync_table("index_before", store.index()),
        lambda: save_sync_table(
            "windows", sync.missing_windows(store.latest_stamps(), run.zones)
        ),
    )
    if source := source or market_data.create_source(run.settings.feed):
        ingestion.fetch_windows(run, windows, source)
    new_rows = save_sync_table(
        "added", with_month(ingestion.landed_rows_in_windows(run, windows), TIMESTAMP)
    )
    target_ranges = save_sync_table(
        "ranges", sync.target_ranges_to_trim(new_rows, run.zones)
    )
    months = collect_distinct_months(
        new_rows.select(MONTH).union(
            month_index.find_out_of_range_months(index_before, target_ranges)[[MONTH]]
        )
    )
    synced_rows = sync.trim_to_ranges(store.rows(months), target_ranges).unionByName(
        new_rows
    )
    run_concurrently(
        spark,
        lambda: store.rewrite(months, synced_rows),
        lambda: ingestion.report_unfilled_windows(run, windows, new_rows),
    )

    next_windows = sync.missing_windows(store.latest_stamps(), run.zones).select(
        *SERIES_KEY, F.col("window_start").alias("next_window_start")
    )
    changes = month_index.diff_month_index(index_before, new_rows, store.index())
    return save_sync_table("months", changes.join(next_windows, SERIES_KEY))


def backfill_monthly_store(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert revised and missing feed rows into the monthly store, and summarize the changes.

    A sync only appends. This job compares all landed months with the store, but rewrites only the
    partitions where a value differs. Changed rows are saved along with their previous values.
    """
    run = RunContext(spark, data_dir, **options)
    store = _prepare_store(run)
    save = run.workspace.save
    landed_rows = with_month(
        sync.revised_rows(run.landed("feed_points"), run.zones), TIMESTAMP
    )
    landed_rows = save(f"{LAST_BACKFILL}/landed", landed_rows)
    months = collect_distinct_months(landed_rows)
    row_count = store.row_count(months) + landed_rows.count()
    merge_actions = sync.merge_actions(store.rows(months), landed_rows, row_count)
    changed_rows = save(
        f"{LAST_BACKFILL}/changed",
        with_month(sync.filter_material_changes(merge_actions), TIMESTAMP),
    )
    store.put(changed_rows.select(landed_rows.columns))
    return month_index.summarize_revisions(changed_rows)


def repair_monthly_store(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Audit the store's files against its index, and rewrite inconsistent partitions.

    A sync relies on the index, so it cannot detect files lost, restored or added by another tool.
    This job moves misplaced rows to the correct partition, removes duplicates and rebuilds the
    index, so the next sync and backfill recover the lost data. It returns the pre-repair audit.
    Conflicting values for a timestamp fail the job after the report is written, leaving the store
    unchanged.
    """
    run = RunContext(spark, data_dir, **options)
    store = _prepare_store(run)
    audit = run.workspace.save(
        LAST_AUDIT, month_index.audit_index(store.index(), store.rows())
    )
    audit_failures = run.workspace.report(
        "damaged_store_months", audit.filter(F.col("status") != "OK")
    )
    if damaged_months := collect_distinct_months(audit_failures):
        months = sorted(
            {
                *damaged_months,
                *collect_distinct_months(
                    with_month(store.rows(damaged_months), TIMESTAMP)
                ),
            }
        )
        store.rewrite(months, with_month(store.rows(months), TIMESTAMP).distinct())
    return audit
