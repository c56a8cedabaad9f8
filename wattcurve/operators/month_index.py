"""Plan and audit a sync using an index with one row per series and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcurve.names import MONTH, SERIES_KEY, TIMESTAMP, VALUE
from wattcurve.session import dealt


def find_out_of_range_months(index: DataFrame, target_ranges: DataFrame) -> DataFrame:
    """Return the months in which a series in ``target_ranges`` has rows outside its range."""
    is_out_of_range = (F.col("first_utc") < F.col("target_start")) | (
        F.col("latest_utc") > F.col("target_end")
    )
    return (
        index.join(target_ranges, SERIES_KEY)
        .filter(is_out_of_range)
        .select(*SERIES_KEY, MONTH)
    )


def diff_month_index(
    old_index: DataFrame, added_df: DataFrame, new_index: DataFrame
) -> DataFrame:
    """Summarize changes per series and month from the index before and after adding ``added_df``."""
    group_keys = [*SERIES_KEY, MONTH]
    old_counts = old_index.select(
        *group_keys, F.col("stored_rows").alias("earlier_rows")
    )
    added_counts = added_df.select(*group_keys, F.lit(1).alias("added_rows"))
    count_cols = ["earlier_rows", "added_rows", "stored_rows"]
    removed_count = F.col("earlier_rows") + F.col("added_rows") - F.col("stored_rows")
    change_type = (
        F.when(F.col("earlier_rows") == 0, "CREATED")
        .when(F.col("stored_rows") == 0, "DROPPED")
        .when(F.col("added_rows") + removed_count > 0, "CHANGED")
        .otherwise("UNCHANGED")
    )
    return (
        new_index.unionByName(old_counts, allowMissingColumns=True)
        .unionByName(added_counts, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols),
            F.max("latest_utc").alias("latest_utc"),
        )
        .withColumns({"removed_rows": removed_count, "change_type": change_type})
        .select(
            *group_keys,
            "stored_rows",
            "added_rows",
            "removed_rows",
            "latest_utc",
            "change_type",
        )
    )


def summarize_revisions(changes: DataFrame) -> DataFrame:
    """Return a backfill's insert count, update count and largest revision per series and month."""
    return changes.groupBy(*SERIES_KEY, MONTH).agg(
        F.count_if(F.col("merge_action") == "INSERTED").alias("inserted_rows"),
        F.count_if(F.col("merge_action") == "REPLACED").alias("revised_rows"),
        F.max(F.abs(F.col(VALUE) - F.col("previous_value"))).alias("largest_revision"),
    )


def audit_index(index: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Reconcile the index with the stored rows for each series and month.

    The first matching status applies: MISFILED (contains rows from another month), REPEATED
    (duplicate timestamps), LOST (fewer rows than indexed), UNINDEXED (more rows, or a different min
    or max timestamp), OK. Values are not compared because the index does not store them.
    """
    group_keys = [*SERIES_KEY, MONTH]
    occurrences = F.col("count")
    is_wrong_month = F.trunc(F.to_date(TIMESTAMP), "month") != F.col(MONTH)
    actual_stats = (
        dealt(stored_df, group_keys, stored_df.count())
        .groupBy(*group_keys, TIMESTAMP)
        .count()
        .groupBy(group_keys)
        .agg(
            F.sum(occurrences).alias("found_rows"),
            F.sum(occurrences - 1).alias("repeated_rows"),
            F.sum(F.when(is_wrong_month, occurrences)).alias("misfiled_rows"),
            F.array(F.min(TIMESTAMP), F.max(TIMESTAMP)).alias("ends"),
        )
    )
    count_cols = ["indexed_rows", "found_rows", "repeated_rows", "misfiled_rows"]
    count_diff = F.col("found_rows") - F.col("indexed_rows")
    status = (
        F.when(F.col("misfiled_rows") > 0, "MISFILED")
        .when(F.col("repeated_rows") > 0, "REPEATED")
        .when(count_diff < 0, "LOST")
        .when(
            (count_diff > 0) | (F.col("ends") != F.array("first_utc", "latest_utc")),
            "UNINDEXED",
        )
        .otherwise("OK")
    )
    joined_df = index.withColumnRenamed("stored_rows", "indexed_rows").join(
        actual_stats, group_keys, "full"
    )
    return joined_df.fillna(0, count_cols).select(
        *group_keys, *count_cols, status.alias("status")
    )
