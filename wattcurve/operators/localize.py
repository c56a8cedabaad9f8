"""Resolve UTC timestamps for responses that contain only local wall-clock times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcurve.functions.basic import nan_to_null
from wattcurve.functions.clock import HOURS_PER_DAY, add_hours, to_local, to_utc
from wattcurve.names import (
    LOCAL_DATE,
    LOCAL_TIME,
    SERIES_KEY,
    TIMESTAMP,
    TIME_ZONE,
    VALUE,
    ZONE,
)
from wattcurve.session import get_parallelism

RESPONSE = "response_id"
REJECTION = "rejection"


def _explode_points(responses: DataFrame, zones: DataFrame) -> DataFrame:
    return (
        responses.join(zones.select(ZONE, TIME_ZONE), ZONE, "left")
        .repartition(get_parallelism(responses.sparkSession), RESPONSE)
        .select(
            RESPONSE,
            *SERIES_KEY,
            TIME_ZONE,
            F.posexplode("points").alias("index", "point"),
        )
        .withColumns(
            {
                "point_no": F.col("index") + 1,
                LOCAL_TIME: F.col("point.local_time"),
                LOCAL_DATE: F.to_date("point.local_time"),
                VALUE: nan_to_null(F.get("point.readings", 0)),
            }
        )
    )


def _with_utc_candidates(points: DataFrame) -> DataFrame:
    """Add the UTC timestamp for each local time, plus the later candidate if it is ambiguous."""
    local_time = F.col(LOCAL_TIME)
    earlier_utc = F.col("earlier_utc")
    next_day = add_hours(earlier_utc, HOURS_PER_DAY)
    at_next_offset = F.col("at_next_offset")
    is_ambiguous = (at_next_offset > earlier_utc) & (
        to_local(at_next_offset) == local_time
    )
    return (
        points.withColumn("earlier_utc", to_utc(local_time))
        .withColumn("at_next_offset", local_time - (to_local(next_day) - next_day))
        .withColumn("later_utc", F.when(is_ambiguous, at_next_offset))
        .withColumn("is_skipped", to_local(earlier_utc) != local_time)
    )


def localize(responses: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each point with its UTC timestamp and a ``rejection`` if its response is invalid.

    Ambiguous times at the autumn DST transition are resolved by point order: local time must
    repeat or move backward exactly once among them, and standard time starts at that point.
    Each window covers at most one response, which arrives as a single row and so fits in a task.
    """
    response_window = Window.partitionBy(RESPONSE)
    dst_window = Window.partitionBy(RESPONSE, LOCAL_DATE, "is_repeated").orderBy(
        "point_no"
    )
    full_dst_window = dst_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_ambiguous = F.col("is_repeated")
    is_dst_transition = is_ambiguous & (
        F.col(LOCAL_TIME) <= F.lag(LOCAL_TIME).over(dst_window)
    )
    is_standard_time = F.count_if("steps_back").over(dst_window) > 0

    def any_in_response(condition):
        return F.bool_or(condition).over(response_window)

    rejection_reason = (
        F.when(F.col(TIME_ZONE).isNull(), "UNLISTED_ZONE")
        .when(any_in_response(F.col(LOCAL_TIME).isNull()), "MISSING_TIME")
        .when(any_in_response("is_skipped"), "NONEXISTENT_TIME")
        .when(any_in_response("is_unresolved"), "AMBIGUOUS_TIME")
        .when(any_in_response("is_taken"), "REPEATED_UTC_STAMP")
    )
    return (
        _with_utc_candidates(_explode_points(responses, zones))
        .withColumn("is_repeated", F.col("later_utc").isNotNull())
        .withColumn("steps_back", is_dst_transition)
        .withColumns(
            {
                TIMESTAMP: F.when(is_standard_time, F.col("later_utc")).otherwise(
                    F.col("earlier_utc")
                ),
                "is_unresolved": is_ambiguous
                & (F.count_if("steps_back").over(full_dst_window) != 1),
            }
        )
        .withColumn(
            "is_taken",
            F.lag(TIMESTAMP).over(response_window.orderBy(TIMESTAMP))
            == F.col(TIMESTAMP),
        )
        .withColumn(REJECTION, rejection_reason)
        .select(
            RESPONSE,
            "point_no",
            *SERIES_KEY,
            TIMESTAMP,
            LOCAL_TIME,
            LOCAL_DATE,
            VALUE,
            REJECTION,
        )
    )


def rejected_responses(localized_df: DataFrame) -> DataFrame:
    rejected_df = localized_df.filter(
        F.col(REJECTION).isNotNull() & (F.col("point_no") == 1)
    )
    return rejected_df.select(RESPONSE, *SERIES_KEY, F.col(REJECTION).alias("reason"))


def accepted_points(localized_df: DataFrame) -> DataFrame:
    return localized_df.filter(F.col(REJECTION).isNull()).drop(REJECTION)
