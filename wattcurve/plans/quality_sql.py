"""DuckDB reference queries for the data quality jobs."""

from wattcurve.plans.shared_sql import (
    ALL_SERIES,
    LOCAL_DELIVERY_START,
    SHARED_CTES,
    nan_to_null_sql,
)

QUALITY = """,
gaps AS (
    SELECT zone_id, series, min(delivery_start_utc) AS gap_start,
        max(delivery_start_utc) AS gap_end, count(*) AS hours, count(*) > 2 AS is_long
    FROM (
        SELECT *, count(copies) OVER (PARTITION BY zone_id, series ORDER BY delivery_start_utc)
            AS rows_before
        FROM slots)
    WHERE copies IS NULL GROUP BY zone_id, series, rows_before
), bounds (series, low, high) AS (
    VALUES ('da_prices', -200, 1000), ('load', 0, NULL), ('wind', 0, 90000), ('solar', 0, 90000)
), beyond_bounds AS (
    SELECT zone_id, series, delivery_start_utc, value, if(value < low, 'LOW', 'HIGH') AS side,
        if(value < low, low, high)::DOUBLE AS crossed_bound
    FROM on_grid JOIN bounds USING (series) WHERE value < low OR value > high
), far_from_level AS (
    SELECT zone_id, delivery_start_utc, value, count(value) OVER recent AS rolling_n,
        avg(value) OVER recent AS rolling_mean, stddev_samp(value) OVER recent AS rolling_std
    FROM on_grid WHERE series = 'load'
    WINDOW recent AS (PARTITION BY zone_id ORDER BY delivery_start_utc ROWS 671 PRECEDING)
    QUALIFY rolling_n >= 24 AND abs(value - rolling_mean) > 3 * rolling_std
        AND min(value) OVER recent < max(value) OVER recent
), flagged AS (
    SELECT zone_id, series, delivery_start_utc, value FROM beyond_bounds
    UNION SELECT zone_id, 'load', delivery_start_utc, value FROM far_from_level
), overlap AS (
    SELECT zone_id, count(*) FILTER (present = 4) AS common_timestamps,
        count(*) FILTER (present > 0) AS union_timestamps,
        count(*) FILTER (present BETWEEN 1 AND 3) AS missing_from_any,
        min(delivery_start_utc) FILTER (present = 4) AS common_start,
        max(delivery_start_utc) FILTER (present = 4) AS common_end
    FROM (SELECT zone_id, delivery_start_utc, count(copies) AS present FROM slots GROUP BY ALL)
    GROUP BY ALL
), covered AS (
    SELECT zone_id, series, count(*) AS hours_expected, count(value) AS hours_present,
        100 * count(value) / count(*) AS coverage_pct,
        count(*) - count(copies) AS total_missing_hours,
        coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_utc_count
    FROM slots GROUP BY ALL
), verdicts AS (
    SELECT zone_id, common_start, common_end,
        bool_and(duplicate_utc_count = 0 AND round(coverage_pct, 3) >= 99) AS all_checks_passed
    FROM covered JOIN overlap USING (zone_id) GROUP BY ALL
), checks AS (
    SELECT zone_id, series, hours_expected, hours_present, coverage_pct, total_missing_hours,
        coalesce(short, 0) AS gaps_le2h, coalesce(long, 0) AS gaps_gt2h, duplicate_utc_count,
        coalesce(outliers, 0) AS outliers, common_start, common_end, all_checks_passed
    FROM covered JOIN verdicts USING (zone_id)
    LEFT JOIN (
        SELECT zone_id, series, count(*) FILTER (NOT is_long) AS short,
            count(*) FILTER (is_long) AS long
        FROM gaps GROUP BY ALL) USING (zone_id, series)
    LEFT JOIN (SELECT zone_id, series, count(*) AS outliers FROM flagged GROUP BY ALL)
        USING (zone_id, series)
), spread AS (
    SELECT zone_id, series, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS min_value, quantile_cont(value, 0.05) AS p5,
        quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
        quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95,
        max(value) AS max_value
    FROM slots GROUP BY ALL
)"""

QUALITY_CHECKS = f"{SHARED_CTES}{QUALITY} SELECT * FROM checks"
GAP_RUNS = f"{SHARED_CTES}{QUALITY} SELECT * FROM gaps"
BOUND_OUTLIERS = f"{SHARED_CTES}{QUALITY} SELECT * FROM beyond_bounds"
ROLLING_LOAD_OUTLIERS = f"{SHARED_CTES}{QUALITY} SELECT * FROM far_from_level"
VALUE_DISTRIBUTION = f"{SHARED_CTES}{QUALITY} SELECT * FROM spread"

QUALITY_SUMMARIES = f"""{SHARED_CTES}{QUALITY}
SELECT zone_id, current_date::VARCHAR AS run_date,
    list(struct_pack(
        name := series, coverage_pct := round_even(coverage_pct, 3), gaps_gt2h, outliers,
        duplicate_utc := duplicate_utc_count > 0
    ) ORDER BY list_position({ALL_SERIES}, series)) AS series,
    true AS aligned, common_start || '+00:00' AS common_start, common_end || '+00:00' AS common_end,
    all_checks_passed
FROM checks GROUP BY zone_id, common_start, common_end, all_checks_passed
"""

# Excludes the Markdown lines.
QUALITY_REPORT_FIGURES = f"""{SHARED_CTES}{QUALITY},
sections AS (
    SELECT zone_id, series AS section, list_position({ALL_SERIES}, series) AS position,
        ['hours_expected', 'hours_present', 'coverage_pct', 'total_missing_hours', 'gaps_le2h',
            'gaps_gt2h', 'outliers', 'mean', 'std', 'min', 'p5', 'p25', 'p50', 'p75', 'p95', 'max']
            AS items,
        [hours_expected, hours_present, coverage_pct, total_missing_hours, gaps_le2h, gaps_gt2h,
            outliers, mean, std, min_value, p5, p25, p50, p75, p95, max_value] AS figures
    FROM checks JOIN spread USING (zone_id, series)
    UNION ALL
    SELECT zone_id, 'alignment', 5, ['common_timestamps', 'missing_from_any'],
        [common_timestamps, missing_from_any]
    FROM overlap
)
SELECT zone_id, (16 * (position - 1) + generate_subscripts(items, 1))::INT AS item_no, section,
    unnest(items) AS item, unnest(figures) AS figure
FROM sections
"""

STRICTLY_LOADED_SERIES = f"""{SHARED_CTES}
SELECT zone_id, series, delivery_start_utc, {LOCAL_DELIVERY_START} AS delivery_start_local,
    {LOCAL_DELIVERY_START}::DATE AS delivery_date_local, value
FROM stored JOIN grid USING (zone_id, delivery_start_utc) JOIN zones USING (zone_id)
ANTI JOIN (SELECT zone_id, series FROM stored WHERE copies > 1) USING (zone_id, series)
"""

DAILY_COVERAGE = f"""{SHARED_CTES}
SELECT zone_id, series, {LOCAL_DELIVERY_START}::DATE AS delivery_date_local, count(*) AS hours_expected,
    count(value) AS hours_present, count(copies) - count(value) AS null_hours,
    count(*) - count(copies) AS missing_hours, 100 * count(value) / count(*) AS coverage_pct,
    100 * count(value) / count(*) < 99 AS flagged
FROM slots JOIN zones USING (zone_id) GROUP BY ALL
"""

# Excludes the imputation note.
GAP_SUMMARY_FIGURES = f"""{SHARED_CTES}{QUALITY}
SELECT zone_id, series, coalesce(sum(hours), 0)::BIGINT AS total_missing_hours,
    count(*) FILTER (NOT is_long) AS gaps_le2h_count, count(*) FILTER (is_long) AS gaps_gt2h_count,
    coalesce(list(struct_pack(
        gap_start, gap_end := least(gap_end, gap_start + INTERVAL 199 HOUR),
        hours := least(hours, 200)
    ) ORDER BY gap_start) FILTER (is_long), [])[:10] AS first_long_gaps,
    series = 'da_prices' AS is_target
FROM expected LEFT JOIN gaps USING (zone_id, series) GROUP BY zone_id, series
"""

OUTLIER_SUMMARY = f"""{SHARED_CTES}{QUALITY}
SELECT zone_id, series, count(value) AS outlier_count,
    coalesce(list(struct_pack(delivery_start_utc, value) ORDER BY delivery_start_utc)
        FILTER (value IS NOT NULL), [])[:5] AS sample_outliers
FROM expected LEFT JOIN flagged USING (zone_id, series) GROUP BY ALL
"""

SERIES_ALIGNMENT = f"""{SHARED_CTES}{QUALITY},
spans AS (
    SELECT zone_id, list(struct_pack(series, first_utc, last_utc) ORDER BY series) AS date_ranges
    FROM (
        SELECT zone_id, series, min(delivery_start_utc) AS first_utc,
            max(delivery_start_utc) AS last_utc
        FROM on_grid GROUP BY ALL)
    GROUP BY ALL
)
SELECT zone_id, common_timestamps, union_timestamps, missing_from_any,
    missing_from_any = 0 AS aligned, common_start, common_end,
    coalesce(date_ranges, []) AS date_ranges
FROM overlap LEFT JOIN spans USING (zone_id)
"""

FEED_DUPLICATES = f"""
WITH conflicts AS (
    SELECT zone_id, series, count(*) FILTER (numbers > 1) AS conflicting_stamps
    FROM (
        SELECT zone_id, series, delivery_start_utc, count(DISTINCT {nan_to_null_sql("value")}) AS numbers
        FROM feed_points GROUP BY ALL)
    GROUP BY ALL
)
SELECT zone_id, series, count(*) AS total_rows,
    count(DISTINCT delivery_start_utc) AS distinct_stamps,
    total_rows - distinct_stamps AS duplicate_utc_count,
    total_rows - count(DISTINCT (request_id, point_no)) AS exact_repeats,
    conflicting_stamps, duplicate_utc_count = 0 AS passed
FROM feed_points JOIN conflicts USING (zone_id, series) GROUP BY zone_id, series, conflicting_stamps
"""
