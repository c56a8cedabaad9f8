"""DuckDB SQL equivalents of the ingestion jobs."""

from wattcurve.plans.shared_sql import (
    FUNDAMENTALS,
    LOCAL_DELIVERY_START,
    SHARED_CTES,
    to_local_sql,
    nan_to_null_sql,
    to_utc_sql,
)

WINDOWS = """,
latest AS (
    SELECT zone_id, series, max(delivery_start_utc) AS stored_max, count(*) AS stored_stamps
    FROM stored GROUP BY ALL
), windows AS (
    SELECT zone_id, series, tz_name, target_end AS window_end,
        greatest(range_first, stored_max + INTERVAL 1 HOUR) AS window_start
    FROM expected LEFT JOIN latest USING (zone_id, series)
    WHERE window_start <= window_end
), stopped AS (
    SELECT request_id FROM fetch_log AS request
    WHERE EXISTS (
        SELECT 1 FROM fetch_log AS other
        WHERE other.pull_id = request.pull_id AND other.status = 'NO_DATA'
            AND other.chunk_start < request.chunk_start)
), pulled AS (
    SELECT points.* FROM points JOIN windows USING (zone_id, series)
    WHERE delivery_start_utc BETWEEN window_start AND window_end
        AND NOT (series = 'da_prices' AND request_id IN (SELECT request_id FROM stopped))
)"""

RESAMPLED = f""",
feed_hours AS (
    SELECT zone_id, series, date_trunc('hour', delivery_start_utc) AS delivery_start_utc,
        avg(value) AS value, count(value) AS points
    FROM winners WHERE series IN {FUNDAMENTALS} GROUP BY 1, 2, 3
), resampled AS (
    SELECT zone_id, series, delivery_start_utc, value, coalesce(points, 0) AS points
    FROM (
        SELECT zone_id, series, unnest(generate_series(first, last, INTERVAL 1 HOUR))
            AS delivery_start_utc
        FROM (
            SELECT zone_id, series, min(delivery_start_utc) AS first,
                max(delivery_start_utc) AS last
            FROM feed_hours GROUP BY ALL)
    ) LEFT JOIN feed_hours USING (zone_id, series, delivery_start_utc)
)"""

SYNCED = f"""{WINDOWS}{RESAMPLED},
added AS (
    SELECT zone_id, series, delivery_start_utc, value FROM pulled WHERE series = 'da_prices'
    QUALIFY row_number() OVER (
        PARTITION BY zone_id, delivery_start_utc ORDER BY pulled_at DESC, request_id, point_no) = 1
    UNION ALL
    SELECT zone_id, series, delivery_start_utc, value
    FROM resampled JOIN windows USING (zone_id, series)
    WHERE delivery_start_utc BETWEEN window_start AND window_end
), synced AS (
    SELECT *, true AS is_new FROM added
    UNION ALL
    SELECT zone_id, series, delivery_start_utc, value, false
    FROM stored JOIN expected USING (zone_id, series)
    LEFT JOIN (SELECT DISTINCT zone_id, series, true AS gains FROM added) USING (zone_id, series)
    WHERE gains IS NULL OR delivery_start_utc BETWEEN range_first AND target_end
)"""

_LOCAL_COLUMNS = f"{LOCAL_DELIVERY_START} AS delivery_start_local, {LOCAL_DELIVERY_START}::DATE AS delivery_date_local"

SYNCED_PRICES = f"""{SHARED_CTES}{SYNCED}
SELECT zone_id, delivery_start_utc, {_LOCAL_COLUMNS}, value, is_new
FROM synced JOIN zones USING (zone_id) WHERE series = 'da_prices'
"""

SYNCED_FUNDAMENTALS = f"""{SHARED_CTES}{SYNCED}
SELECT zone_id, series, delivery_start_utc, {_LOCAL_COLUMNS}, value, is_new
FROM synced JOIN zones USING (zone_id) WHERE series IN {FUNDAMENTALS}
"""

MISSING_WINDOWS = f"""{SHARED_CTES}{WINDOWS}
SELECT zone_id, series, stored_max, window_start, window_end,
    coalesce(len(generate_series(window_end, window_start, -INTERVAL 1 HOUR)), 0) AS hours_to_pull
FROM expected LEFT JOIN latest USING (zone_id, series) LEFT JOIN windows USING (zone_id, series)
"""

SYNCED_MONTHS = f"""{SHARED_CTES}{SYNCED},
stamps AS (
    SELECT zone_id, series, date_trunc('month', delivery_start_utc)::DATE AS delivery_month,
        copies IS NOT NULL AS was_stored, synced.delivery_start_utc AS kept
    FROM (FROM stored SEMI JOIN expected USING (zone_id, series))
    FULL JOIN synced USING (zone_id, series, delivery_start_utc)
), next_windows AS (
    SELECT zone_id, series, greatest(range_first, stored_max + INTERVAL 1 HOUR) AS next_window_start
    FROM (SELECT zone_id, series, max(delivery_start_utc) AS stored_max FROM synced GROUP BY ALL)
    JOIN zones USING (zone_id) WHERE next_window_start <= target_end
)
SELECT zone_id, series, delivery_month, count(kept) AS stored_rows,
    count(*) FILTER (NOT was_stored) AS added_rows, count(*) - count(kept) AS removed_rows,
    max(kept) AS latest_utc,
    CASE WHEN NOT bool_or(was_stored) THEN 'CREATED' WHEN stored_rows = 0 THEN 'DROPPED'
        WHEN added_rows + removed_rows > 0 THEN 'CHANGED' ELSE 'UNCHANGED' END AS change_type,
    next_window_start
FROM stamps LEFT JOIN next_windows USING (zone_id, series)
GROUP BY zone_id, series, delivery_month, next_window_start
"""

SOURCE_MODES = f"""{SHARED_CTES}{WINDOWS},
in_window AS (
    SELECT zone_id, series, count(DISTINCT delivery_start_utc) AS stamps FROM pulled GROUP BY ALL
), errors AS (
    SELECT zone_id, series, error_text FROM fetch_log WHERE status = 'ERROR'
    QUALIFY row_number() OVER (
        PARTITION BY zone_id, series ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT zone_id, series, coalesce(stored_stamps, 0) AS stored_stamps,
    coalesce(stamps, 0) AS window_stamps,
    CASE WHEN window_start IS NULL THEN 'CACHE_COMPLETE' WHEN stamps > 0 THEN 'LIVE_PULL'
        WHEN stored_max IS NOT NULL THEN 'STALE_CACHE' ELSE 'NO_LIVE_OR_CACHE'
    END AS ingestion_mode,
    error_text AS last_error
FROM expected LEFT JOIN latest USING (zone_id, series) LEFT JOIN windows USING (zone_id, series)
LEFT JOIN in_window USING (zone_id, series) LEFT JOIN errors USING (zone_id, series)
"""

REQUEST_PLAN = f"""{SHARED_CTES}{WINDOWS},
chunks AS (
    SELECT zone_id, series, tz_name, INTERVAL 1 MONTH AS step, unnest(generate_series(
        date_trunc('month', {to_local_sql("window_start")}),
        date_trunc('month', {to_local_sql("window_end - INTERVAL 1 HOUR")}), INTERVAL 1 MONTH)) AS opens
    FROM windows WHERE series = 'da_prices'
    UNION ALL
    SELECT zone_id, series, tz_name, INTERVAL 1 YEAR, unnest(generate_series(
        date_trunc('year', window_start), date_trunc('year', window_end), INTERVAL 1 YEAR))
    FROM windows WHERE series <> 'da_prices'
)
SELECT zone_id, series, opens::DATE AS chunk_start,
    (row_number() OVER (PARTITION BY zone_id, series ORDER BY opens))::INT AS chunk_no,
    {to_utc_sql("opens")} AS request_start_utc, {to_utc_sql("opens + step")} + INTERVAL 1 HOUR AS request_end_utc
FROM chunks
"""

CHUNK_OUTCOMES = """
WITH chunks AS (
    SELECT pull_id, zone_id, series, chunk_start, count(*) AS attempts,
        last(request_id ORDER BY attempt, request_id) AS last_request_id,
        last(status ORDER BY attempt, request_id) AS status
    FROM fetch_log GROUP BY ALL
), outcomes AS (
    SELECT * EXCLUDE (status), CASE
        WHEN series = 'da_prices' AND EXISTS (
            SELECT 1 FROM fetch_log AS other
            WHERE other.pull_id = chunks.pull_id AND other.zone_id = chunks.zone_id
                AND other.series = chunks.series AND other.status = 'NO_DATA'
                AND other.chunk_start < chunks.chunk_start) THEN 'STOPPED'
        WHEN status = 'OK' THEN 'USED' WHEN status = 'NO_DATA' THEN 'NO_DATA' ELSE 'FAILED'
    END AS outcome
    FROM chunks
)
SELECT *, bool_and(outcome <> 'USED') OVER (PARTITION BY pull_id, zone_id, series) AS pull_failed
FROM outcomes
"""

MERGED_PULL_CHUNKS = f"""{SHARED_CTES}
SELECT zone_id, series, pulled_at, delivery_start_utc, value, request_id, point_no,
    count(*) OVER same_stamp - 1 AS dropped_points
FROM points
WINDOW same_stamp AS (PARTITION BY zone_id, series, pulled_at, delivery_start_utc)
QUALIFY row_number() OVER (same_stamp ORDER BY request_id, point_no) = 1
"""

HOURLY_RESAMPLE = f"""{SHARED_CTES}{RESAMPLED}
SELECT zone_id, series, delivery_start_utc, {LOCAL_DELIVERY_START} AS delivery_start_local, value, points
FROM resampled JOIN zones USING (zone_id)
"""

UPSERTED_REVISIONS = f"""{SHARED_CTES}{RESAMPLED},
incoming AS (
    SELECT zone_id, series, delivery_start_utc, value AS revised, true AS arrives
    FROM winners WHERE series = 'da_prices'
    UNION ALL
    SELECT zone_id, series, delivery_start_utc, value, true FROM feed_hours
), merged AS (
    SELECT zone_id, series, delivery_start_utc,
        CASE WHEN arrives THEN revised ELSE stored.value END AS value,
        stored.value AS previous_value,
        CASE WHEN copies IS NULL THEN 'INSERTED' WHEN arrives THEN 'REPLACED' ELSE 'KEPT' END
            AS merge_action
    FROM incoming FULL JOIN stored USING (zone_id, series, delivery_start_utc)
)
SELECT merged.* FROM merged JOIN expected USING (zone_id, series)
WHERE delivery_start_utc BETWEEN range_first AND target_end
"""

BACKFILLED_MONTHS = f"""
SELECT zone_id, series, date_trunc('month', delivery_start_utc)::DATE AS delivery_month,
    count(*) FILTER (merge_action = 'INSERTED') AS inserted_rows,
    count(*) FILTER (merge_action = 'REPLACED') AS revised_rows,
    max(abs(value - previous_value)) AS largest_revision
FROM ({UPSERTED_REVISIONS})
WHERE merge_action = 'INSERTED' OR (value IS NULL) <> (previous_value IS NULL)
    OR abs(value - previous_value) > 1e-9
GROUP BY ALL
"""

REPLAYED_PRICES = f"""{SHARED_CTES}{WINDOWS},
candidates AS (
    SELECT points.*, dense_rank() OVER (PARTITION BY zone_id ORDER BY pulled_at) AS pull_no
    FROM points JOIN zones USING (zone_id)
    WHERE series = 'da_prices' AND delivery_start_utc <= target_end
), pulls AS (
    SELECT zone_id, pull_no, max(delivery_start_utc) AS last_stamp FROM candidates GROUP BY ALL
), starts AS (
    WITH RECURSIVE walk AS (
        SELECT zone_id, 1 AS pull_no, window_start FROM windows WHERE series = 'da_prices'
        UNION ALL
        SELECT zone_id, pull_no + 1, CASE
            WHEN last_stamp >= window_start THEN last_stamp + INTERVAL 1 HOUR ELSE window_start END
        FROM walk JOIN pulls USING (zone_id, pull_no)
    ) SELECT * FROM walk
)
SELECT zone_id, delivery_start_utc, value, pulled_at
FROM candidates JOIN starts USING (zone_id, pull_no) WHERE delivery_start_utc >= window_start
QUALIFY row_number() OVER (
    PARTITION BY zone_id, pull_no, delivery_start_utc ORDER BY request_id, point_no) = 1
"""

LOCALIZED_RESPONSES = f"""
WITH listed AS (
    SELECT response_id, zone_id, series, tz_name, unnest(points) AS point,
        generate_subscripts(points, 1)::INT AS point_no
    FROM local_responses JOIN market_zones USING (zone_id)
), readings AS (
    SELECT tz_name, clock, min(stamp) AS earlier, max(stamp) AS later
    FROM (
        SELECT tz_name, clock, unnest(generate_series(
            clock - INTERVAL 14 HOUR, clock + INTERVAL 12 HOUR, INTERVAL 1 HOUR)) AS stamp
        FROM (SELECT DISTINCT tz_name, point.local_time AS clock FROM listed))
    WHERE {to_local_sql("stamp")} = clock GROUP BY ALL
), stepped AS (
    SELECT *, earlier < later AS is_repeated, coalesce(clock <= lag(clock) OVER (
        PARTITION BY response_id, clock::DATE, earlier < later ORDER BY point_no), false) AS steps
    FROM (SELECT *, point.local_time AS clock FROM listed) LEFT JOIN readings USING (tz_name, clock)
), stamped AS (
    SELECT *, is_repeated AND count_if(steps) OVER change <> 1 AS is_unresolved, CASE
        WHEN count_if(steps) OVER (change ORDER BY point_no) > 0 THEN later ELSE earlier
    END AS delivery_start_utc
    FROM stepped WINDOW change AS (PARTITION BY response_id, clock::DATE, is_repeated)
), accepted AS (
    SELECT response_id FROM stamped GROUP BY ALL
    HAVING count(DISTINCT delivery_start_utc) = count(*) AND NOT bool_or(is_unresolved)
)
SELECT response_id, point_no, zone_id, series, delivery_start_utc, clock AS delivery_start_local,
    clock::DATE AS delivery_date_local, {nan_to_null_sql("point.readings[1]")} AS value
FROM stamped JOIN accepted USING (response_id)
"""

CACHE_ROWS = rf"""named AS (
    SELECT *, CASE series WHEN 'da_prices' THEN da_price_eur_mwh WHEN 'load' THEN load_mw
        WHEN 'wind' THEN wind_mw WHEN 'solar' THEN solar_mw END AS own,
        regexp_extract(delivery_start,
            '^(\d{{4}}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
            ['day', 'clock', 'sign', 'hours', 'minutes']) AS part
    FROM legacy_cache LEFT JOIN market_zones USING (zone_id)
), cache_rows AS (
    SELECT zone_id, series, tz_name, file_id, row_no, own, value,
        try_cast(part.day || ' ' || part.clock AS TIMESTAMP)
            - to_hours(coalesce(try_cast(part.sign || part.hours AS INT), 0))
            - to_minutes(coalesce(try_cast(part.sign || part.minutes AS INT), 0))
            AS delivery_start_utc
    FROM named
)"""

IMPORTED_LEGACY_CACHE = f"""
WITH {CACHE_ROWS}, valued AS (
    SELECT *, CASE WHEN count(own) OVER file > 0 THEN own ELSE value END AS reading
    FROM cache_rows WHERE tz_name IS NOT NULL
    WINDOW file AS (PARTITION BY file_id, zone_id, series)
    QUALIFY count(coalesce(own, value)) OVER file > 0
)
SELECT zone_id, series, delivery_start_utc, {_LOCAL_COLUMNS}, {nan_to_null_sql("reading")} AS value, file_id
FROM valued WHERE delivery_start_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY zone_id, series, delivery_start_utc ORDER BY file_id DESC, row_no DESC) = 1
"""

EXPECTED_MONTH_AUDIT = """
SELECT *, indexed_rows AS found_rows, 0 AS repeated_rows, 0 AS misfiled_rows, 'OK' AS status
FROM (
    SELECT zone_id, series, date_trunc('month', delivery_start_utc)::DATE AS delivery_month,
        count(DISTINCT delivery_start_utc) AS indexed_rows
    FROM hourly_series SEMI JOIN market_zones USING (zone_id)
    WHERE series IN ('da_prices', 'load', 'wind', 'solar') GROUP BY ALL)
"""
