-- Records with equal values share a rank, which stands for their contents.
WITH records(table_name, key, contents) AS (
    SELECT 'sessions', [session_key], rank() OVER (ORDER BY t)
    FROM (SELECT * EXCLUDE (row_id, loaded_at) FROM sessions) t
    UNION ALL SELECT 'drivers', [session_key, driver_number], rank() OVER (ORDER BY t)
    FROM (SELECT * EXCLUDE (row_id, loaded_at) FROM drivers) t
    UNION ALL SELECT 'laps', [session_key, driver_number, lap_number], rank() OVER (ORDER BY t)
    FROM (SELECT * EXCLUDE (row_id, loaded_at) FROM laps) t
    UNION ALL SELECT 'pit', [session_key, driver_number, lap_number], rank() OVER (ORDER BY t)
    FROM (SELECT * EXCLUDE (row_id, loaded_at) FROM pit) t
    UNION ALL SELECT 'stints', [session_key, driver_number, stint_number], rank() OVER (ORDER BY t)
    FROM (SELECT * EXCLUDE (row_id, loaded_at) FROM stints) t
    UNION ALL SELECT 'race_control', [session_key, epoch_us(date)], rank() OVER (ORDER BY t)
    FROM (SELECT * EXCLUDE (row_id, loaded_at) FROM race_control) t
), keys AS (
    SELECT table_name, list_count(key) = len(key) AS whole, count(*) AS n,
           count(DISTINCT contents) AS versions
    FROM records GROUP BY table_name, key
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (whole) AS distinct_keys, count(*) FILTER (whole AND n > 1) AS repeated_keys,
       coalesce(sum(n - 1) FILTER (whole), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (whole AND versions > 1) AS conflicting_keys
FROM unnest(['sessions', 'laps', 'pit', 'stints', 'race_control', 'drivers']) t(table_name)
NATURAL LEFT JOIN keys
GROUP BY ALL
