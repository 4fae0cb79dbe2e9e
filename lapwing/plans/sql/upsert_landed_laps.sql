WITH versions AS (
    SELECT 'stored' AS side, [row_id, 0] AS arrival, * EXCLUDE (row_id, loaded_at) FROM laps
    UNION ALL BY NAME
    SELECT 'incoming' AS side, [response_id, position] AS arrival, * EXCLUDE (response_id, position)
    FROM {stream_ingest_laps}
), latest AS (
    SELECT *, (lap_duration, duration_sector_1, duration_sector_2, duration_sector_3, date_start,
               is_pit_out_lap) AS contents
    FROM versions
    WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, session_key, driver_number, lap_number ORDER BY arrival DESC
    ) = 1
)
SELECT * EXCLUDE (side, arrival, contents),
       CASE WHEN side = 'stored' THEN 'kept'
            WHEN count(*) OVER lap = 1 THEN 'inserted'
            WHEN count(DISTINCT contents) OVER lap = 1 THEN 'unchanged'
            ELSE 'updated' END AS action
FROM latest
WINDOW lap AS (PARTITION BY session_key, driver_number, lap_number)
QUALIFY side = min(side) OVER lap
