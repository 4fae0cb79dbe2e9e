WITH bests AS (
    SELECT session_key, driver_number,
           min(duration_sector_1) FILTER (duration_sector_1 > 0) AS best_sector_1,
           min(duration_sector_2) FILTER (duration_sector_2 > 0) AS best_sector_2,
           min(duration_sector_3) FILTER (duration_sector_3 > 0) AS best_sector_3,
           min(lap_duration) FILTER (lap_duration > 0) AS best_lap
    FROM {kept_laps} GROUP BY ALL
)
SELECT * EXCLUDE (best_lap),
       (best_sector_1 + best_sector_2 + best_sector_3)::DECIMAL(18, 3) AS ideal_seconds,
       best_lap AS best_lap_seconds, (best_lap - ideal_seconds)::DECIMAL(18, 3) AS unused_seconds,
       (best_sector_1 = min(best_sector_1) OVER field)::INT
           + (best_sector_2 = min(best_sector_2) OVER field)::INT
           + (best_sector_3 = min(best_sector_3) OVER field)::INT AS fastest_sectors
FROM bests
WINDOW field AS (PARTITION BY session_key)
QUALIFY ideal_seconds IS NOT NULL
