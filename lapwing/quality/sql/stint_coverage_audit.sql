WITH cover AS (
    SELECT l.session_key, l.driver_number, lap_number, count(mapped) AS stint_count,
           count(DISTINCT mapped) AS compounds
    FROM {kept_laps} l
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (row_id, stint_number, loaded_at) FROM {mapped_stints}) s
        ON l.session_key = s.session_key AND l.driver_number = s.driver_number
       AND lap_number BETWEEN lap_start AND lap_end
    GROUP BY ALL
)
SELECT session_key, driver_number, count(*) AS lap_count,
       count(*) FILTER (stint_count = 0) AS uncovered_laps,
       count(*) FILTER (stint_count > 1) AS overlapped_laps,
       count(*) FILTER (compounds > 1) AS conflicting_laps,
       min(lap_number) FILTER (stint_count != 1) AS first_problem_lap
FROM cover
GROUP BY ALL
HAVING first_problem_lap IS NOT NULL
