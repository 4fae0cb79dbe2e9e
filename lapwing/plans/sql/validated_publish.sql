WITH judged AS (
    SELECT *, CASE WHEN date_start IS NULL THEN 'null_date_start'
                   WHEN (year BETWEEN 2023 AND 2026) IS NOT TRUE THEN 'bad_year'
                   WHEN (session_type IN ('Practice', 'Qualifying', 'Race', 'Sprint')) IS NOT TRUE
                       THEN 'bad_session_type'
                   ELSE 'accepted' END AS outcome
    FROM {gold_sessions}
), accepted AS (SELECT *, 0 AS row_id FROM judged WHERE outcome = 'accepted')
SELECT model, outcome, count(*) AS row_count
FROM (
    SELECT 'sessions' AS model, outcome FROM judged
    UNION ALL
    SELECT 'lap_times', CASE WHEN outcome IS NULL THEN 'orphan'
                             WHEN lap_duration <= 0 THEN 'bad_lap_duration' ELSE 'accepted' END
    FROM {kept_laps} LEFT JOIN accepted USING (session_key)
    UNION ALL
    SELECT 'driver_season_stats', if(driver_name IS NULL, 'null_driver_name', 'accepted')
    FROM (WITH sessions AS (SELECT * FROM accepted) SELECT * FROM {silver_drivers})
)
GROUP BY ALL
