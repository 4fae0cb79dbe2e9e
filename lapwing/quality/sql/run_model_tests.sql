WITH s AS {gold_sessions}, l AS {gold_lap_times}, d AS {gold_driver_season_stats}, results AS (
    SELECT model, 'not_null' AS test, column_name, null_violations AS failures
    FROM {check_schema_conformance}
    WHERE required AND column_name NOT IN (
        'session_name', 'session_type', 'circuit_short_name', 'country_name', 'location', 'compound'
    )
    UNION ALL
    SELECT 'gold_sessions', 'unique', 'session_key', count(session_key)
    FROM (SELECT session_key FROM s GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_sessions', 'accepted_values', 'session_type', count(DISTINCT session_type)
    FROM s WHERE session_type NOT IN ('Practice', 'Qualifying', 'Race', 'Sprint')
    UNION ALL
    SELECT 'gold_lap_times', 'accepted_values', 'compound', count(DISTINCT compound)
    FROM l WHERE compound NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET', 'UNKNOWN')
    UNION ALL
    SELECT 'gold_lap_times', 'unique_combination', 'session_key,driver_number,lap_number', count(*)
    FROM (SELECT session_key, driver_number, lap_number FROM l GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_driver_season_stats', 'unique_combination', 'driver_number,year', count(*)
    FROM (SELECT driver_number, year FROM d GROUP BY ALL HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM results
