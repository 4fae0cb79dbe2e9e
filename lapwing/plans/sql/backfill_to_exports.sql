WITH history AS MATERIALIZED {earlier_records}, landed AS MATERIALIZED {landed_records}, ranges AS (
    SELECT endpoint, response_id, r.min_key, r.max_key
    FROM api_responses r JOIN {request_outcomes} USING (endpoint, request_id)
    WHERE outcome != 'failed' AND status IN (200, 404) AND endpoint NOT IN ('sessions', 'drivers')
    QUALIFY row_number() OVER (PARTITION BY endpoint, request_id ORDER BY status, response_id DESC) = 1
    UNION
    SELECT endpoint, response_id, session_key, session_key
    FROM landed WHERE endpoint IN ('sessions', 'drivers')
), everything AS (SELECT * FROM history UNION ALL BY NAME SELECT * FROM landed), deciding AS (
    SELECT endpoint, session_key, max(response_id) AS deciding_id
    FROM (SELECT DISTINCT endpoint, session_key FROM everything) JOIN ranges USING (endpoint)
    WHERE session_key BETWEEN min_key AND max_key
    GROUP BY ALL
), bronze AS MATERIALIZED (
    SELECT * FROM everything LEFT JOIN deciding USING (endpoint, session_key)
    WHERE response_id IS NOT DISTINCT FROM deciding_id
), old AS MATERIALIZED {gold_lap_times}, new AS MATERIALIZED (
    WITH sessions AS (
        SELECT row_id, session_key, session_name, session_type, date_start, date_end, year,
               circuit_short_name, country_name, location
        FROM bronze WHERE endpoint = 'sessions'
    ), drivers AS (
        SELECT row_id, session_key, driver_number, full_name, team_name
        FROM bronze WHERE endpoint = 'drivers'
    ), laps AS (
        SELECT row_id, session_key, driver_number, lap_number, lap_duration, COLUMNS('sector'),
               date_start, is_pit_out_lap
        FROM bronze WHERE endpoint = 'laps'
    ), pit AS (
        SELECT session_key, driver_number, lap_number, lane_duration FROM bronze WHERE endpoint = 'pit'
    ), stints AS (
        SELECT session_key, driver_number, lap_start, lap_end, compound
        FROM bronze WHERE endpoint = 'stints'
    ), race_control AS (
        SELECT session_key, category, date FROM bronze WHERE endpoint = 'race_control'
    )
    SELECT * FROM {gold_lap_times}
)
SELECT new.*, CASE WHEN old.lap_number IS NULL THEN 'inserted'
                   WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'unchanged' END AS change
FROM new LEFT JOIN old USING (session_key, driver_number, lap_number)
UNION ALL
SELECT *, 'deleted' FROM old ANTI JOIN new USING (session_key, driver_number, lap_number)
