WITH grid AS (
    SELECT *, (rank() OVER (PARTITION BY session_key ORDER BY best))::INT AS place
    FROM (
        SELECT session_key, driver_number, min(lap_duration) AS best
        FROM {kept_laps} WHERE lap_duration > 0 GROUP BY ALL
    ) JOIN {gold_sessions} USING (session_key)
    WHERE session_type = 'Qualifying'
), pace AS (
    SELECT session_key, driver_number, median(lap_duration::DECIMAL(11, 4)) AS race_pace_seconds
    FROM {pace_laps} GROUP BY ALL
), results AS (
    SELECT * FROM {race_classification} JOIN {gold_sessions} USING (session_key)
    LEFT JOIN pace USING (session_key, driver_number)
)
SELECT r.session_key, r.driver_number, position AS finish_position,
       q.session_key AS qualifying_session_key, best AS qualifying_seconds,
       place AS qualifying_position, place - position AS places_gained, race_pace_seconds,
       race_pace_seconds::DOUBLE / best::DOUBLE AS pace_ratio
FROM results r
LEFT JOIN grid q ON q.driver_number = r.driver_number AND q.circuit_short_name = r.circuit_short_name
                AND epoch_us(r.date_start) - epoch_us(q.date_start) BETWEEN 1 AND 72 * 3600e6
QUALIFY row_number() OVER (
    PARTITION BY r.session_key, r.driver_number ORDER BY q.date_start DESC, q.session_key DESC
) = 1
