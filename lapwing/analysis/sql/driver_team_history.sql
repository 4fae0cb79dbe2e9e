WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY driver_number ORDER BY session_key)
            - row_number() OVER (PARTITION BY driver_number, team_name ORDER BY session_key)
              AS island
    FROM {car_teams} JOIN {gold_sessions} USING (session_key)
), spells AS (
    SELECT driver_number, team_name, min(session_key) AS first_session_key,
           max(session_key) AS last_session_key, count(*) AS session_count,
           first(date_start ORDER BY session_key) AS valid_from
    FROM entries GROUP BY driver_number, team_name, island
)
SELECT driver_number, (row_number() OVER career)::INT AS spell_number, * EXCLUDE (driver_number),
       lead(valid_from) OVER career AS valid_to, lead(team_name) OVER career IS NULL AS is_current
FROM spells
WINDOW career AS (PARTITION BY driver_number ORDER BY first_session_key)
