WITH counts AS (
    SELECT session_key, count(*) AS raw_rows, count(*) FILTER (NOT whole) AS null_key_rows,
           count(*) FILTER (whole AND lap_number < 1) AS bad_number_rows,
           count(DISTINCT (driver_number, lap_number)) FILTER (whole AND lap_number > 0)
               AS published
    FROM (SELECT *, list_count([session_key, driver_number, lap_number]) = 3 AS whole FROM laps)
    GROUP BY ALL
)
SELECT session_key, s.session_key IS NOT NULL AS known_session,
       coalesce(raw_rows, 0) AS raw_rows, coalesce(null_key_rows, 0) AS null_key_rows,
       coalesce(bad_number_rows, 0) AS bad_number_rows,
       coalesce(raw_rows - null_key_rows - bad_number_rows - published, 0) AS duplicate_rows,
       coalesce(published, 0) AS published_laps
FROM counts FULL JOIN {gold_sessions} s USING (session_key)
