WITH RECURSIVE cells AS MATERIALIZED (
    SELECT session_key, driver_number, year, ln(median(lap_duration::DOUBLE)) AS y
    FROM {pace_laps} WHERE session_type = 'Race' AND year IS NOT NULL
    GROUP BY ALL
), steps(step, driver_number, year, race_count, effect) AS (
    SELECT 0, driver_number, year, count(*), 0::DOUBLE FROM cells GROUP BY driver_number, year
    UNION ALL
    SELECT step + 1, driver_number, year, count(*), sum(rest) / (count(*) + 1)
    FROM (
        SELECT *, y - avg(y - effect) OVER (PARTITION BY session_key) AS rest
        FROM cells JOIN steps USING (driver_number, year) WHERE step < 10
    )
    GROUP BY step, driver_number, year
)
SELECT driver_number, year, race_count, 100 * exp(effect) AS pace_index FROM steps WHERE step = 10
