WITH centred AS (
    SELECT *, tyre_age - avg(tyre_age) OVER tyres AS x,
           lap_duration - avg(lap_duration::DOUBLE) OVER tyres AS y
    FROM {pace_laps}
    WHERE session_type = 'Race' AND compound != 'UNKNOWN'
    WINDOW tyres AS (PARTITION BY session_key, driver_number, run_number, compound)
    QUALIFY count(*) OVER tyres >= 5
)
SELECT year, circuit_short_name, compound,
       count(DISTINCT (session_key, driver_number, run_number)) AS set_count, count(*) AS lap_count,
       sum(x * y) / sum(x * x) AS seconds_per_lap
FROM centred
GROUP BY ALL
