SELECT year, count(*) AS race_laps, count(*) FILTER (compound = 'UNKNOWN') AS unknown_laps,
       count(*) FILTER (NOT EXISTS (
           SELECT 1 FROM stints s
           WHERE s.session_key = l.session_key AND s.driver_number = l.driver_number
             AND l.lap_number BETWEEN lap_start AND lap_end
       )) AS no_stint_laps,
       avg((compound = 'UNKNOWN')::INT) AS unknown_ratio
FROM {race_laps} l
GROUP BY year
