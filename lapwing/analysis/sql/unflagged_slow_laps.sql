SELECT session_key, lap_number, count(*) AS car_count,
       count(*) FILTER (under_safety_car OR under_vsc) AS flagged_cars,
       median(lap_duration::DECIMAL(11, 4)) AS lap_median_seconds, session_median_seconds
FROM (
    SELECT *, median(lap_duration::DECIMAL(11, 4)) OVER (PARTITION BY session_key)
                  AS session_median_seconds
    FROM {race_laps} WHERE lap_duration > 0
)
GROUP BY ALL
HAVING car_count >= 3 AND lap_median_seconds > 1.15 * session_median_seconds
   AND flagged_cars < car_count / 2
