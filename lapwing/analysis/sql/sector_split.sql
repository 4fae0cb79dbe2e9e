SELECT session_key, driver_number, lap_number, lap_duration,
       if(estimated, one, duration_sector_1)::DECIMAL(10, 3) AS duration_sector_1,
       if(estimated, two, duration_sector_2)::DECIMAL(10, 3) AS duration_sector_2,
       if(estimated, lap_duration - one - two, duration_sector_3)::DECIMAL(10, 3)
           AS duration_sector_3,
       estimated
FROM (
    SELECT *, round(lap_duration * 0.32, 3) AS one, round(lap_duration * 0.35, 3) AS two,
           lap_duration IS NOT NULL AND duration_sector_1 IS NULL AND duration_sector_2 IS NULL
               AND duration_sector_3 IS NULL AS estimated
    FROM {kept_laps}
)
