WITH driven AS {kept_laps}, errors AS (
    SELECT l.session_key,
           l.duration_sector_1 + l.duration_sector_2 + l.duration_sector_3 - l.lap_duration
               AS in_sectors,
           epoch_us(n.date_start) - epoch_us(l.date_start) - (l.lap_duration * 1000)::BIGINT * 1000
               AS in_start
    FROM driven l
    LEFT JOIN driven n ON n.session_key = l.session_key AND n.driver_number = l.driver_number
                      AND n.lap_number - 1 = l.lap_number
)
SELECT session_key, count(in_sectors) AS laps_with_sectors,
       count(*) FILTER (abs(in_sectors) > 0.002) AS sector_mismatches,
       count(in_start) AS laps_with_next_start,
       count(*) FILTER (abs(in_start) > 1000000) AS start_mismatches
FROM errors
GROUP BY ALL
HAVING sector_mismatches + start_mismatches > 0
