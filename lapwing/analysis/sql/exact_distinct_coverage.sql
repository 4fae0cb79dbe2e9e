-- The true counts that the monthly sketches estimate.
SELECT period, count(*) AS row_count, count(DISTINCT driver_number) AS drivers,
       count(DISTINCT (session_key, driver_number)) AS entries,
       count(DISTINCT (session_key, driver_number, lap_number)) AS laps
FROM laps, unnest([strftime(date_start, '%Y-%m'), strftime(date_start, '%Y'), 'all']) t(period)
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND lap_number > 0
  AND date_start IS NOT NULL
GROUP BY period
ORDER BY period
