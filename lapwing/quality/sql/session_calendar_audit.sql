WITH spans AS (
    SELECT s.session_key, year, s.date_start, date_end, min(l.date_start) AS first_lap_start,
           max(l.date_start) AS last_lap_start
    FROM {gold_sessions} s
    LEFT JOIN laps l
        ON l.session_key = s.session_key AND driver_number IS NOT NULL AND lap_number > 0
    GROUP BY ALL
)
SELECT session_key, problem, year, date_start, date_end, first_lap_start, last_lap_start
FROM spans, LATERAL (VALUES
    ('year_differs_from_start', year != year(make_timestamp(epoch_us(date_start)))),
    ('ends_before_start', date_end <= date_start),
    ('laps_before_start', first_lap_start < date_start),
    ('laps_after_end', last_lap_start >= date_end),
    ('laps_without_end', last_lap_start IS NOT NULL AND date_end IS NULL)
) tests(problem, found)
WHERE found
