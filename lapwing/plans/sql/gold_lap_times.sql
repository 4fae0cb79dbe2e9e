WITH spans AS (
    SELECT session_key, driver_number, lap_number, l.date_start AS opens,
           coalesce(lead(l.date_start) OVER car, s.date_end) AS closes
    FROM laps l LEFT JOIN {gold_sessions} s USING (session_key)
    WINDOW car AS (PARTITION BY session_key, driver_number ORDER BY lap_number NULLS LAST, row_id)
), announced AS (
    SELECT session_key, driver_number, lap_number, list(DISTINCT category) AS categories
    FROM spans JOIN race_control USING (session_key)
    WHERE category IN ('SafetyCar', 'VSC') AND opens <= date AND date < closes
    GROUP BY ALL
), kept AS {kept_laps}, tyres AS (
    SELECT session_key, driver_number, lap_number, min(mapped) AS mapped
    FROM kept JOIN {mapped_stints} USING (session_key, driver_number)
    WHERE lap_number BETWEEN lap_start AND lap_end
    GROUP BY ALL
), stops AS (
    SELECT session_key, driver_number, lap_number, min(lane_duration) AS shortest
    FROM pit
    GROUP BY ALL
)
SELECT kept.* EXCLUDE (row_id, date_start, is_pit_out_lap),
       coalesce(mapped, 'UNKNOWN') AS compound, is_pit_out_lap,
       shortest::VARCHAR::DECIMAL(10, 3) AS pit_duration,
       list_contains(categories, 'SafetyCar') IS TRUE AS under_safety_car,
       list_contains(categories, 'VSC') IS TRUE AS under_vsc
FROM kept NATURAL LEFT JOIN tyres NATURAL LEFT JOIN stops NATURAL LEFT JOIN announced
