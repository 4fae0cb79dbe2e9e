SELECT s.compound AS raw_compound, count(DISTINCT s.row_id) AS stint_count,
       count(DISTINCT l.row_id) AS lap_count
FROM {mapped_stints} s
LEFT JOIN {kept_laps} l ON l.session_key = s.session_key AND l.driver_number = s.driver_number
                       AND lap_number BETWEEN lap_start AND lap_end
WHERE mapped = 'UNKNOWN'
GROUP BY ALL
