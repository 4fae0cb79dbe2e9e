WITH requests AS {request_outcomes}, records AS {landed_records}
SELECT table_name, count(outcome) AS requests,
       count(*) FILTER (outcome = 'loaded') AS loaded_requests,
       count(*) FILTER (outcome = 'not_found') AS not_found_requests,
       count(*) FILTER (outcome = 'failed') AS failed_requests,
       (SELECT count(*) FROM records WHERE endpoint = table_name) AS row_count
FROM unnest(['sessions', 'laps', 'pit', 'stints', 'race_control', 'drivers']) t(table_name)
LEFT JOIN requests ON endpoint = table_name
GROUP BY table_name
