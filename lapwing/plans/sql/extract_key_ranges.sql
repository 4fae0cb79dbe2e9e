SELECT table_name, batch_number, min_key, max_key, count(*) AS row_count,
       count(DISTINCT session_key) AS session_count
FROM {raw_rows} JOIN {plan_key_batches} ON session_key BETWEEN min_key AND max_key
WHERE table_name NOT IN ('sessions', 'drivers')
GROUP BY ALL
