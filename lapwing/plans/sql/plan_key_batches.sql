SELECT batch_number, min(session_key) AS min_key, max(session_key) AS max_key,
       count(DISTINCT session_key)::INT AS key_count
FROM (
    SELECT session_key, (dense_rank() OVER (ORDER BY session_key) + 24) // 25 AS batch_number
    FROM sessions WHERE session_key IS NOT NULL
)
GROUP BY ALL
