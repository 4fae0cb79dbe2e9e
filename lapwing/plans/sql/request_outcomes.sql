-- Whether each request to a known endpoint was loaded, not found or failed.
SELECT endpoint, request_id, min(r.min_key) AS min_key, max(r.max_key) AS max_key,
       CASE WHEN bool_or(readable) THEN 'loaded'
            WHEN count(readable) = 0 AND bool_or(r.status = 404)
                 AND endpoint NOT IN ('sessions', 'drivers') THEN 'not_found'
            ELSE 'failed' END AS outcome
FROM api_responses r LEFT JOIN {counted_responses} USING (endpoint, request_id)
WHERE endpoint IN ('sessions', 'laps', 'pit', 'stints', 'race_control', 'drivers')
GROUP BY endpoint, request_id
