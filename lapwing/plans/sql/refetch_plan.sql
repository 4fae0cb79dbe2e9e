SELECT endpoint, min_key, max_key, count(*) AS failed_requests, max(request_id) AS last_request_id
FROM {request_outcomes}
WHERE min_key IS NOT NULL AND max_key IS NOT NULL
GROUP BY ALL
HAVING bool_and(outcome = 'failed')
