-- Each request's last successful response, and whether its body is a JSON array.
SELECT *, coalesce(try(json_type(body)) = 'ARRAY', false) AS readable
FROM api_responses
WHERE status = 200
QUALIFY response_id = max(response_id) OVER (PARTITION BY endpoint, request_id)
