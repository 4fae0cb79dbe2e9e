WITH attempts AS (
    SELECT * FROM api_responses
    WHERE attempt BETWEEN 1 AND 5
    QUALIFY response_id = min(response_id) OVER (PARTITION BY endpoint, request_id, attempt)
), decisions AS (
    SELECT endpoint, request_id, min(attempt) AS deciding, arg_min(status, attempt) AS final_status
    FROM attempts WHERE status != 429
    GROUP BY ALL
), waits AS (
    SELECT endpoint, request_id, count(*) AS retries,
           sum(if(status = 429 AND retry_after IS NOT NULL, retry_after, 2 ** (attempt - 1)))
               AS waited
    FROM attempts NATURAL LEFT JOIN decisions
    WHERE deciding IS NULL OR attempt < deciding
    GROUP BY ALL
)
SELECT endpoint, request_id,
       CASE WHEN final_status IS NULL THEN 'exhausted'
            WHEN final_status = 200 THEN 'ok'
            WHEN final_status = 404 AND endpoint IN ('laps', 'pit', 'stints', 'race_control')
                THEN 'empty'
            ELSE 'failed' END AS outcome,
       final_status, coalesce(retries, 0)::INT AS retries, coalesce(waited, 0) AS wait_seconds
FROM (SELECT DISTINCT endpoint, request_id FROM api_responses)
NATURAL LEFT JOIN decisions NATURAL LEFT JOIN waits
