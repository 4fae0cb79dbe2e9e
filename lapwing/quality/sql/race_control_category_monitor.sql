WITH counts AS (
    SELECT year, category, count(DISTINCT row_id) AS event_count,
           count(DISTINCT session_key) AS session_count
    FROM race_control LEFT JOIN {gold_sessions} USING (session_key)
    GROUP BY ALL
)
SELECT *, (category IN ('SafetyCar', 'VSC')) IS TRUE AS sets_flag,
       EXISTS (SELECT 1 FROM counts WHERE year < c.year) AND NOT EXISTS (
           SELECT 1 FROM counts WHERE year < c.year AND category IS NOT DISTINCT FROM c.category
       ) AS is_new
FROM counts c
