SELECT *, first(circuit_short_name) OVER spellings AS usual_name,
       first(session_count) OVER spellings AS usual_count
FROM (SELECT circuit_short_name, count(*) AS session_count FROM {gold_sessions} GROUP BY ALL)
WINDOW spellings AS (PARTITION BY lower(regexp_replace(circuit_short_name, '[ -]', '', 'g'))
                     ORDER BY session_count DESC, circuit_short_name)
QUALIFY circuit_short_name != usual_name
