SELECT session_key, session_name, session_type AS raw_session_type,
       if(quarantined, 'Unknown', session_type) AS session_type, quarantined
FROM (
    SELECT *, (session_type IN ('Practice', 'Qualifying', 'Race', 'Sprint')) IS NOT TRUE
                  AS quarantined
    FROM {gold_sessions}
)
