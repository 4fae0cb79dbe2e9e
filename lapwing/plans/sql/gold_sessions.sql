SELECT session_key, session_name, session_type, date_start, date_end, year,
       coalesce(circuit_short_name, 'Unknown') AS circuit_short_name, country_name,
       coalesce(location, 'Unknown') AS location
FROM sessions
WHERE session_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY session_key ORDER BY date_start DESC NULLS LAST, row_id DESC
) = 1
