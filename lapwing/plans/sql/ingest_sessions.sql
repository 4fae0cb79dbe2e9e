SELECT session_key, session_name, session_type, date_start, date_end, year, circuit_short_name,
       country_name, location
FROM {landed_records}
WHERE endpoint = 'sessions'
