SELECT check_name, checked_rows, violations, violations = 0 AS passed
FROM (
    SELECT count(*) AS checked_rows,
           count(*) - count(session_key) AS session_key_not_null,
           count(session_key) - count(DISTINCT session_key) AS session_key_unique,
           count(*) FILTER (session_type NOT IN ('Practice', 'Qualifying', 'Race', 'Sprint'))
               AS session_type_accepted_values,
           count(*) - count(date_start) AS date_start_not_null,
           count(*) FILTER (year < 2023 OR year > 2026) AS year_in_range
    FROM {gold_sessions}
) UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE checked_rows)))
