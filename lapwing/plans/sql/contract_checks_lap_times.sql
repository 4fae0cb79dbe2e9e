SELECT check_name, checked_rows, violations, violations = 0 AS passed
FROM (
    SELECT count(*) AS checked_rows,
           count(*) - count(DISTINCT (session_key, driver_number, lap_number))
               AS composite_pk_unique,
           count(*) - count(session_key) AS session_key_not_null,
           count(*) - count(driver_number) AS driver_number_not_null,
           count(*) - count(lap_number) AS lap_number_not_null,
           count(*) FILTER (
               compound NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET', 'UNKNOWN')
           ) AS compound_accepted_values,
           count(*) FILTER (lap_number < 1) AS lap_number_positive,
           count(*) FILTER (lap_duration <= 0) AS lap_duration_positive_when_not_null
    FROM {gold_lap_times}
) UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE checked_rows)))
