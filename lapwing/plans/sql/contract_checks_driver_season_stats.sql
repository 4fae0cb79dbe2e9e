SELECT check_name, checked_rows, violations, violations = 0 AS passed
FROM (
    SELECT count(*) AS checked_rows,
           count(*) - count(DISTINCT (driver_number, year)) AS composite_pk_unique,
           count(*) - count(driver_number) AS driver_number_not_null,
           count(*) - count(year) AS year_not_null,
           count(*) - count(driver_name) AS driver_name_not_null,
           count(*) - count(team_name) AS team_name_not_null,
           count(*) FILTER (total_laps < 0) AS total_laps_non_negative,
           count(*) FILTER (total_race_laps < 0) AS total_race_laps_non_negative,
           count(*) FILTER (total_race_laps > total_laps) AS total_race_laps_lte_total_laps,
           count(*) FILTER (avg_lap_duration_seconds <= 0)
               AS avg_lap_duration_positive_when_not_null,
           count(*) FILTER (fastest_lap_seconds <= 0) AS fastest_lap_positive_when_not_null,
           count(*) FILTER (year < 2023 OR year > 2026) AS year_in_range
    FROM {gold_driver_season_stats}
) UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE checked_rows)))
