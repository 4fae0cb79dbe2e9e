-- Each car's team in its session.
SELECT session_key, driver_number, arg_max(team_name, row_id) AS team_name
FROM drivers
WHERE session_key IS NOT NULL AND driver_number IS NOT NULL AND team_name IS NOT NULL
GROUP BY session_key, driver_number
