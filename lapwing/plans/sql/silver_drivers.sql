SELECT driver_number, year, driver_name, team_name
FROM {driver_seasons}
WHERE team_name IS NOT NULL
