SELECT driver_number, year, if(team_name IS NULL, 'no_team', 'no_name') AS reason, session_key,
       driver_name, team_name, session_count
FROM {driver_seasons}
WHERE team_name IS NULL OR driver_name IS NULL
