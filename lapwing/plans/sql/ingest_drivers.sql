SELECT session_key, driver_number, full_name, team_name
FROM {landed_records}
WHERE endpoint = 'drivers'
