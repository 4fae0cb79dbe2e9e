WITH RECURSIVE cars AS {car_teams}, mates AS MATERIALIZED (
    SELECT DISTINCT a.driver_number, b.driver_number AS mate
    FROM cars a JOIN cars b USING (session_key, team_name)
), reach(driver_number, other) AS (
    SELECT driver_number, mate FROM mates
    UNION
    SELECT r.driver_number, mate FROM reach r JOIN mates m ON m.driver_number = r.other
)
SELECT driver_number, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) - 1 FROM mates WHERE driver_number = reach.driver_number) AS teammate_count
FROM reach
GROUP BY driver_number
