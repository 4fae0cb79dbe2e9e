WITH stops AS (
    SELECT *, pit_duration - min(pit_duration) OVER (PARTITION BY session_key) AS excess
    FROM {race_laps} WHERE pit_duration > 0
), teams AS (
    SELECT year, team_name, count(*) AS stop_count, min(pit_duration) AS best_stop_seconds,
           median(excess::DECIMAL(11, 4)) AS median_excess_seconds
    FROM stops JOIN {car_teams} USING (session_key, driver_number)
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY year ORDER BY median_excess_seconds))::INT AS season_rank
FROM teams
