WITH placed AS MATERIALIZED (
    SELECT * FROM {race_positions} JOIN {gold_lap_times} USING (session_key, driver_number, lap_number)
), moves AS (
    SELECT session_key, driver_number, now.lap_number, now.position AS was, next.position AS became,
           now.is_pit_out_lap OR next.is_pit_out_lap AS pitted,
           now.under_safety_car OR now.under_vsc AS slowed
    FROM placed now JOIN placed next USING (session_key, driver_number)
    WHERE next.lap_number - 1 = now.lap_number
), swaps AS (
    SELECT session_key, own.driver_number, own.was > rival.was AS won,
           CASE WHEN own.pitted OR rival.pitted THEN 'pit'
                WHEN own.slowed OR rival.slowed THEN 'neutralised' ELSE 'track' END AS kind
    FROM moves own JOIN moves rival USING (session_key, lap_number)
    WHERE (own.was > rival.was) != (own.became > rival.became)
)
SELECT session_key, driver_number,
       count(*) FILTER (kind = 'track' AND won) AS track_passes,
       count(*) FILTER (kind = 'track' AND NOT won) AS track_losses,
       count(*) FILTER (kind = 'pit' AND won) AS pit_passes,
       count(*) FILTER (kind = 'pit' AND NOT won) AS pit_losses,
       count(*) FILTER (kind = 'neutralised' AND won) AS neutralised_passes,
       count(*) FILTER (kind = 'neutralised' AND NOT won) AS neutralised_losses
FROM (SELECT DISTINCT session_key, driver_number FROM placed)
LEFT JOIN swaps USING (session_key, driver_number)
GROUP BY ALL
