WITH earlier AS (
    WITH cutoff AS (SELECT TIMESTAMPTZ '2026-01-01 00:00:00+00'),
    sessions AS (SELECT * FROM main.sessions WHERE loaded_at < (FROM cutoff)),
    laps AS (SELECT * FROM main.laps WHERE loaded_at < (FROM cutoff)),
    pit AS (SELECT * FROM main.pit WHERE loaded_at < (FROM cutoff)),
    stints AS (SELECT * FROM main.stints WHERE loaded_at < (FROM cutoff)),
    race_control AS (SELECT * FROM main.race_control WHERE loaded_at < (FROM cutoff))
    SELECT *, true AS existed FROM {gold_lap_times}
)
SELECT session_key, driver_number, lap_number, if(existed, 'updated', 'inserted') AS change,
       if(existed, concat_ws(',',
           if(o.lap_duration IS DISTINCT FROM n.lap_duration, 'lap_duration', NULL),
           if(o.duration_sector_1 IS DISTINCT FROM n.duration_sector_1, 'duration_sector_1', NULL),
           if(o.duration_sector_2 IS DISTINCT FROM n.duration_sector_2, 'duration_sector_2', NULL),
           if(o.duration_sector_3 IS DISTINCT FROM n.duration_sector_3, 'duration_sector_3', NULL),
           if(o.compound != n.compound, 'compound', NULL),
           if(o.is_pit_out_lap != n.is_pit_out_lap, 'is_pit_out_lap', NULL),
           if(o.pit_duration IS DISTINCT FROM n.pit_duration, 'pit_duration', NULL),
           if(o.under_safety_car != n.under_safety_car, 'under_safety_car', NULL),
           if(o.under_vsc != n.under_vsc, 'under_vsc', NULL)
       ), NULL) AS changed_columns,
       o.lap_duration AS old_lap_duration, n.lap_duration AS new_lap_duration
FROM {gold_lap_times} n LEFT JOIN earlier o USING (session_key, driver_number, lap_number)
WHERE changed_columns IS DISTINCT FROM ''
