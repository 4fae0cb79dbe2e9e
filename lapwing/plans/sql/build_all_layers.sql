WITH sizes(name, layers, row_count) AS (VALUES
    ('sessions', ['bronze'], (SELECT count(*) FROM sessions)),
    ('drivers', ['bronze'], (SELECT count(*) FROM drivers)),
    ('laps', ['bronze'], (SELECT count(*) FROM laps)),
    ('stints', ['bronze'], (SELECT count(*) FROM stints)),
    ('pit', ['bronze'], (SELECT count(*) FROM pit)),
    ('race_control', ['bronze'], (SELECT count(*) FROM race_control)),
    ('sessions', ['silver', 'gold'], (SELECT count(*) FROM {gold_sessions})),
    ('drivers', ['silver'], (SELECT count(*) FROM {silver_drivers})),
    ('lap_times', ['silver', 'gold'], (SELECT count(*) FROM {gold_lap_times})),
    ('driver_season_stats', ['gold'], (SELECT count(*) FROM {gold_driver_season_stats}))
)
SELECT layer || '_' || name AS model, layer,
       if(layer = 'bronze', 'view', 'table') AS materialization, row_count
FROM (SELECT name, unnest(layers) AS layer, row_count FROM sizes)
