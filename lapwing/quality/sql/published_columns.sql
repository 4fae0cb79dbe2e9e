-- The declared columns of the published tables, in order.
WITH declared(table_name, columns) AS (VALUES
    ('sessions', [
        'session_key bigint', 'session_name string', 'session_type string',
        'date_start timestamp', 'date_end timestamp', 'year int', 'circuit_short_name string',
        'country_name string', 'location string']),
    ('lap_times', [
        'session_key bigint', 'driver_number bigint', 'lap_number int',
        'lap_duration decimal(10,3)', 'duration_sector_1 decimal(10,3)',
        'duration_sector_2 decimal(10,3)', 'duration_sector_3 decimal(10,3)', 'compound string',
        'is_pit_out_lap boolean', 'pit_duration decimal(10,3)', 'under_safety_car boolean',
        'under_vsc boolean']),
    ('driver_season_stats', [
        'driver_number bigint', 'year int', 'driver_name string', 'team_name string',
        'total_laps int', 'total_race_laps int', 'avg_lap_duration_seconds decimal(10,3)',
        'fastest_lap_seconds decimal(10,3)', 'total_pit_stops int',
        'avg_pit_duration_seconds decimal(10,3)', 'laps_under_safety_car int',
        'laps_under_vsc int', 'soft_lap_count int', 'medium_lap_count int', 'hard_lap_count int'])
)
SELECT table_name, split_part(unnest(columns), ' ', 1) AS column_name,
       split_part(unnest(columns), ' ', 2) AS declared_type,
       generate_subscripts(columns, 1)::INT AS position
FROM declared
