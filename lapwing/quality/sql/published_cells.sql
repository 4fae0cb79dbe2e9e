-- Every value of the published tables as text, nulls included.
SELECT 'sessions' AS table_name, true AS present, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM {gold_sessions})
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'lap_times', true, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM {gold_lap_times})
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'driver_season_stats', true, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM {gold_driver_season_stats})
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
