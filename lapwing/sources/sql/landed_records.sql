-- One row per record of the readable responses, with the fields of all endpoints.
WITH bodies AS (
    SELECT endpoint, response_id, json_extract(if(readable, body, '[]'), '$[*]') AS records
    FROM {counted_responses}
    WHERE endpoint IN ('sessions', 'laps', 'pit', 'stints', 'race_control', 'drivers')
), records AS (
    SELECT endpoint, response_id, generate_subscripts(records, 1)::INT AS position,
           unnest(records) AS record
    FROM bodies
)
SELECT *, [response_id, position] AS row_id,
       try_cast(record ->> 'session_key' AS BIGINT) AS session_key,
       record ->> 'session_name' AS session_name,
       record ->> 'session_type' AS session_type,
       try_cast(record ->> 'date_start' AS TIMESTAMPTZ) AS date_start,
       try_cast(record ->> 'date_end' AS TIMESTAMPTZ) AS date_end,
       try_cast(record ->> 'year' AS INT) AS year,
       record ->> 'circuit_short_name' AS circuit_short_name,
       record ->> 'country_name' AS country_name,
       record ->> 'location' AS location,
       try_cast(record ->> 'driver_number' AS BIGINT) AS driver_number,
       record ->> 'full_name' AS full_name,
       record ->> 'team_name' AS team_name,
       try_cast(record ->> 'lap_number' AS INT) AS lap_number,
       try_cast(record ->> 'lap_duration' AS DOUBLE) AS lap_duration,
       try_cast(record ->> 'duration_sector_1' AS DOUBLE) AS duration_sector_1,
       try_cast(record ->> 'duration_sector_2' AS DOUBLE) AS duration_sector_2,
       try_cast(record ->> 'duration_sector_3' AS DOUBLE) AS duration_sector_3,
       try_cast(record ->> 'is_pit_out_lap' AS BOOLEAN) AS is_pit_out_lap,
       try_cast(record ->> 'lane_duration' AS DOUBLE) AS lane_duration,
       try_cast(record ->> 'stint_number' AS INT) AS stint_number,
       try_cast(record ->> 'lap_start' AS INT) AS lap_start,
       try_cast(record ->> 'lap_end' AS INT) AS lap_end,
       record ->> 'compound' AS compound,
       record ->> 'category' AS category,
       try_cast(record ->> 'date' AS TIMESTAMPTZ) AS date,
       record ->> 'message' AS message
FROM records
