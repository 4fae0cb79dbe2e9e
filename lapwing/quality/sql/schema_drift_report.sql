WITH records AS (SELECT endpoint, record FROM {landed_records}), declared AS (
    SELECT table_name AS endpoint, column_name AS field_name,
           CASE WHEN data_type = 'BOOLEAN' THEN ['BOOLEAN']
                WHEN data_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
                    THEN ['BIGINT', 'UBIGINT', 'DOUBLE']
                ELSE ['VARCHAR'] END AS expected
    FROM information_schema.columns
    WHERE table_name IN ('sessions', 'laps', 'pit', 'stints', 'race_control', 'drivers')
      AND column_name NOT IN ('row_id', 'loaded_at')
), seen AS (
    SELECT endpoint, field_name, nullif(json_type(record -> field_name), 'NULL') AS found
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM records)
), fields AS (
    SELECT endpoint, field_name, expected, count(found) AS filled,
           count(*) FILTER (NOT list_contains(expected, found)) AS mistyped
    FROM seen FULL JOIN declared USING (endpoint, field_name)
    GROUP BY ALL
)
SELECT endpoint, field_name,
       (SELECT count(*) FROM records WHERE endpoint = fields.endpoint) AS records, filled, mistyped,
       CASE WHEN expected IS NULL THEN 'added' WHEN filled = 0 THEN 'missing'
            WHEN mistyped > 0 THEN 'retyped' ELSE 'ok' END AS status
FROM fields
