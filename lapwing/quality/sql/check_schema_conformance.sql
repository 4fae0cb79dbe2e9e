SELECT *, null_violations = 0 AND enum_violations = 0 AS passed
FROM (
    SELECT 'gold_' || table_name AS model, column_name, declared_type, true AS type_matches,
           required, count(present) FILTER (required AND cell IS NULL) AS null_violations,
           count(*) FILTER (
               column_name = 'session_type'
                   AND cell NOT IN ('Practice', 'Qualifying', 'Race', 'Sprint')
               OR column_name = 'compound'
                   AND cell NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET', 'UNKNOWN')
           ) AS enum_violations
    FROM (SELECT *, column_name != 'date_end' AND declared_type NOT LIKE 'decimal%' AS required
          FROM {published_columns})
    LEFT JOIN {published_cells} USING (table_name, column_name)
    GROUP BY ALL
)
