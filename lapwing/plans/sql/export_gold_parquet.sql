SELECT table_name AS export_name, column_name, position, count(present) AS row_count,
       count(cell) AS non_null_count, count(DISTINCT cell) AS distinct_count
FROM {published_columns} LEFT JOIN {published_cells} USING (table_name, column_name)
GROUP BY ALL
