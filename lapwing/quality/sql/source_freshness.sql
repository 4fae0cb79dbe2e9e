SELECT table_name, strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m') AS load_month,
       count(*) AS row_count, count(*) FILTER (delay > 86400e6) AS late_rows,
       count(*) - count(delay) AS undated_rows,
       floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds,
       max(loaded_at) AS last_loaded_at
FROM (
    SELECT DISTINCT r.*, epoch_us(loaded_at) - epoch_us(date_start) AS delay
    FROM {raw_rows} r LEFT JOIN {gold_sessions} USING (session_key)
)
GROUP BY ALL
