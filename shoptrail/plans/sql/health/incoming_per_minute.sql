SELECT date_trunc('minute', make_timestamp(epoch_us(arrived_at))) AS minute_start, count(*) AS record_count,
       sum(strlen(line_text) + 1)::BIGINT AS byte_count,
       date_diff('minute', lag(minute_start) OVER (ORDER BY minute_start), minute_start) - 1
           AS idle_minutes_before
FROM raw_lines
GROUP BY minute_start
