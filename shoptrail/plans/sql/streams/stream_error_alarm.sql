WITH periods AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) AS period, count(*) AS lines,
           count(*) FILTER (NOT valid) AS bad
    FROM checked_lines
    WHERE kind <> 'blank'
    GROUP BY period
    HAVING bad * 20 > lines
)
SELECT min(period) AS alarm_start, max(period) + INTERVAL 5 MINUTE AS alarm_end,
       sum(lines)::BIGINT AS line_count, sum(bad)::BIGINT AS bad_lines, bad_lines / line_count AS error_rate
FROM (SELECT *, period - to_minutes(5 * row_number() OVER (ORDER BY period)) AS run FROM periods)
GROUP BY run
