WITH runs AS (
    SELECT epoch_us(started_at) AS began, began + duration_ms::BIGINT * 1000 AS ended
    FROM transform_runs
    WHERE duration_ms > 0
), pieces AS (
    SELECT *, unnest(range(began - began % 60000000, ended, 60000000)) AS minute FROM runs
), levels AS (
    SELECT minute, count(*) AS runs, count(*) FILTER (began <= instant AND instant < ended) AS level
    FROM (SELECT DISTINCT minute, greatest(began, minute) AS instant FROM pieces) JOIN pieces USING (minute)
    GROUP BY minute, instant
)
SELECT make_timestamp(minute) AS minute_start, max(runs) AS active_runs, max(level) AS peak_concurrency
FROM levels
GROUP BY minute
