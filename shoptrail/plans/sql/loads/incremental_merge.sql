WITH inserted AS (
    SELECT date, CASE WHEN arrived_at < TIMESTAMP '2026-02-05' THEN 1 ELSE 2 END AS run
    FROM raw_events ANTI JOIN shop_events USING (event_id)
    WHERE valid
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY run, event_timestamp) = 1
)
SELECT date AS event_date, count(*) FILTER (run = 0) AS rows_before,
       count(*) FILTER (run = 1) AS inserted_first, count(*) FILTER (run = 2) AS inserted_second,
       count(*) AS rows_after
FROM (SELECT date, 0 AS run FROM stored_events UNION ALL SELECT * FROM inserted)
GROUP BY date
