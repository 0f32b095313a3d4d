WITH offered AS (
    SELECT *, CASE WHEN arrived_at < TIMESTAMP '2026-02-03' THEN 1 WHEN arrived_at < TIMESTAMP '2026-02-06' THEN 2
                   WHEN arrived_at < TIMESTAMP '2026-02-10' THEN 3 ELSE 6 END AS since
    FROM raw_events
    WHERE valid
), initial AS (
    SELECT event_id, date, 0 AS since FROM stored_events WHERE date IS NOT NULL
), loaded AS (
    SELECT event_id, date, since
    FROM offered ANTI JOIN initial USING (event_id)
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY since, if(since IN (1, 3), arrived_at, event_timestamp), line_id
    ) = 1
)
SELECT stage_no::INTEGER AS stage_no, date AS event_date,
       count(*) AS row_count, count(DISTINCT event_id) AS distinct_ids
FROM range(1, 7) AS stages(stage_no), (SELECT * FROM initial UNION ALL SELECT * FROM loaded)
WHERE since <= stage_no AND (stage_no < 5 OR date >= DATE '2026-01-14')
GROUP BY ALL
