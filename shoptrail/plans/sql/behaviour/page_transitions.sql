WITH steps AS (
    SELECT page AS from_page, lead(page) OVER walk AS to_page,
           epoch_us(lead(event_timestamp) OVER walk) - epoch_us(event_timestamp) AS micros
    FROM (SELECT DISTINCT session_id, event_timestamp, page FROM page_events)
    WINDOW walk AS (PARTITION BY session_id ORDER BY event_timestamp, page)
)
SELECT from_page, to_page, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS move_share, avg(micros) / 1e6 AS avg_seconds
FROM steps
WHERE from_page <> to_page
GROUP BY from_page, to_page
