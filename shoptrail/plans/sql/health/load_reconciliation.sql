WITH filled AS (
    SELECT side, event_timestamp, coalesce(COLUMNS(['product_price', 'quantity']), 0) AS '\0',
           coalesce(COLUMNS(['event_id', 'event_type', 'user_id', 'session_id', 'page_url']), '') AS '\0',
           coalesce(COLUMNS(['product_id', 'product_name', 'product_category']), '') AS '\0',
           coalesce(COLUMNS(['device_type', 'browser', 'country', 'city']), '') AS '\0'
    FROM (
        SELECT 'sent' AS side, * FROM raw_events WHERE valid
        UNION ALL BY NAME SELECT 'stored' AS side, * FROM stored_events
    )
), on_both_sides AS (
    SELECT * EXCLUDE (side) FROM filled WHERE side = 'sent'
    INTERSECT SELECT * EXCLUDE (side) FROM filled WHERE side = 'stored'
), outcomes AS (
    SELECT min(arrived_at)::DATE AS arrival_date,
           CASE WHEN event_id IN (SELECT event_id FROM on_both_sides) THEN 'matched'
                WHEN event_id IN (SELECT event_id FROM shop_events) THEN 'changed'
                ELSE 'missing' END AS outcome
    FROM raw_events
    WHERE valid
    GROUP BY event_id
)
SELECT arrival_date, count(*) AS events, count(*) FILTER (outcome = 'matched') AS matched,
       count(*) FILTER (outcome = 'changed') AS changed, count(*) FILTER (outcome = 'missing') AS missing
FROM outcomes
GROUP BY arrival_date
