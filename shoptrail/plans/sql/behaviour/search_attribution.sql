WITH searches AS (
    SELECT user_id, event_timestamp, regexp_extract(page_url, '[?&]q=([^&#]*)', 1) AS term
    FROM stored_events
    WHERE event_type = 'search' AND term <> ''
), credited AS (
    SELECT user_id, revenue, (
        SELECT first(term ORDER BY event_timestamp DESC, term)
        FROM searches
        WHERE user_id = bought.user_id
          AND event_timestamp BETWEEN bought.event_timestamp - INTERVAL 24 HOUR AND bought.event_timestamp
    ) AS term
    FROM stored_events AS bought
    WHERE event_type = 'purchase' AND user_id <> '' AND event_timestamp IS NOT NULL
)
SELECT term, count(*) AS purchases, count(DISTINCT user_id) AS buyers, coalesce(sum(revenue), 0) AS revenue
FROM credited
GROUP BY term
