WITH visited AS (
    SELECT first(page ORDER BY event_timestamp, page) AS landing_page, count(DISTINCT page) AS page_count,
           bool_or(event_type = 'purchase') AS converted
    FROM page_events
    GROUP BY session_id
)
SELECT landing_page, count(*) AS sessions, count(*) FILTER (page_count = 1) AS bounces,
       count(*) FILTER (converted) AS conversions, bounces / sessions AS bounce_rate,
       conversions / sessions AS conversion_rate
FROM visited
GROUP BY landing_page
