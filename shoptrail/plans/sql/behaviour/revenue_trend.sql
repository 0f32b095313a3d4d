WITH daily AS (
    SELECT product_category, date AS event_date, sum(revenue) AS revenue
    FROM stored_events
    WHERE event_type = 'purchase' AND date IS NOT NULL AND revenue IS NOT NULL
    GROUP BY ALL
)
SELECT today.*,
       sum(past.revenue) FILTER (past.event_date > today.event_date - 7) / 7 AS avg_7d,
       sum(past.revenue) FILTER (past.event_date >= date_trunc('month', today.event_date)) AS month_to_date,
       coalesce(sum(past.revenue) FILTER (past.event_date = today.event_date - 7), 0) AS week_earlier
FROM daily AS today
JOIN daily AS past
    ON past.product_category IS NOT DISTINCT FROM today.product_category AND past.event_date <= today.event_date
GROUP BY today.product_category, today.event_date, today.revenue
