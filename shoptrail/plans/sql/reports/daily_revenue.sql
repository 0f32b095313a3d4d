SELECT year, month, day, count(*) AS purchase_count, sum(revenue) AS total_revenue,
       avg(revenue) AS avg_order_value
FROM stored_events
WHERE event_type = 'purchase'
GROUP BY ALL
