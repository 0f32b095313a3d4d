SELECT date AS event_date, product_category, count(*) AS purchase_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(revenue), 0) AS revenue,
       max(arrived_at) AS last_arrival
FROM stored_events
WHERE event_type = 'purchase' AND event_timestamp IS NOT NULL
GROUP BY ALL
