SELECT grouping(event_month, product_category, device_type, country)::INTEGER AS rolled_up,
       event_month, product_category, device_type, country, count(*) AS event_count,
       count(DISTINCT user_id) AS unique_users, coalesce(sum(revenue), 0) AS revenue
FROM (SELECT *, year || '-' || month AS event_month FROM stored_events)
GROUP BY CUBE (event_month, product_category, device_type, country)
HAVING event_count > 0
