SELECT product_id, product_name, product_category, count(*) AS view_count
FROM shop_events
WHERE event_type = 'page_view' AND product_id IS NOT NULL
GROUP BY ALL
ORDER BY view_count DESC, product_id, product_name, product_category
LIMIT 10
