SELECT product_id, product_name, sum(product_price * quantity) AS total_revenue, count(*) AS purchase_count
FROM shop_events
WHERE event_type = 'purchase'
GROUP BY ALL
ORDER BY round(total_revenue, 2) DESC, product_id, product_name
LIMIT 10
