SELECT product_id, product_name, product_category, sum(product_price * quantity) AS total_revenue,
       count(*) AS purchase_count, avg(product_price) AS avg_price
FROM shop_events
WHERE event_type = 'purchase'
GROUP BY ALL
ORDER BY round(total_revenue, 2) DESC, product_id, product_name, product_category
LIMIT 10
