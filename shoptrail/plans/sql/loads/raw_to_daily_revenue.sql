SELECT year, month, day, count(*) AS purchase_count, sum(product_price * quantity) AS total_revenue,
       total_revenue / purchase_count AS avg_order_value
FROM validated_load
WHERE event_type = 'purchase'
GROUP BY year, month, day
