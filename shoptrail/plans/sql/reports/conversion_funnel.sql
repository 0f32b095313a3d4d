SELECT stage, count(DISTINCT user_id) AS users, stage_order
FROM (VALUES ('page_view', 'Page Views', 1), ('add_to_cart', 'Add to Cart', 2), ('purchase', 'Purchases', 3))
     AS stages (event_type, stage, stage_order)
LEFT JOIN shop_events USING (event_type)
GROUP BY ALL
