WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets, count(DISTINCT session_id) OVER () AS total
    FROM (
        SELECT DISTINCT session_id, product_id
        FROM shop_events
        WHERE event_type = 'purchase' AND session_id <> '' AND product_id <> ''
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both, a.baskets AS baskets_a,
       b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
       count(*) * a.total / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, a.total
