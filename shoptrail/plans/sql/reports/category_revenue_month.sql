SELECT product_category, count(*) AS events, sum(revenue) AS total_revenue
FROM stored_events
WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
GROUP BY ALL
