WITH buyers AS (
    SELECT user_id, (DATE '2026-02-02' - max(date))::INTEGER AS recency_days,
           count(DISTINCT date) AS purchase_days, sum(round(revenue * 100)::BIGINT)::BIGINT AS spend_cents
    FROM stored_events
    WHERE event_type = 'purchase' AND user_id <> '' AND product_price > 0 AND quantity > 0
      AND date < DATE '2026-02-02'
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM buyers
