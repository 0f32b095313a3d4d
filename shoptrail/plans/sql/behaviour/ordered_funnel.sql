WITH viewed AS (
    SELECT *, min(event_timestamp) FILTER (event_type = 'page_view')
                  OVER (PARTITION BY user_id, product_id) AS viewed_at
    FROM stored_events
    WHERE user_id <> '' AND product_id <> ''
), added AS (
    SELECT *, min(event_timestamp) FILTER (event_type = 'add_to_cart' AND event_timestamp >= viewed_at)
                  OVER (PARTITION BY user_id, product_id) AS added_at
    FROM viewed
    WHERE viewed_at IS NOT NULL
), journeys AS (
    SELECT user_id, product_id, viewed_at, added_at,
           min(event_timestamp) FILTER (event_type = 'purchase' AND event_timestamp >= added_at) AS bought_at
    FROM added
    GROUP BY ALL
)
SELECT product_id, count(*) AS viewers, count(added_at) AS carters, count(bought_at) AS buyers,
       median((epoch_us(bought_at) - epoch_us(viewed_at)) / 1e6) AS median_seconds_to_buy
FROM journeys
GROUP BY product_id
