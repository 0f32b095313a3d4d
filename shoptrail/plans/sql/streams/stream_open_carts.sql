WITH actions AS (
    SELECT DISTINCT user_id, product_id, event_timestamp, quantity::BIGINT AS units,
           list_position(['add_to_cart', 'remove_from_cart', 'purchase'], event_type) AS stage
    FROM stored_events
    WHERE stage > 0 AND user_id <> '' AND product_id <> '' AND event_timestamp IS NOT NULL AND quantity > 0
), lines AS (
    SELECT user_id, product_id,
           list_reduce(
               list({stage: stage, units: units} ORDER BY event_timestamp, stage),
               lambda cart, step: {stage: 0, units: CASE step.stage WHEN 1 THEN cart.units + step.units
                                                                    WHEN 2 THEN greatest(cart.units - step.units, 0)
                                                                    ELSE 0 END},
               {stage: 0, units: 0::BIGINT}
           ).units AS units,
           max(event_timestamp) AS last_change
    FROM actions
    GROUP BY user_id, product_id
)
SELECT * FROM lines WHERE units > 0
