-- The users of the 28 days before the training cut, and whether they returned within 14 days.
SELECT user_id, bool_or(age <= 0 AND age > -14) AS returned
FROM (
    SELECT user_id, (epoch_us(TIMESTAMP '2026-01-19') - epoch_us(event_timestamp)) / 86400e6 AS age
    FROM shop_events
)
WHERE user_id <> ''
GROUP BY ALL
HAVING bool_or(age > 0 AND age <= 28)
