-- Each date on which a user was active, with the first such date.
SELECT *, min(date) OVER (PARTITION BY user_id) AS first_date
FROM (SELECT DISTINCT user_id, date FROM stored_events WHERE user_id <> '' AND date IS NOT NULL)
