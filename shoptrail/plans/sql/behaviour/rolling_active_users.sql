SELECT event_date, count(*) FILTER (date = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (date > event_date - 7) AS users_7d, count(DISTINCT user_id) AS users_30d,
       count(*) FILTER (first_date = event_date) AS new_users
FROM (SELECT DISTINCT date AS event_date FROM user_days)
JOIN user_days ON date BETWEEN event_date - 29 AND event_date
GROUP BY event_date
