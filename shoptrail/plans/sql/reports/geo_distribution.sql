SELECT country, city, count(DISTINCT user_id) AS unique_users, count(*) AS total_events
FROM shop_events
GROUP BY ALL
ORDER BY unique_users DESC, total_events DESC, country, city
LIMIT 20
