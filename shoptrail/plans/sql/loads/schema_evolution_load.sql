SELECT event_timestamp::DATE AS event_date, count(*) AS row_count,
       count(*) FILTER (event_type = 'search') AS searches,
       count(search_query) FILTER (arrived_at >= TIMESTAMP '2026-02-05') AS rows_with_query,
       (sum(search_results_count) FILTER (arrived_at >= TIMESTAMP '2026-02-05'))::BIGINT AS results_total
FROM checked_lines
WHERE valid
GROUP BY event_date
