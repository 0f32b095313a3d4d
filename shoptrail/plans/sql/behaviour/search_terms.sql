SELECT regexp_replace(trim(lower(search_query), ' '), ' +', ' ', 'g') AS term,
       count(DISTINCT event_id) AS searches, count(DISTINCT nullif(user_id, '')) AS searchers,
       count(DISTINCT event_id) FILTER (search_results_count = 0) AS zero_result_searches,
       zero_result_searches / searches AS zero_result_rate
FROM checked_lines
WHERE valid AND event_type = 'search' AND term <> ''
GROUP BY term
