WITH records AS (
    SELECT 'table' AS area, date AS folder_date, user_id IN ('user_1', 'user_17', 'anon_17') AS erased
    FROM stored_events
    UNION ALL
    SELECT 'raw', arrived_at::DATE,
           CASE WHEN kind = 'corrupt' THEN regexp_matches(line_text, '\b(user_1|user_17|anon_17)\b')
                ELSE user_id IN ('user_1', 'user_17', 'anon_17') END
    FROM checked_lines
)
SELECT area, folder_date, count(*) AS rows_before, count(*) FILTER (erased) AS rows_erased,
       rows_before - rows_erased AS rows_after
FROM records
GROUP BY area, folder_date
