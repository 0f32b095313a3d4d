SELECT arrived_at::DATE AS arrival_date, count(*) AS received,
       count(*) FILTER (kind = 'blank') AS blank_lines, count(*) FILTER (kind = 'corrupt') AS corrupt_lines,
       count(*) FILTER (kind = 'event' AND NOT valid) AS invalid_lines,
       count(*) FILTER (valid AND copy_no > 1) AS duplicate_lines,
       count(*) FILTER (valid AND copy_no = 1) AS loaded_lines, loaded_lines / received AS success_rate
FROM (
    SELECT *, row_number() OVER (PARTITION BY valid, event_id ORDER BY arrived_at, line_id) AS copy_no
    FROM checked_lines
)
GROUP BY arrival_date
