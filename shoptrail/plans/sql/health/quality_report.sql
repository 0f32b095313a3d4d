SELECT arrived_at::DATE AS arrival_date, rule_code,
       count(*) FILTER (CASE WHEN rule_code = 'CORRUPT' THEN true
                             WHEN rule_code IN ('V3', 'V4') THEN is_product_event
                             ELSE kind = 'event' END) AS checked,
       count(*) FILTER (list_contains(errors, rule_code)) AS failed,
       failed / nullif(checked, 0) AS failure_rate
FROM checked_lines, unnest(['CORRUPT', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6']) AS rules (rule_code)
WHERE kind <> 'blank'
GROUP BY arrival_date, rule_code
