SELECT line_id, arrived_at::DATE AS arrival_date, errors,
       regexp_replace(regexp_replace(line_text, '[A-Za-z0-9._+-]+(@|%40)[A-Za-z0-9.-]+', '[email]', 'g'),
                      '[0-9]{1,3}(\.[0-9]{1,3}){3}', '[ip]', 'g') AS masked_text
FROM checked_lines
WHERE len(errors) > 0
