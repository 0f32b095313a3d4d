WITH patterns AS (
    SELECT *, '[A-Za-z0-9._+-]+(@|%40)[A-Za-z0-9.-]+' AS email, '[0-9]{1,3}(\.[0-9]{1,3}){3}' AS ip,
           regexp_replace(page_url, email, '[email]', 'g') AS without_emails
    FROM stored_events
)
SELECT event_id, event_timestamp, regexp_replace(without_emails, ip, '[ip]', 'g') AS masked_url,
       len(regexp_extract_all(page_url, email))::INTEGER AS emails_masked,
       len(regexp_extract_all(without_emails, ip))::INTEGER AS ips_masked
FROM patterns
WHERE masked_url <> page_url
