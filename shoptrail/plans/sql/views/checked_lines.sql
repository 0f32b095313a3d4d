-- Each raw line with its kind, its fields and the rules that it breaks.
WITH classified AS (
    SELECT line_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at, line_text,
           CASE WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
                -- DuckDB also accepts trailing commas, NaN and Infinity, which standard JSON does not.
                WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                     AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '0', 'g'),
                                            '(?i),\s*[\]}]|nan|inf') THEN 'event'
                ELSE 'corrupt' END AS kind
    FROM raw_lines
), fields AS (
    SELECT line_id, field.key AS name, arg_max(field.value, field.id) AS value,
           arg_max(field.type, field.id) AS type
    FROM classified, json_each(CASE WHEN kind = 'event' THEN line_text END) AS field
    GROUP BY ALL
), objects AS (
    SELECT line_id,
           map_from_entries(list((name, type))) AS types,
           map_from_entries(list((name, value ->> '$'))) AS texts,
           map_from_entries(list((name, number)) FILTER (isfinite(number))) AS numbers
    FROM (
        SELECT *, CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                            OR type = 'VARCHAR' AND regexp_full_match(value ->> '$', '-?[0-9]+(\.[0-9]+)?')
                       THEN try_cast(value ->> '$' AS DOUBLE) END AS number
        FROM fields
    )
    GROUP BY line_id
), typed AS (
    SELECT line_id, arrived_at, line_text, kind, types,
           regexp_extract(
               texts['timestamp'],
               '^([1-9]\d{3}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
               || '(?:Z|(?:\+|(-))((?:0\d|1[0-7]):[0-5]\d|18:00))?$',
               ['clock', 'sign', 'shift']
           ) AS stamp,
           texts['event_id'] AS event_id, texts['event_type'] AS event_type,
           try_cast(stamp['clock'] AS TIMESTAMP)
               - coalesce(try_cast(stamp['sign'] || stamp['shift'] || ':00' AS INTERVAL), INTERVAL 0 SECOND)
               AS event_timestamp,
           texts['user_id'] AS user_id, texts['session_id'] AS session_id, texts['page_url'] AS page_url,
           texts['product_id'] AS product_id, texts['product_name'] AS product_name,
           texts['product_category'] AS product_category, numbers['product_price'] AS product_price,
           numbers['quantity'] AS sent_quantity, try_cast(trunc(sent_quantity) AS INTEGER) AS quantity,
           texts['device_type'] AS device_type, texts['browser'] AS browser,
           texts['country'] AS country, texts['city'] AS city, texts['search_query'] AS search_query,
           try_cast(trunc(numbers['search_results_count']) AS INTEGER) AS search_results_count,
           event_type IN ('page_view', 'add_to_cart', 'remove_from_cart', 'purchase') AS is_product_event
    FROM classified LEFT JOIN objects USING (line_id)
)
SELECT *,
       CASE kind WHEN 'blank' THEN [] WHEN 'corrupt' THEN ['CORRUPT'] ELSE list_filter([
           CASE WHEN regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
                     IS NOT TRUE THEN 'V1' END,
           CASE WHEN event_timestamp IS NULL THEN 'V2' END,
           CASE WHEN is_product_event AND (product_price > 0) IS NOT TRUE THEN 'V3' END,
           CASE WHEN is_product_event
                     AND (sent_quantity BETWEEN 1 AND 2147483647 AND sent_quantity % 1 = 0) IS NOT TRUE
                THEN 'V4' END,
           CASE WHEN (is_product_event OR event_type IN ('search', 'login', 'logout')) IS NOT TRUE
                THEN 'V5' END,
           CASE WHEN (device_type IN ('desktop', 'mobile', 'tablet')) IS NOT TRUE THEN 'V6' END
       ], lambda code: code IS NOT NULL) END AS errors,
       kind = 'event' AND len(errors) = 0 AS valid
FROM typed
