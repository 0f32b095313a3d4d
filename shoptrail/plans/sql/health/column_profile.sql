WITH cells AS (
    SELECT *, column_name IN ('product_price', 'quantity') AS is_number,
           NOT is_number AND column_name NOT IN ('event_timestamp', 'arrived_at') AS is_text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_events)
    UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
), cell_values AS (
    SELECT *, CASE WHEN is_number AND try_cast(written AS DOUBLE) = 0 THEN '' ELSE written END AS value FROM cells
)
SELECT column_name, count(is_text) AS row_count, count(is_text) - count(value) AS null_count,
       count(*) FILTER (value = '') AS default_count, count(DISTINCT value) AS distinct_count,
       (max(length(value)) FILTER (is_text))::INTEGER AS max_length
FROM (DESCRIBE shop_events) LEFT JOIN cell_values USING (column_name)
GROUP BY column_name
