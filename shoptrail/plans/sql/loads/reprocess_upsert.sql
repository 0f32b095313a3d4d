WITH final AS (
    SELECT date, revenue, 'kept' AS origin FROM stored_events ANTI JOIN validated_load USING (event_id)
    UNION ALL SELECT date, revenue, 'updated' FROM validated_load SEMI JOIN shop_events USING (event_id)
    UNION ALL SELECT date, revenue, 'inserted' FROM validated_load ANTI JOIN shop_events USING (event_id)
)
SELECT date AS event_date, count(*) FILTER (origin = 'kept') AS kept_rows,
       count(*) FILTER (origin = 'updated') AS updated_rows,
       count(*) FILTER (origin = 'inserted') AS inserted_rows, coalesce(sum(revenue), 0) AS total_revenue
FROM final
GROUP BY date
