WITH totals (report, row_count, total) AS (
    SELECT 'events_by_type', count(*), sum(event_count) FROM events_by_type
    UNION ALL SELECT 'daily_revenue', count(*), sum(total_revenue) FROM daily_revenue
    UNION ALL SELECT 'top_products_by_views', count(*), sum(view_count) FROM top_products_by_views
    UNION ALL SELECT 'engagement_by_device', count(*), sum(unique_users) FROM engagement_by_device
    UNION ALL SELECT 'conversion_funnel', count(*), sum(users) FROM conversion_funnel
    UNION ALL SELECT 'hourly_traffic', count(*), sum(unique_users) FROM hourly_traffic
    UNION ALL SELECT 'top_products_by_revenue', count(*), sum(total_revenue) FROM top_products_by_revenue
    UNION ALL SELECT 'geo_distribution', count(*), sum(unique_users) FROM geo_distribution
    UNION ALL SELECT 'browser_stats', count(*), sum(total_revenue) FROM browser_stats
    UNION ALL SELECT 'day_of_week_performance', count(*), sum(purchases) FROM day_of_week_performance
    UNION ALL SELECT 'date_partition_lookup', count(*), sum(revenue) FROM date_partition_lookup
    UNION ALL SELECT 'category_performance', count(*), sum(viewers) FROM category_performance
)
SELECT report, row_count, coalesce(total, 0)::DOUBLE AS measure_total FROM totals
