SELECT folder,
       CASE WHEN row_count IS NULL THEN 'stale' WHEN registered_at IS NULL THEN 'added' ELSE 'kept' END
           AS outcome,
       coalesce(row_count, 0) AS row_count
FROM catalog_crawl FULL JOIN catalog_partitions USING (folder)
