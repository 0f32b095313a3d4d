SELECT coalesce(strftime(date, 'year=%Y/month=%m/day=%d'),
                format('year={0}/month={0}/day={0}', '__HIVE_DEFAULT_PARTITION__')) AS folder,
       date AS partition_date, count(*) AS row_count, coalesce(DATE '2026-02-02' - date > 30, false) AS retired
FROM stored_events
GROUP BY date
