-- Daily and running totals of viewing seconds over all history.
SELECT device_id, platform_type, platform, ds, daily_filter_metric,
       CAST(sum(daily_filter_metric) OVER (PARTITION BY device_id, platform_type, platform ORDER BY ds
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumul_filter_metric
  FROM (SELECT device_id, platform_type, platform, ds, CAST(sum(tvt_sec) AS BIGINT) AS daily_filter_metric
          FROM device_daily  GROUP BY device_id, platform_type, platform, ds) d
