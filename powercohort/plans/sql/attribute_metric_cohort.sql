-- US devices of the window whose peak per-platform running total reaches an hour.
WITH cand AS (SELECT DISTINCT device_id FROM (SELECT * FROM device_hourly WHERE hs >= TIMESTAMP '2024-03-04 00:00:00' AND hs < TIMESTAMP '2024-04-01 00:00:00') h WHERE country = 'US'),
cum AS (SELECT device_id, platform_type, platform, ds, daily_filter_metric,
       CAST(sum(daily_filter_metric) OVER (PARTITION BY device_id, platform_type, platform ORDER BY ds
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumul_filter_metric
  FROM (SELECT device_id, platform_type, platform, ds, CAST(sum(tvt_sec) AS BIGINT) AS daily_filter_metric
          FROM device_daily WHERE device_id IN (SELECT device_id FROM cand) GROUP BY device_id, platform_type, platform, ds) d)
SELECT device_id FROM cum GROUP BY device_id HAVING max(cumul_filter_metric) >= 3600
