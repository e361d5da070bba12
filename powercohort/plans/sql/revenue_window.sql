-- Revenue rows of the window, NULL measures as zero.
SELECT device_id, ds, device_first_seen_ts, platform,
       coalesce(CAST(ad_impression_total_count AS DOUBLE), 0.0) AS ad_impression_total_count,
       coalesce(gross_revenue, 0.0) AS gross_revenue, DATE '2024-03-18' AS first_exposure_ds
  FROM ad_revenue_daily WHERE ds >= DATE '2024-03-04' AND ds < DATE '2024-04-01'
