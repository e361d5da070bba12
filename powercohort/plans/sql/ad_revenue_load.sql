-- Every revenue row with a device and a day.
SELECT device_id, ds, device_first_seen_ts, platform, ad_impression_total_count, gross_revenue
  FROM ad_revenue_daily WHERE device_id IS NOT NULL AND ds IS NOT NULL
