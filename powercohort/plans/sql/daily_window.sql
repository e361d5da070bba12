-- Daily rows of the four weeks before 2024-04-03 with the exposure day.
SELECT device_id, ds, platform, tvt_sec, DATE '2024-03-18' AS first_exposure_ds, ds >= DATE '2024-03-18' AS is_outcome
  FROM device_daily
 WHERE ds >= DATE '2024-03-04' AND ds < DATE '2024-04-01'
