-- Hourly rows whose hour falls in the window.
SELECT device_id, hs, platform, tvt_sec FROM device_hourly WHERE hs >= TIMESTAMP '2024-03-04 00:00:00' AND hs < TIMESTAMP '2024-04-01 00:00:00'
