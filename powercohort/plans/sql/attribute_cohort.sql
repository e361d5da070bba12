-- Devices with any hourly row in the window.
SELECT DISTINCT device_id FROM (SELECT * FROM device_hourly WHERE hs >= TIMESTAMP '2024-03-04 00:00:00' AND hs < TIMESTAMP '2024-04-01 00:00:00') h
