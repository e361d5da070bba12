-- Events of the window with their platform type.
SELECT event_id, device_id, ts, event_name, platform, CASE WHEN upper(platform) IN ('IPHONE', 'IPAD', 'ANDROID', 'FIRETABLET', 'ANDROID-SAMSUNG', 'ANDROID_SAMSUNG', 'FOR_SAMSUNG', 'IOS_WEB', 'IOS') THEN 'MOBILE' WHEN upper(platform) = 'WEB' THEN 'WEB' ELSE 'OTT' END AS platform_type
  FROM app_events WHERE ts >= TIMESTAMP '2024-03-04 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00'
