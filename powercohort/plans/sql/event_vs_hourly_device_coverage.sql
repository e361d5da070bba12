-- Devices with qualifying events against devices in the hourly table, per platform type.
WITH h AS (SELECT DISTINCT device_id, platform_type FROM (SELECT * FROM device_hourly WHERE hs >= TIMESTAMP '2024-03-04 00:00:00' AND hs < TIMESTAMP '2024-04-01 00:00:00') x),
e AS (SELECT DISTINCT device_id, CASE WHEN upper(platform) IN ('IPHONE', 'IPAD', 'ANDROID', 'FIRETABLET', 'ANDROID-SAMSUNG', 'ANDROID_SAMSUNG', 'FOR_SAMSUNG', 'IOS_WEB', 'IOS') THEN 'MOBILE' WHEN upper(platform) = 'WEB' THEN 'WEB' ELSE 'OTT' END AS platform_type FROM (SELECT * FROM app_events WHERE ts >= TIMESTAMP '2024-03-04 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00') y WHERE event_name IN ('PlayProgressEvent', 'StartVideoEvent', 'StartTrailerEvent', 'PageLoadEvent', 'AccountEvent', 'ActiveEvent', 'StartAdEvent', 'FinishAdEvent', 'SubtitlesToggleEvent', 'SearchEvent', 'SeekEvent', 'ResumeAfterBreakEvent', 'PauseToggleEvent', 'CastEvent', 'LivePlayProgressEvent', 'StartLiveVideoEvent', 'BookmarkEvent')),
types AS (SELECT platform_type FROM h UNION SELECT platform_type FROM e)
SELECT t.platform_type,
       (SELECT count(*) FROM h WHERE h.platform_type IS NOT DISTINCT FROM t.platform_type) AS hourly_devices,
       (SELECT count(*) FROM e WHERE e.platform_type IS NOT DISTINCT FROM t.platform_type) AS event_devices,
       (SELECT count(*) FROM h JOIN e ON h.device_id = e.device_id AND h.platform_type IS NOT DISTINCT FROM e.platform_type
         WHERE h.platform_type IS NOT DISTINCT FROM t.platform_type) AS both_devices
  FROM types t
UNION ALL
SELECT 'ALL', (SELECT count(DISTINCT device_id) FROM h), (SELECT count(DISTINCT device_id) FROM e),
       (SELECT count(*) FROM (SELECT DISTINCT device_id FROM h INTERSECT SELECT DISTINCT device_id FROM e) b)
