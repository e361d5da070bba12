-- Every hourly row with a device and an hour, repeats kept.
SELECT device_id, hs, device_first_seen_ts, device_first_view_ts, user_id, platform, platform_type, country, region, city, dma, os, os_version, manufacturer, app_mode, app_version, device_language, content_id, program_id, content_type, tvt_sec, play_count, ad_impression_count, search_count FROM device_hourly WHERE device_id IS NOT NULL AND hs IS NOT NULL
