-- Every daily row with a device and a day, repeats kept.
SELECT device_id, ds, device_first_seen_ts, device_first_view_ts, platform, platform_type, tvt_sec, linear_tvt_sec, series_tvt_sec, movie_tvt_sec, user_signup_count, device_registration_count, signup_or_registration_activity_count, visit_total_count FROM device_daily WHERE device_id IS NOT NULL AND ds IS NOT NULL
