-- Units of the conversion metric over all devices.
WITH dd AS (SELECT device_id, device_first_seen_ts, device_first_view_ts, ds, platform_type, platform, DATE '2024-03-18' AS first_exposure_ds,
       CAST(sum(tvt_sec) AS BIGINT) AS tvt_sec, CAST(sum(linear_tvt_sec) AS BIGINT) AS linear_tvt_sec, CAST(sum(series_tvt_sec) AS BIGINT) AS series_tvt_sec, CAST(sum(movie_tvt_sec) AS BIGINT) AS movie_tvt_sec, CAST(sum(user_signup_count) AS BIGINT) AS user_signup_count, CAST(sum(device_registration_count) AS BIGINT) AS device_registration_count, CAST(sum(signup_or_registration_activity_count) AS BIGINT) AS signup_or_registration_activity_count, CAST(sum(visit_total_count) AS BIGINT) AS visit_total_count
  FROM device_daily
 WHERE ds >= DATE '2024-03-04' AND ds < DATE '2024-04-01'
 GROUP BY device_id, device_first_seen_ts, device_first_view_ts, ds, platform_type, platform),
rev AS (SELECT device_id, ds, sum(coalesce(CAST(ad_impression_total_count AS DOUBLE), 0.0)) AS s,
              sum(coalesce(gross_revenue, 0.0)) AS r
         FROM ad_revenue_daily WHERE ds >= DATE '2024-03-04' AND ds < DATE '2024-04-01' GROUP BY device_id, ds),
dr AS (SELECT *, tvt_sec + linear_tvt_sec AS watch FROM dd),
mv AS (SELECT device_id, platform, platform_type, ds, device_first_seen_ts, CASE WHEN watch > 10 THEN 1.0 ELSE 0.0 END AS v FROM dr)
SELECT device_id, platform, max(platform_type) AS platform_type, 'conversion' AS metric_name,
       CAST(max(CASE WHEN ds >= DATE '2024-03-18' THEN v ELSE 0.0 END) AS DOUBLE) AS metric_result, CAST(max(CASE WHEN ds < DATE '2024-03-18' THEN v WHEN device_first_seen_ts < TIMESTAMP '2024-03-04 00:00:00' THEN 0.0 ELSE NULL END) AS DOUBLE) AS metric_covariate
  FROM mv GROUP BY device_id, platform
