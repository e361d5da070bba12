-- Each device-day platform row with the day's ads.
WITH dd AS (SELECT device_id, device_first_seen_ts, device_first_view_ts, ds, platform_type, platform, DATE '2024-03-18' AS first_exposure_ds,
       CAST(sum(tvt_sec) AS BIGINT) AS tvt_sec, CAST(sum(linear_tvt_sec) AS BIGINT) AS linear_tvt_sec, CAST(sum(series_tvt_sec) AS BIGINT) AS series_tvt_sec, CAST(sum(movie_tvt_sec) AS BIGINT) AS movie_tvt_sec, CAST(sum(user_signup_count) AS BIGINT) AS user_signup_count, CAST(sum(device_registration_count) AS BIGINT) AS device_registration_count, CAST(sum(signup_or_registration_activity_count) AS BIGINT) AS signup_or_registration_activity_count, CAST(sum(visit_total_count) AS BIGINT) AS visit_total_count
  FROM device_daily
 WHERE ds >= DATE '2024-03-04' AND ds < DATE '2024-04-01'
 GROUP BY device_id, device_first_seen_ts, device_first_view_ts, ds, platform_type, platform),
rev AS (SELECT device_id, ds, sum(coalesce(CAST(ad_impression_total_count AS DOUBLE), 0.0)) AS s,
              sum(coalesce(gross_revenue, 0.0)) AS r
         FROM ad_revenue_daily WHERE ds >= DATE '2024-03-04' AND ds < DATE '2024-04-01' GROUP BY device_id, ds)
SELECT g.device_id, g.ds, g.platform, g.platform_type, g.device_first_seen_ts,
       coalesce(g.k * rev.s, 0.0) AS ad_impression_total_count, g.k * rev.r AS gross_revenue
  FROM (SELECT device_id, ds, platform, platform_type, device_first_seen_ts, count(*) AS k
          FROM dd GROUP BY device_id, ds, platform, platform_type, device_first_seen_ts) g
  LEFT JOIN rev ON g.device_id = rev.device_id AND g.ds = rev.ds
