-- Adjusted tvt units per segment.
WITH u AS (WITH dd AS (SELECT device_id, device_first_seen_ts, device_first_view_ts, ds, platform_type, platform, DATE '2024-03-18' AS first_exposure_ds,
       CAST(sum(tvt_sec) AS BIGINT) AS tvt_sec, CAST(sum(linear_tvt_sec) AS BIGINT) AS linear_tvt_sec, CAST(sum(series_tvt_sec) AS BIGINT) AS series_tvt_sec, CAST(sum(movie_tvt_sec) AS BIGINT) AS movie_tvt_sec, CAST(sum(user_signup_count) AS BIGINT) AS user_signup_count, CAST(sum(device_registration_count) AS BIGINT) AS device_registration_count, CAST(sum(signup_or_registration_activity_count) AS BIGINT) AS signup_or_registration_activity_count, CAST(sum(visit_total_count) AS BIGINT) AS visit_total_count
  FROM device_daily
 WHERE ds >= DATE '2024-03-04' AND ds < DATE '2024-04-01'
 GROUP BY device_id, device_first_seen_ts, device_first_view_ts, ds, platform_type, platform),
rev AS (SELECT device_id, ds, sum(coalesce(CAST(ad_impression_total_count AS DOUBLE), 0.0)) AS s,
              sum(coalesce(gross_revenue, 0.0)) AS r
         FROM ad_revenue_daily WHERE ds >= DATE '2024-03-04' AND ds < DATE '2024-04-01' GROUP BY device_id, ds),
dr AS (SELECT *, tvt_sec + linear_tvt_sec AS watch FROM dd),
mv AS (SELECT device_id, platform, platform_type, ds, device_first_seen_ts, CAST(watch AS DOUBLE) / 3600.0 AS v FROM dr)
SELECT device_id, platform, max(platform_type) AS platform_type, 'tvt' AS metric_name,
       CAST(sum(CASE WHEN ds >= DATE '2024-03-18' THEN v ELSE 0.0 END) AS DOUBLE) AS metric_result, CAST(sum(CASE WHEN ds < DATE '2024-03-18' THEN v WHEN device_first_seen_ts < TIMESTAMP '2024-03-04 00:00:00' THEN 0.0 ELSE NULL END) AS DOUBLE) AS metric_covariate
  FROM mv GROUP BY device_id, platform),
seg AS (
  SELECT metric_name, 'ALL' AS level, 'ALL' AS platform, device_id, platform AS unit_platform,
         metric_result AS y, metric_covariate AS x FROM u
  UNION ALL
  SELECT metric_name, 'TYPE', platform_type, device_id, platform, metric_result, metric_covariate
    FROM u WHERE platform_type IS NOT NULL
  UNION ALL
  SELECT metric_name, 'PLATFORM', platform, device_id, platform, metric_result, metric_covariate
    FROM u WHERE platform IN ('ROKU', 'AMAZON', 'IPHONE', 'IPAD', 'ANDROID', 'SONY', 'PS4', 'COMCAST', 'VIZIO', 'XBOXONE', 'SAMSUNG', 'COX')
),
m AS (SELECT metric_name, level, platform, count(*) AS n, avg(y) AS my, avg(x) AS mx,
             stddev_samp(x) AS sx, var_samp(x) AS s2
        FROM seg GROUP BY metric_name, level, platform),
c AS (SELECT s.metric_name, s.level, s.platform,
             sum(CASE WHEN s.x IS NOT NULL AND s.y IS NOT NULL THEN (s.x - m.mx) * (s.y - m.my) END) AS co
        FROM seg s JOIN m USING (metric_name, level, platform)
       GROUP BY s.metric_name, s.level, s.platform),
th AS (SELECT m.*, CASE WHEN m.s2 IS NOT NULL AND m.s2 <> 0 THEN c.co / (m.s2 * m.n) END AS theta
         FROM m JOIN c USING (metric_name, level, platform)),
adj AS (SELECT s.metric_name, s.level, s.platform, s.device_id, s.unit_platform, s.y AS metric_result,
               s.x AS metric_covariate, coalesce(s.y - (s.x - th.mx) * th.theta, s.y) AS cuped_result
          FROM seg s JOIN th USING (metric_name, level, platform)),
segs AS (SELECT metric_name, level, platform, count(DISTINCT device_id) AS observations,
                avg(metric_result) AS result_avg, stddev_samp(metric_result) AS result_std,
                avg(cuped_result) AS avg_cuped_result, stddev_samp(cuped_result) AS std_cuped_result
           FROM adj GROUP BY metric_name, level, platform)
SELECT * FROM adj
