-- Raw platform values with type, row count and reported flag.
SELECT platform, CASE WHEN upper(platform) IN ('IPHONE', 'IPAD', 'ANDROID', 'FIRETABLET', 'ANDROID-SAMSUNG', 'ANDROID_SAMSUNG', 'FOR_SAMSUNG', 'IOS_WEB', 'IOS') THEN 'MOBILE' WHEN upper(platform) = 'WEB' THEN 'WEB' ELSE 'OTT' END AS derived_type, count(*) AS rows,
       coalesce(platform IN ('ROKU', 'AMAZON', 'IPHONE', 'IPAD', 'ANDROID', 'SONY', 'PS4', 'COMCAST', 'VIZIO', 'XBOXONE', 'SAMSUNG', 'COX'), false) AS reported
  FROM device_daily GROUP BY platform
