-- Real-estate page views and their share by weekday and each dimension.
WITH v AS (
  SELECT CAST(isodow(CAST(event_timestamp AS DATE)) AS VARCHAR) AS day_of_week, category, region, device_type, user_type
  FROM raw_events WHERE section = 'realty' AND event_type = 'page_view'),
l AS (
  SELECT 'day_of_week' AS dimension, day_of_week AS value FROM v
  UNION ALL SELECT 'category', category FROM v
  UNION ALL SELECT 'region', region FROM v
  UNION ALL SELECT 'device_type', device_type FROM v
  UNION ALL SELECT 'user_type', user_type FROM v),
g AS (SELECT dimension, value, COUNT(*) AS n FROM l GROUP BY dimension, value)
SELECT dimension, value, CAST(n AS BIGINT) AS n_page_views,
       CAST(n AS DOUBLE) / SUM(n) OVER (PARTITION BY dimension) AS share
FROM g
