-- Daily figures per region against the mean and standard deviation of the 28 dates before.
WITH e AS (SELECT CAST(event_timestamp AS DATE) AS event_date, region, event_type, CASE WHEN COALESCE(user_id, '') NOT IN ('', '00000000-0000-0000-0000-000000000000') THEN user_id WHEN COALESCE(cookie_id, '') NOT IN ('', '00000000-0000-0000-0000-000000000000') THEN cookie_id END AS aid
           FROM raw_events WHERE section = 'realty' AND CAST(event_timestamp AS DATE) BETWEEN DATE '2026-03-02' AND DATE '2026-05-30'),
d AS (SELECT event_date, region, count(DISTINCT aid) AS users, count(*) FILTER (event_type = 'page_view') AS page_views,
             count(*) FILTER (event_type = 'listing_click') AS listing_clicks, count(*) FILTER (event_type = 'contact_seller') AS contacts
      FROM e GROUP BY event_date, region),
m AS (SELECT event_date, region, unnest(['users', 'page_views', 'listing_clicks', 'contacts']) AS metric,
             unnest([users, page_views, listing_clicks, contacts]) AS value FROM d),
grid AS (SELECT CAST(unnest(generate_series(DATE '2026-03-02', DATE '2026-05-30', INTERVAL 1 DAY)) AS DATE) AS event_date, region, metric
         FROM (SELECT DISTINCT region, metric FROM m)),
v AS (SELECT g.event_date, g.region, g.metric, COALESCE(m.value, 0) AS value
      FROM grid g LEFT JOIN m ON m.event_date = g.event_date AND m.region IS NOT DISTINCT FROM g.region AND m.metric = g.metric),
s AS (SELECT v.event_date, v.region, v.metric, v.value,
             CASE WHEN count(p.value) = 28 THEN avg(p.value) END AS expected, CASE WHEN count(p.value) = 28 THEN stddev_samp(p.value) END AS spread
      FROM v LEFT JOIN v p ON p.region IS NOT DISTINCT FROM v.region AND p.metric = v.metric AND p.event_date BETWEEN v.event_date - 28 AND v.event_date - 1
      GROUP BY ALL),
z AS (SELECT *, CASE WHEN spread > 0 THEN (value - expected) / spread END AS score FROM s)
SELECT *, COALESCE(abs(score) > 3, false) AS alert FROM z
