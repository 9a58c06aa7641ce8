-- Day-1, 7, 14 and 30 retention and churn per cohort, plus a size-weighted overall row.
WITH ua AS (SELECT DISTINCT CASE WHEN NOT (user_id IS NULL OR user_id = '' OR user_id = '00000000-0000-0000-0000-000000000000') THEN user_id WHEN NOT (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000') THEN cookie_id END AS aid, CAST(event_timestamp AS DATE) AS d
        FROM raw_events WHERE section = 'realty' AND user_type IN ('registered', 'cookie')),
a AS (SELECT * FROM ua WHERE aid IS NOT NULL),
c AS (SELECT aid, MIN(d) AS cohort_date FROM a GROUP BY aid),
s AS (SELECT cohort_date, COUNT(*) AS cohort_size FROM c GROUP BY 1),
act AS (SELECT c.cohort_date, CAST(date_diff('day', c.cohort_date, a.d) AS INTEGER) AS off, COUNT(*) AS n
        FROM a JOIN c USING (aid) GROUP BY 1, 2),
latest AS (SELECT MAX(d) AS as_of FROM a),
g AS (SELECT s.cohort_date, s.cohort_size, dn.day_n,
             CASE WHEN s.cohort_date + dn.day_n <= (SELECT as_of FROM latest) THEN COALESCE(act.n, 0) END AS active
      FROM s CROSS JOIN (SELECT unnest([1, 7, 14, 30]) AS day_n) dn
      LEFT JOIN act ON act.cohort_date = s.cohort_date AND act.off = dn.day_n)
SELECT cohort_date, day_n, CAST(cohort_size AS BIGINT) AS cohort_size, CAST(active AS DOUBLE) / cohort_size AS retention,
       1.0 - CAST(active AS DOUBLE) / cohort_size AS churn FROM g
UNION ALL
SELECT NULL, day_n, CAST(SUM(CASE WHEN active IS NOT NULL THEN cohort_size END) AS BIGINT),
       CAST(SUM(active) AS DOUBLE) / SUM(CASE WHEN active IS NOT NULL THEN cohort_size END),
       1.0 - CAST(SUM(active) AS DOUBLE) / SUM(CASE WHEN active IS NOT NULL THEN cohort_size END)
FROM g GROUP BY day_n
