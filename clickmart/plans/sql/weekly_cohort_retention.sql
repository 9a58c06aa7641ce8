-- Real-estate retention by first-visit week, followed week by week.
WITH ua AS (SELECT DISTINCT CASE WHEN NOT (user_id IS NULL OR user_id = '' OR user_id = '00000000-0000-0000-0000-000000000000') THEN user_id WHEN NOT (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000') THEN cookie_id END AS aid, CAST(event_timestamp AS DATE) AS d
        FROM raw_events WHERE section = 'realty' AND user_type IN ('registered', 'cookie')),
a AS (SELECT * FROM ua WHERE aid IS NOT NULL),
c AS (SELECT aid, MIN(d) AS cohort_date FROM a GROUP BY aid),
o AS (SELECT DISTINCT a.aid, CAST(date_trunc('week', c.cohort_date) AS DATE) AS cohort_week,
             CAST(date_trunc('week', a.d) AS DATE) AS w FROM a JOIN c USING (aid)),
g AS (SELECT cohort_week, CAST(date_diff('day', cohort_week, w) / 7 AS INTEGER) AS weeks_since_cohort, COUNT(*) AS n
      FROM o GROUP BY 1, 2),
s AS (SELECT CAST(date_trunc('week', cohort_date) AS DATE) AS cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT g.cohort_week, g.weeks_since_cohort, CAST(g.n AS BIGINT) AS n_active_users, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(g.n AS DOUBLE) / s.cohort_size AS retention_rate
FROM g JOIN s USING (cohort_week)
