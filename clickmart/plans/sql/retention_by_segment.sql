-- Real-estate cohort retention split by each user's first device type.
WITH ua AS (SELECT DISTINCT CASE WHEN NOT (user_id IS NULL OR user_id = '' OR user_id = '00000000-0000-0000-0000-000000000000') THEN user_id WHEN NOT (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000') THEN cookie_id END AS aid, CAST(event_timestamp AS DATE) AS d
        FROM raw_events WHERE section = 'realty' AND user_type IN ('registered', 'cookie')),
a AS (SELECT * FROM ua WHERE aid IS NOT NULL),
c AS (SELECT aid, MIN(d) AS cohort_date FROM a GROUP BY aid),
dev AS (SELECT aid, device_type FROM (
          SELECT CASE WHEN NOT (user_id IS NULL OR user_id = '' OR user_id = '00000000-0000-0000-0000-000000000000') THEN user_id WHEN NOT (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000') THEN cookie_id END AS aid, device_type,
                 row_number() OVER (PARTITION BY CASE WHEN NOT (user_id IS NULL OR user_id = '' OR user_id = '00000000-0000-0000-0000-000000000000') THEN user_id WHEN NOT (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000') THEN cookie_id END ORDER BY event_timestamp, event_id, device_type NULLS FIRST) AS rn
          FROM raw_events WHERE section = 'realty' AND user_type IN ('registered', 'cookie')) t
        WHERE rn = 1 AND aid IS NOT NULL),
o AS (SELECT dev.device_type, c.cohort_date, CAST(date_diff('day', c.cohort_date, a.d) AS INTEGER) AS days_since_cohort, a.aid
      FROM a JOIN c USING (aid) JOIN dev USING (aid)),
g AS (SELECT device_type, cohort_date, days_since_cohort, COUNT(*) AS n FROM o GROUP BY 1, 2, 3),
s AS (SELECT dev.device_type, c.cohort_date, COUNT(*) AS cohort_size FROM c JOIN dev USING (aid) GROUP BY 1, 2)
SELECT g.device_type, g.cohort_date, g.days_since_cohort, CAST(g.n AS BIGINT) AS n_active_users,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(g.n AS DOUBLE) / s.cohort_size AS retention_rate
FROM g JOIN s ON s.device_type IS NOT DISTINCT FROM g.device_type AND s.cohort_date = g.cohort_date
