-- Cohort retention of trackable real-estate users by first active date and day offset.
WITH ua AS (
  SELECT DISTINCT
         CASE WHEN user_id IS NOT NULL AND user_id <> '' AND user_id <> '00000000-0000-0000-0000-000000000000' THEN user_id
              WHEN cookie_id IS NOT NULL AND cookie_id <> '' AND cookie_id <> '00000000-0000-0000-0000-000000000000' THEN cookie_id END AS aid,
         CAST(event_timestamp AS DATE) AS d
  FROM raw_events WHERE section = 'realty' AND user_type IN ('registered', 'cookie')),
a AS (SELECT * FROM ua WHERE aid IS NOT NULL),
c AS (SELECT aid, MIN(d) AS cohort_date FROM a GROUP BY aid),
s AS (SELECT cohort_date, COUNT(*) AS cohort_size FROM c GROUP BY cohort_date),
o AS (SELECT c.cohort_date, CAST(date_diff('day', c.cohort_date, a.d) AS INTEGER) AS days_since_cohort, a.aid
      FROM a JOIN c USING (aid))
SELECT o.cohort_date, o.days_since_cohort, CAST(COUNT(DISTINCT o.aid) AS BIGINT) AS n_active_users,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(COUNT(DISTINCT o.aid) AS DOUBLE) / s.cohort_size AS retention_rate
FROM o JOIN s USING (cohort_date)
GROUP BY o.cohort_date, o.days_since_cohort, s.cohort_size
