-- Days and whole weeks each section needs at its measured daily trackable traffic.
WITH u AS (SELECT section, CASE WHEN NOT (user_id IS NULL OR user_id = '' OR user_id = '00000000-0000-0000-0000-000000000000') THEN user_id WHEN NOT (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000') THEN cookie_id END AS aid, MAX(CASE WHEN event_type = 'listing_click' THEN 1 ELSE 0 END) AS hit
           FROM raw_events WHERE user_type IN ('registered', 'cookie') AND (CASE WHEN NOT (user_id IS NULL OR user_id = '' OR user_id = '00000000-0000-0000-0000-000000000000') THEN user_id WHEN NOT (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000') THEN cookie_id END) IS NOT NULL AND section IN ('autoparts', 'realty') GROUP BY 1, 2),
b AS (SELECT section, AVG(hit) AS r FROM u GROUP BY 1),
dd AS (SELECT section, COUNT(*) / 90.0 AS daily_users FROM (
         SELECT DISTINCT section, CAST(event_timestamp AS DATE) AS d, CASE WHEN NOT (user_id IS NULL OR user_id = '' OR user_id = '00000000-0000-0000-0000-000000000000') THEN user_id WHEN NOT (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000') THEN cookie_id END AS aid FROM raw_events
         WHERE user_type IN ('registered', 'cookie') AND (CASE WHEN NOT (user_id IS NULL OR user_id = '' OR user_id = '00000000-0000-0000-0000-000000000000') THEN user_id WHEN NOT (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000') THEN cookie_id END) IS NOT NULL AND section IN ('autoparts', 'realty')
           AND CAST(event_timestamp AS DATE) BETWEEN DATE '2026-03-02' AND DATE '2026-05-30') t GROUP BY 1),
s AS (SELECT unnest(['autoparts', 'realty']) AS section),
j AS (SELECT s.section, CASE WHEN b.r > 0 AND b.r < 1 THEN CAST(ceil(2 * (1.9599639845400536 + 1.2815515655446008) * (1.9599639845400536 + 1.2815515655446008) * b.r * (1 - b.r) / ((b.r * 0.05) * (b.r * 0.05))) AS BIGINT) END AS n_per_arm, COALESCE(dd.daily_users, 0.0) AS daily_users
      FROM s LEFT JOIN b USING (section) LEFT JOIN dd USING (section))
SELECT section, n_per_arm, daily_users, daily_users * 0.5 AS users_per_arm_per_day,
       CASE WHEN daily_users = 0 THEN NULL ELSE n_per_arm / (daily_users * 0.5) END AS days_needed,
       CAST(greatest(4, ceil(CASE WHEN daily_users = 0 THEN NULL ELSE n_per_arm / (daily_users * 0.5) END / 7)) AS INTEGER) AS weeks
FROM j
