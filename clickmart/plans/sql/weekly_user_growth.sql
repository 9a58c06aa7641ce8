-- Active users per section and week, by what they did in the weeks before.
WITH a AS (SELECT DISTINCT section, CASE WHEN COALESCE(user_id, '') NOT IN ('', '00000000-0000-0000-0000-000000000000') THEN user_id WHEN COALESCE(cookie_id, '') NOT IN ('', '00000000-0000-0000-0000-000000000000') THEN cookie_id END AS aid, CAST(date_trunc('week', event_timestamp) AS DATE) AS w
           FROM raw_events WHERE section IN ('autoparts', 'realty') AND user_type IN ('registered', 'cookie')),
u AS (SELECT * FROM a WHERE aid IS NOT NULL),
grid AS (SELECT section, CAST(unnest(generate_series(min(w), max(w), INTERVAL 7 DAYS)) AS DATE) AS week_start FROM u GROUP BY section),
n AS (SELECT u.section, u.w, count(*) AS active_users,
             count(*) FILTER (NOT EXISTS (SELECT 1 FROM u p WHERE p.section = u.section AND p.aid = u.aid AND p.w < u.w)) AS new_users,
             count(*) FILTER (EXISTS (SELECT 1 FROM u p WHERE p.section = u.section AND p.aid = u.aid AND p.w = u.w - 7)) AS retained_users
      FROM u GROUP BY u.section, u.w),
l AS (SELECT u.section, u.w + 7 AS w, count(*) AS lost_users
      FROM u WHERE NOT EXISTS (SELECT 1 FROM u p WHERE p.section = u.section AND p.aid = u.aid AND p.w = u.w + 7) GROUP BY 1, 2)
SELECT g.section, g.week_start, COALESCE(active_users, 0) AS active_users, COALESCE(new_users, 0) AS new_users,
       COALESCE(retained_users, 0) AS retained_users, COALESCE(active_users - new_users - retained_users, 0) AS returned_users,
       COALESCE(lost_users, 0) AS lost_users
FROM grid g LEFT JOIN n ON n.section = g.section AND n.w = g.week_start LEFT JOIN l ON l.section = g.section AND l.w = g.week_start
