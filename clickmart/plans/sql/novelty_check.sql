-- Click-rate lift per complete test week and the last week's lift minus week 0's.
WITH au AS (
  SELECT experiment_id, user_id AS id, experiment_group FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_id, user_id ORDER BY assigned_at, assignment_id) AS rn
    FROM experiment_assignments WHERE user_id IS NOT NULL AND user_id <> '' AND user_id <> '00000000-0000-0000-0000-000000000000') t WHERE rn = 1),
ac AS (
  SELECT experiment_id, cookie_id AS id, experiment_group FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_id, cookie_id ORDER BY assigned_at, assignment_id) AS rn
    FROM experiment_assignments WHERE cookie_id IS NOT NULL AND cookie_id <> '' AND cookie_id <> '00000000-0000-0000-0000-000000000000') t WHERE rn = 1),
rows AS (
  SELECT x.experiment_id, x.arms, e.*, COALESCE(au.experiment_group, ac.experiment_group) AS grp,
         CASE WHEN e.user_id IS NOT NULL AND e.user_id <> '' AND e.user_id <> '00000000-0000-0000-0000-000000000000' THEN e.user_id ELSE e.cookie_id END AS aid
  FROM raw_events e
  JOIN experiments x ON e.section = x.section AND e.event_timestamp >= x.start_at AND e.event_timestamp <= x.end_at
  LEFT JOIN au ON au.experiment_id = x.experiment_id AND au.id = e.user_id
  LEFT JOIN ac ON ac.experiment_id = x.experiment_id AND ac.id = e.cookie_id),
kept AS (SELECT * FROM rows WHERE list_contains(arms, grp)),
firsts AS (
  SELECT experiment_id, aid, grp, is_registered, user_type, device_type, os, region FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_id, aid ORDER BY event_timestamp, event_id) AS rn FROM kept) t
  WHERE rn = 1),
counts AS (
  SELECT experiment_id, aid,
         SUM(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS n_page_views,
         SUM(CASE WHEN event_type = 'listing_click' THEN 1 ELSE 0 END) AS n_clicks,
         SUM(CASE WHEN event_type = 'contact_seller' THEN 1 ELSE 0 END) AS n_contacts
  FROM kept GROUP BY experiment_id, aid),
mart AS (
SELECT f.experiment_id, f.aid AS analysis_id, f.grp AS experiment_group, f.is_registered, f.user_type,
       f.device_type, f.os, f.region,
       CASE WHEN c.n_clicks > 0 THEN 1 ELSE 0 END AS had_click,
       CASE WHEN c.n_contacts > 0 THEN 1 ELSE 0 END AS had_contact,
       CAST(c.n_page_views AS BIGINT) AS n_page_views, CAST(c.n_clicks AS BIGINT) AS n_clicks,
       CAST(c.n_contacts AS BIGINT) AS n_contacts
FROM firsts f JOIN counts c USING (experiment_id, aid)),
x AS (SELECT experiment_id, start_at, CAST(floor((epoch_us(end_at) - epoch_us(start_at)) / 604800000000.0) AS INTEGER) AS n_weeks
      FROM experiments),
wk AS (SELECT k.experiment_id, k.aid,
              CAST(floor((epoch_us(k.event_timestamp) - epoch_us(x.start_at)) / 604800000000.0) AS INTEGER) AS week,
              MAX(CASE WHEN k.event_type = 'listing_click' THEN 1 ELSE 0 END) AS clicked
       FROM kept k JOIN x USING (experiment_id)
       WHERE floor((epoch_us(k.event_timestamp) - epoch_us(x.start_at)) / 604800000000.0) < x.n_weeks
       GROUP BY 1, 2, 3),
ua AS (SELECT w.experiment_id, w.week, w.clicked, m.experiment_group, e.arms
       FROM wk w JOIN mart m ON m.experiment_id = w.experiment_id AND m.analysis_id = w.aid
       JOIN experiments e ON e.experiment_id = w.experiment_id),
agg AS (SELECT experiment_id, week,
               SUM(CASE WHEN experiment_group = arms[1] THEN 1 ELSE 0 END) AS n_c,
               SUM(CASE WHEN experiment_group = arms[2] THEN 1 ELSE 0 END) AS n_t,
               SUM(CASE WHEN experiment_group = arms[1] THEN clicked ELSE 0 END) AS k_c,
               SUM(CASE WHEN experiment_group = arms[2] THEN clicked ELSE 0 END) AS k_t
        FROM ua GROUP BY 1, 2),
grid AS (SELECT experiment_id, n_weeks, CAST(unnest(range(0, n_weeks)) AS INTEGER) AS week FROM x WHERE n_weeks > 0),
f AS (SELECT g.experiment_id, g.week, g.n_weeks, COALESCE(a.n_c, 0) AS n_c, COALESCE(a.n_t, 0) AS n_t,
             COALESCE(a.k_c, 0) AS k_c, COALESCE(a.k_t, 0) AS k_t
      FROM grid g LEFT JOIN agg a USING (experiment_id, week)),
r AS (SELECT *, CASE WHEN n_c = 0 THEN NULL ELSE CAST(k_c AS DOUBLE) / n_c END AS rate_control,
                CASE WHEN n_t = 0 THEN NULL ELSE CAST(k_t AS DOUBLE) / n_t END AS rate_treatment FROM f),
l AS (SELECT *, CASE WHEN rate_control IS NULL OR rate_control = 0 OR rate_treatment IS NULL THEN NULL
                     ELSE rate_treatment / rate_control - 1 END AS lift FROM r)
SELECT experiment_id, week, CAST(n_c AS BIGINT) AS n_control, CAST(n_t AS BIGINT) AS n_treatment, rate_control, rate_treatment, lift,
       MAX(CASE WHEN week = n_weeks - 1 THEN lift END) OVER (PARTITION BY experiment_id)
       - MAX(CASE WHEN week = 0 THEN lift END) OVER (PARTITION BY experiment_id) AS lift_change
FROM l
