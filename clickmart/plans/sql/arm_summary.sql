-- Users, successes and rate per experiment, metric and registry arm, zeros for empty arms.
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
arms AS (SELECT experiment_id, unnest(arms) AS experiment_group FROM experiments),
per AS (SELECT experiment_id, experiment_group, COUNT(*) AS n, SUM(had_click) AS kc, SUM(had_contact) AS kt,
               SUM(CASE WHEN had_click = 1 THEN had_contact ELSE 0 END) AS kcc
        FROM mart GROUP BY experiment_id, experiment_group),
g AS (SELECT a.experiment_id, a.experiment_group, COALESCE(p.n, 0) AS n, COALESCE(p.kc, 0) AS kc,
             COALESCE(p.kt, 0) AS kt, COALESCE(p.kcc, 0) AS kcc
      FROM arms a LEFT JOIN per p ON p.experiment_id = a.experiment_id AND p.experiment_group = a.experiment_group)
SELECT experiment_id, 'had_click' AS metric, experiment_group, CAST(n AS BIGINT) AS n_users, CAST(kc AS BIGINT) AS n_success,
       CASE WHEN n = 0 THEN NULL ELSE CAST(kc AS DOUBLE) / n END AS rate FROM g
UNION ALL
SELECT experiment_id, 'had_contact', experiment_group, CAST(n AS BIGINT), CAST(kt AS BIGINT),
       CASE WHEN n = 0 THEN NULL ELSE CAST(kt AS DOUBLE) / n END FROM g
UNION ALL
SELECT experiment_id, 'had_contact_given_click', experiment_group, CAST(kc AS BIGINT), CAST(kcc AS BIGINT),
       CASE WHEN kc = 0 THEN NULL ELSE CAST(kcc AS DOUBLE) / kc END FROM g
