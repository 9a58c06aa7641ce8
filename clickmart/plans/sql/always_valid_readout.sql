-- Daily readout by a mixture sequential probability ratio test on users' first days.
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
u AS (SELECT m.experiment_id, m.analysis_id, m.experiment_group, CAST(min(k.event_timestamp) AS DATE) AS d
      FROM {build_ab_test_mart} m JOIN kept k ON k.experiment_id = m.experiment_id AND k.aid = m.analysis_id GROUP BY ALL),
y AS (SELECT u.experiment_id, u.d, u.experiment_group, x.arms, EXISTS (
        SELECT 1 FROM kept k WHERE k.experiment_id = u.experiment_id AND k.aid = u.analysis_id AND CAST(k.event_timestamp AS DATE) = u.d
         AND k.event_type = CASE x.primary_metric WHEN 'had_click' THEN 'listing_click' WHEN 'had_contact' THEN 'contact_seller' END) AS y
      FROM u JOIN experiments x USING (experiment_id)),
g AS (SELECT experiment_id, alpha, CAST(unnest(generate_series(CAST(start_at AS DATE), CAST(end_at AS DATE), INTERVAL 1 DAY)) AS DATE) AS as_of_date FROM experiments),
n AS (SELECT g.experiment_id, g.as_of_date, any_value(g.alpha) AS alpha,
             count(*) FILTER (y.experiment_group = arms[1]) AS n_c, count(*) FILTER (y.experiment_group = arms[2]) AS n_t,
             count(*) FILTER (y.experiment_group = arms[1] AND y) AS k_c, count(*) FILTER (y.experiment_group = arms[2] AND y) AS k_t
      FROM g LEFT JOIN y ON y.experiment_id = g.experiment_id AND y.d <= g.as_of_date GROUP BY g.experiment_id, g.as_of_date),
r AS (SELECT *, k_c / nullif(n_c, 0) AS r_c, k_t / nullif(n_t, 0) AS r_t, (k_c + k_t) / nullif(n_c + n_t, 0) AS r, 0.0175 ** 2 AS t FROM n),
v AS (SELECT *, r_t - r_c AS diff, nullif(r * (1 - r) * (1 / nullif(n_c, 0) + 1 / nullif(n_t, 0)), 0) AS v FROM r),
p AS (SELECT *, sqrt(v * (v + t) / t * (ln((v + t) / v) - 2 * ln(alpha))) AS half,
             least(1, COALESCE(sqrt((v + t) / v) * exp(-t * diff ** 2 / (2 * v * (v + t))), 1)) AS p FROM v),
q AS (SELECT *, min(p) OVER (PARTITION BY experiment_id ORDER BY as_of_date) AS p_value FROM p)
SELECT experiment_id, as_of_date, n_c AS n_control, n_t AS n_treatment, r_c AS rate_control, r_t AS rate_treatment, diff,
       diff - half AS ci_low, diff + half AS ci_high, p_value, p_value < alpha AS significant
FROM q
