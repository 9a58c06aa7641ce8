-- What the rows landed from 1 May 2026 on change in each mart: the marts over the earlier rows
-- against the marts over all rows, matched by key.
WITH earlier AS (SELECT * FROM raw_events WHERE ingested_at < TIMESTAMP '2026-05-01 00:00:00'),
ab_old AS (WITH raw_events AS (SELECT * FROM earlier) SELECT * FROM {build_ab_test_mart} t),
ab_new AS (SELECT * FROM {build_ab_test_mart} t),
day_old AS (WITH raw_events AS (SELECT * FROM earlier) SELECT * FROM {build_realty_dashboard_mart} t),
day_new AS (SELECT * FROM {build_realty_dashboard_mart} t),
ret_old AS (WITH raw_events AS (SELECT * FROM earlier) SELECT * FROM {build_realty_retention_mart} t),
ret_new AS (SELECT * FROM {build_realty_retention_mart} t),
matched AS (
  SELECT 'mart_ab_test' AS table_name, o.v AS old_row, n.v AS new_row
  FROM (SELECT CAST(row(experiment_id, analysis_id) AS VARCHAR) AS k, CAST(t AS VARCHAR) AS v FROM ab_old t) o
  FULL JOIN (SELECT CAST(row(experiment_id, analysis_id) AS VARCHAR) AS k, CAST(t AS VARCHAR) AS v FROM ab_new t) n ON o.k = n.k
  UNION ALL
  SELECT 'mart_realty_dashboard', o.v, n.v
  FROM (SELECT to_json([CAST(event_date AS VARCHAR), category, region, device_type, user_type]) AS k, CAST(t AS VARCHAR) AS v FROM day_old t) o
  FULL JOIN (SELECT to_json([CAST(event_date AS VARCHAR), category, region, device_type, user_type]) AS k, CAST(t AS VARCHAR) AS v FROM day_new t) n ON o.k = n.k
  UNION ALL
  SELECT 'mart_realty_retention', o.v, n.v
  FROM (SELECT CAST(row(cohort_date, days_since_cohort) AS VARCHAR) AS k, CAST(t AS VARCHAR) AS v FROM ret_old t) o
  FULL JOIN (SELECT CAST(row(cohort_date, days_since_cohort) AS VARCHAR) AS k, CAST(t AS VARCHAR) AS v FROM ret_new t) n ON o.k = n.k)
SELECT table_name, count(old_row) AS n_before, count(new_row) AS n_after,
       count(*) FILTER (old_row IS NULL) AS n_added, count(*) FILTER (new_row IS NULL) AS n_removed,
       count(*) FILTER (old_row <> new_row) AS n_changed
FROM matched GROUP BY table_name
