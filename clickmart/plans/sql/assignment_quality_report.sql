-- Duplicate, re-enrolled, unknown-arm and out-of-window assignment rows per experiment.
WITH ids AS (SELECT experiment_id FROM experiment_assignments UNION SELECT experiment_id FROM experiments),
b AS (SELECT a.experiment_id, COUNT(*) AS n_rows,
             SUM(CASE WHEN x.experiment_id IS NULL OR NOT list_contains(x.arms, a.experiment_group) THEN 1 ELSE 0 END) AS n_unknown,
             SUM(CASE WHEN a.assigned_at < x.start_at OR a.assigned_at > x.end_at THEN 1 ELSE 0 END) AS n_outside
      FROM experiment_assignments a LEFT JOIN experiments x USING (experiment_id) GROUP BY a.experiment_id),
d AS (SELECT experiment_id, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM experiment_assignments) t GROUP BY 1),
r AS (SELECT experiment_id, COUNT(*) AS n_re FROM (
        SELECT experiment_id, cookie_id FROM experiment_assignments WHERE NOT (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000')
        GROUP BY 1, 2 HAVING COUNT(DISTINCT assignment_id) > 1) t GROUP BY 1)
SELECT i.experiment_id, CAST(COALESCE(b.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(COALESCE(d.n_distinct, 0) AS BIGINT) AS n_distinct_rows,
       CAST(COALESCE(b.n_rows, 0) - COALESCE(d.n_distinct, 0) AS BIGINT) AS n_duplicate_rows,
       CAST(COALESCE(r.n_re, 0) AS BIGINT) AS n_reenrolled,
       CAST(COALESCE(b.n_unknown, 0) AS BIGINT) AS n_unknown_arm,
       CASE WHEN i.experiment_id IN (SELECT experiment_id FROM experiments) THEN CAST(COALESCE(b.n_outside, 0) AS BIGINT) END AS n_outside_window
FROM ids i LEFT JOIN b USING (experiment_id) LEFT JOIN d USING (experiment_id) LEFT JOIN r USING (experiment_id)
