-- Ids enrolled in two or more arms of one experiment, and the arm attribution keeps.
WITH l AS (
  SELECT experiment_id, 'user_id' AS id_kind, user_id AS id, experiment_group, assigned_at, assignment_id
  FROM experiment_assignments WHERE NOT (user_id IS NULL OR user_id = '' OR user_id = '00000000-0000-0000-0000-000000000000')
  UNION ALL
  SELECT experiment_id, 'cookie_id', cookie_id, experiment_group, assigned_at, assignment_id
  FROM experiment_assignments WHERE NOT (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000')),
k AS (SELECT experiment_id, id_kind, id, experiment_group AS kept_arm FROM (
        SELECT *, row_number() OVER (PARTITION BY experiment_id, id_kind, id ORDER BY assigned_at, assignment_id) AS rn FROM l) t
      WHERE rn = 1)
SELECT l.experiment_id, l.id_kind, l.id, list_sort(list_distinct(list(l.experiment_group))) AS arms,
       CAST(COUNT(*) AS BIGINT) AS n_assignments, k.kept_arm
FROM l JOIN k USING (experiment_id, id_kind, id)
GROUP BY l.experiment_id, l.id_kind, l.id, k.kept_arm
HAVING COUNT(DISTINCT l.experiment_group) >= 2
