-- Auto-parts rows with their arm in the tile-layout experiment: account match, then cookie.
WITH x AS (SELECT experiment_id FROM experiments WHERE experiment_name = 'parts_tile_layout'),
a AS (SELECT * FROM experiment_assignments WHERE experiment_id IN (SELECT experiment_id FROM x)),
au AS (
  SELECT user_id AS id, experiment_group, experiment_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY assigned_at, assignment_id) AS rn
    FROM a WHERE user_id IS NOT NULL AND user_id <> '' AND user_id <> '00000000-0000-0000-0000-000000000000') t WHERE rn = 1),
ac AS (
  SELECT cookie_id AS id, experiment_group, experiment_id FROM (
    SELECT *, row_number() OVER (PARTITION BY cookie_id ORDER BY assigned_at, assignment_id) AS rn
    FROM a WHERE cookie_id IS NOT NULL AND cookie_id <> '' AND cookie_id <> '00000000-0000-0000-0000-000000000000') t WHERE rn = 1)
SELECT e.event_id, e.event_timestamp, e.event_type, e.user_type, e.is_registered, e.user_id, e.cookie_id,
       e.fingerprint_id, e.session_id, e.category, e.listing_id, e.device_type, e.os, e.region, e.ingested_at,
       COALESCE(au.experiment_group, ac.experiment_group, 'none') AS experiment_group,
       CASE WHEN au.experiment_group IS NOT NULL THEN au.experiment_id
            WHEN ac.experiment_group IS NOT NULL THEN ac.experiment_id
            ELSE '00000000-0000-0000-0000-000000000000' END AS experiment_id
FROM raw_events e
LEFT JOIN au ON au.id = e.user_id
LEFT JOIN ac ON ac.id = e.cookie_id
WHERE e.section = 'autoparts'
