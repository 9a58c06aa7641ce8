-- Key values occurring in two or more rows of the event, assignment and session tables.
SELECT 'raw_events' AS table_name, 'event_id' AS column_name, event_id AS key_value, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'experiment_assignments', 'assignment_id', assignment_id, CAST(COUNT(*) AS BIGINT)
FROM experiment_assignments WHERE assignment_id IS NOT NULL GROUP BY assignment_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'sessions', 'session_id', session_id, CAST(COUNT(*) AS BIGINT)
FROM sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING COUNT(*) > 1
