-- Visits: a visitor's events in a section with no pause of over 30 minutes between them.
WITH e AS (SELECT section, event_id, event_timestamp, event_type, CASE WHEN COALESCE(user_id, '') NOT IN ('', '00000000-0000-0000-0000-000000000000') THEN user_id WHEN COALESCE(cookie_id, '') NOT IN ('', '00000000-0000-0000-0000-000000000000') THEN cookie_id END AS analysis_id
           FROM raw_events WHERE section IN ('autoparts', 'realty') AND user_type IN ('registered', 'cookie')),
s AS (SELECT *, event_timestamp > lag(event_timestamp) OVER (PARTITION BY section, analysis_id ORDER BY event_timestamp) + INTERVAL 30 MINUTES AS starts
      FROM e WHERE analysis_id IS NOT NULL),
v AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY section, analysis_id ORDER BY event_timestamp) AS visit FROM s)
SELECT section, analysis_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end, count(DISTINCT event_id) AS n_events,
       bool_or(event_type = 'listing_click') AS had_click, bool_or(event_type = 'contact_seller') AS had_contact
FROM v GROUP BY section, analysis_id, visit
