-- Sessions with a view, a click up to 300 seconds after one, and a contact up to 300 seconds after
-- such a click, by the date of their first event.
WITH e AS (SELECT * FROM {dedupe_raw_events} d WHERE section IN ('autoparts', 'realty')),
c AS (SELECT DISTINCT c.section, c.session_id, c.event_timestamp
      FROM e c JOIN e v ON v.section = c.section AND v.session_id = c.session_id AND v.event_type = 'page_view'
       AND c.event_timestamp BETWEEN v.event_timestamp AND v.event_timestamp + INTERVAL 300 SECONDS
      WHERE c.event_type = 'listing_click'),
t AS (SELECT DISTINCT t.section, t.session_id
      FROM e t JOIN c ON c.section = t.section AND c.session_id = t.session_id
       AND t.event_timestamp BETWEEN c.event_timestamp AND c.event_timestamp + INTERVAL 300 SECONDS
      WHERE t.event_type = 'contact_seller'),
s AS (SELECT section, session_id, CAST(min(event_timestamp) AS DATE) AS session_date,
             max(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS viewed
      FROM e GROUP BY section, session_id),
f AS (SELECT section, session_date, count(*) AS n_sessions, CAST(sum(viewed) AS BIGINT) AS n_viewed,
             count(k.session_id) AS n_clicked, count(t.session_id) AS n_contacted
      FROM s LEFT JOIN (SELECT DISTINCT section, session_id FROM c) k USING (section, session_id)
             LEFT JOIN t USING (section, session_id)
      GROUP BY section, session_date)
SELECT *, n_clicked / nullif(n_viewed, 0) AS view_to_click, n_contacted / nullif(n_clicked, 0) AS click_to_contact FROM f
