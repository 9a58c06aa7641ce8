-- One row per session: its earliest event's attributes, what happened in it, and the listings of
-- its earliest click and publication.
WITH e AS (SELECT *, row_number() OVER (PARTITION BY section, session_id ORDER BY event_timestamp, event_id) AS rn,
                  row_number() OVER (PARTITION BY section, session_id, event_type ORDER BY event_timestamp, event_id) AS type_rn
           FROM {dedupe_raw_events} d WHERE section IN ('autoparts', 'realty')),
s AS (SELECT section, session_id,
             bool_or(event_type = 'listing_click') AS had_click, bool_or(event_type = 'contact_seller') AS had_contact,
             bool_or(event_type = 'favorite_add') AS had_favorite, bool_or(event_type = 'search') AS had_search,
             bool_or(event_type = 'filter_apply') AS had_filter, bool_or(event_type = 'listing_publish') AS had_publish,
             max(CASE WHEN event_type = 'listing_click' AND type_rn = 1 THEN listing_id END) AS clicked,
             max(CASE WHEN event_type = 'listing_publish' AND type_rn = 1 THEN listing_id END) AS published
      FROM e GROUP BY section, session_id)
SELECT session_id, event_timestamp, section, user_type, is_registered, user_id, cookie_id, fingerprint_id, category,
       COALESCE(clicked, '00000000-0000-0000-0000-000000000000') AS listing_id, device_type, os, region,
       had_click, had_contact, had_favorite, had_search, had_filter, had_publish,
       COALESCE(published, '00000000-0000-0000-0000-000000000000') AS publish_listing_id
FROM e JOIN s USING (section, session_id) WHERE rn = 1
