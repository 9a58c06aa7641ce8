-- One row per event_id among the valid rows, the earliest-arrived copy.
SELECT event_id, event_timestamp, section, event_type, user_type, is_registered, user_id, cookie_id,
       fingerprint_id, session_id, category, listing_id, device_type, os, region, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, event_timestamp, session_id, event_type,
        section NULLS FIRST, user_type NULLS FIRST, is_registered NULLS FIRST, user_id NULLS FIRST,
        cookie_id NULLS FIRST, fingerprint_id NULLS FIRST, category NULLS FIRST, listing_id NULLS FIRST,
        device_type NULLS FIRST, os NULLS FIRST, region NULLS FIRST) AS rn
      FROM raw_events WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL AND ingested_at IS NOT NULL AND section IN ('autoparts', 'realty') AND event_type IN ('page_view', 'listing_click', 'contact_seller', 'search', 'filter_apply', 'favorite_add', 'listing_publish') AND user_type IN ('registered', 'cookie', 'anonymous')) t
WHERE rn = 1
