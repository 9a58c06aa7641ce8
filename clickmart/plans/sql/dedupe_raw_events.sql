-- One row per event_id: the earliest-arrived copy, ties by (event_timestamp, session_id, event_type),
-- then by the other columns in table order with NULL first.
SELECT event_id, event_timestamp, section, event_type, user_type, is_registered, user_id, cookie_id,
       fingerprint_id, session_id, category, listing_id, device_type, os, region, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, event_timestamp, session_id, event_type,
        section NULLS FIRST, user_type NULLS FIRST, is_registered NULLS FIRST, user_id NULLS FIRST,
        cookie_id NULLS FIRST, fingerprint_id NULLS FIRST, category NULLS FIRST, listing_id NULLS FIRST,
        device_type NULLS FIRST, os NULLS FIRST, region NULLS FIRST) AS rn
      FROM raw_events) t
WHERE rn = 1
