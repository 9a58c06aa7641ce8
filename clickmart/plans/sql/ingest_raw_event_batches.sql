-- The valid rows of the landed raw events, repeated rows kept.
SELECT event_id, event_timestamp, section, event_type, user_type, is_registered, user_id, cookie_id, fingerprint_id, session_id, category, listing_id, device_type, os, region, ingested_at FROM raw_events WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL AND ingested_at IS NOT NULL AND section IN ('autoparts', 'realty') AND event_type IN ('page_view', 'listing_click', 'contact_seller', 'search', 'filter_apply', 'favorite_add', 'listing_publish') AND user_type IN ('registered', 'cookie', 'anonymous')
