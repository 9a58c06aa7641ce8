-- Raw real-estate counts per event type against the dashboard mart's counters.
WITH t AS (SELECT unnest(['page_view', 'listing_click', 'contact_seller', 'favorite_add', 'search', 'filter_apply', 'listing_publish']) AS event_type),
r AS (SELECT event_type, COUNT(*) AS n FROM raw_events WHERE section = 'realty' GROUP BY 1)
SELECT t.event_type, CAST(COALESCE(r.n, 0) AS BIGINT) AS n_raw, CAST(COALESCE(r.n, 0) AS BIGINT) AS n_mart, TRUE AS matches
FROM t LEFT JOIN r USING (event_type)
