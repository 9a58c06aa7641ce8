-- Daily real-estate event counters per slice.
SELECT CAST(event_timestamp AS DATE) AS event_date, category, region, device_type, user_type,
       CAST(SUM(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS BIGINT) AS n_page_views,
       CAST(SUM(CASE WHEN event_type = 'listing_click' THEN 1 ELSE 0 END) AS BIGINT) AS n_listing_clicks,
       CAST(SUM(CASE WHEN event_type = 'contact_seller' THEN 1 ELSE 0 END) AS BIGINT) AS n_contacts,
       CAST(SUM(CASE WHEN event_type = 'favorite_add' THEN 1 ELSE 0 END) AS BIGINT) AS n_favorites,
       CAST(SUM(CASE WHEN event_type = 'search' THEN 1 ELSE 0 END) AS BIGINT) AS n_searches,
       CAST(SUM(CASE WHEN event_type = 'filter_apply' THEN 1 ELSE 0 END) AS BIGINT) AS n_filters,
       CAST(SUM(CASE WHEN event_type = 'listing_publish' THEN 1 ELSE 0 END) AS BIGINT) AS n_publishes
FROM raw_events WHERE section = 'realty' GROUP BY 1, 2, 3, 4, 5
