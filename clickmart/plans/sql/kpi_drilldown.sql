-- Weekly real-estate KPIs per region, users recounted for the week.
SELECT CAST(date_trunc('week', CAST(event_timestamp AS DATE)) AS DATE) AS week_start, region,
       CAST(COUNT(DISTINCT CASE WHEN user_id IS NOT NULL AND user_id <> '' AND user_id <> '00000000-0000-0000-0000-000000000000' THEN user_id
                                WHEN cookie_id IS NOT NULL AND cookie_id <> '' AND cookie_id <> '00000000-0000-0000-0000-000000000000' THEN cookie_id END) AS BIGINT) AS n_users,
       CAST(SUM(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS BIGINT) AS n_page_views,
       CAST(SUM(CASE WHEN event_type = 'listing_click' THEN 1 ELSE 0 END) AS BIGINT) AS n_listing_clicks,
       CAST(SUM(CASE WHEN event_type = 'contact_seller' THEN 1 ELSE 0 END) AS BIGINT) AS n_contacts,
       CAST(SUM(CASE WHEN event_type = 'favorite_add' THEN 1 ELSE 0 END) AS BIGINT) AS n_favorites,
       CAST(SUM(CASE WHEN event_type = 'search' THEN 1 ELSE 0 END) AS BIGINT) AS n_searches,
       CAST(SUM(CASE WHEN event_type = 'filter_apply' THEN 1 ELSE 0 END) AS BIGINT) AS n_filters,
       CAST(SUM(CASE WHEN event_type = 'listing_publish' THEN 1 ELSE 0 END) AS BIGINT) AS n_publishes
FROM raw_events WHERE section = 'realty'
GROUP BY 1, 2
