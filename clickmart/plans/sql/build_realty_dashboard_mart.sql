-- Daily real-estate slices: unique users (anonymous rows count as one) and seven counters.
WITH r AS (
  SELECT CAST(event_timestamp AS DATE) AS event_date, category, region, device_type, user_type, event_type,
         CASE WHEN user_id IS NOT NULL AND user_id <> '' AND user_id <> '00000000-0000-0000-0000-000000000000' THEN user_id
              WHEN cookie_id IS NOT NULL AND cookie_id <> '' AND cookie_id <> '00000000-0000-0000-0000-000000000000' THEN cookie_id
              ELSE '00000000-0000-0000-0000-000000000000' END AS aid
  FROM raw_events WHERE section = 'realty')
SELECT event_date, CAST(isodow(event_date) AS INTEGER) AS day_of_week,
       CASE WHEN isodow(event_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       category, region, device_type, user_type,
       CAST(COUNT(DISTINCT aid) AS BIGINT) AS n_unique_users,
       CAST(SUM(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS BIGINT) AS n_page_views,
       CAST(SUM(CASE WHEN event_type = 'listing_click' THEN 1 ELSE 0 END) AS BIGINT) AS n_listing_clicks,
       CAST(SUM(CASE WHEN event_type = 'contact_seller' THEN 1 ELSE 0 END) AS BIGINT) AS n_contacts,
       CAST(SUM(CASE WHEN event_type = 'favorite_add' THEN 1 ELSE 0 END) AS BIGINT) AS n_favorites,
       CAST(SUM(CASE WHEN event_type = 'search' THEN 1 ELSE 0 END) AS BIGINT) AS n_searches,
       CAST(SUM(CASE WHEN event_type = 'filter_apply' THEN 1 ELSE 0 END) AS BIGINT) AS n_filters,
       CAST(SUM(CASE WHEN event_type = 'listing_publish' THEN 1 ELSE 0 END) AS BIGINT) AS n_publishes
FROM r GROUP BY event_date, category, region, device_type, user_type
