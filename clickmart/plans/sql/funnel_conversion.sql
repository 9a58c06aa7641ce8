-- Daily real-estate view-to-click and click-to-contact conversion per category.
WITH c AS (
  SELECT CAST(event_timestamp AS DATE) AS event_date, category,
         SUM(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS v,
         SUM(CASE WHEN event_type = 'listing_click' THEN 1 ELSE 0 END) AS k,
         SUM(CASE WHEN event_type = 'contact_seller' THEN 1 ELSE 0 END) AS s
  FROM raw_events WHERE section = 'realty' GROUP BY 1, 2)
SELECT event_date, category, CAST(v AS BIGINT) AS n_page_views, CAST(k AS BIGINT) AS n_listing_clicks,
       CAST(s AS BIGINT) AS n_contacts,
       CASE WHEN v = 0 THEN NULL ELSE CAST(k AS DOUBLE) / v END AS view_to_click,
       CASE WHEN k = 0 THEN NULL ELSE CAST(s AS DOUBLE) / k END AS click_to_contact
FROM c
