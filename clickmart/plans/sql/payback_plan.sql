-- Extra daily clicks, contacts and revenue of a 5% click lift per section and days to repay 600,000.
WITH ud AS (SELECT section, CAST(event_timestamp AS DATE) AS d, CASE WHEN NOT (user_id IS NULL OR user_id = '' OR user_id = '00000000-0000-0000-0000-000000000000') THEN user_id WHEN NOT (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000') THEN cookie_id END AS aid,
                   MAX(CASE WHEN event_type = 'listing_click' THEN 1 ELSE 0 END) AS click,
                   MAX(CASE WHEN event_type = 'contact_seller' THEN 1 ELSE 0 END) AS contact
            FROM raw_events WHERE user_type IN ('registered', 'cookie') AND (CASE WHEN NOT (user_id IS NULL OR user_id = '' OR user_id = '00000000-0000-0000-0000-000000000000') THEN user_id WHEN NOT (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000') THEN cookie_id END) IS NOT NULL AND section IN ('autoparts', 'realty')
              AND CAST(event_timestamp AS DATE) BETWEEN DATE '2026-03-02' AND DATE '2026-05-30'
            GROUP BY 1, 2, 3),
g AS (SELECT section, COUNT(*) / 90.0 AS daily_users, CAST(SUM(click) AS DOUBLE) / COUNT(*) AS click_rate,
             CASE WHEN SUM(click) = 0 THEN NULL ELSE CAST(SUM(click * contact) AS DOUBLE) / SUM(click) END AS contact_rate
      FROM ud GROUP BY 1),
s AS (SELECT unnest(['autoparts', 'realty']) AS section),
j AS (SELECT s.section, COALESCE(g.daily_users, 0.0) AS daily_users, g.click_rate, g.contact_rate FROM s LEFT JOIN g USING (section)),
e AS (SELECT *, daily_users * click_rate * 0.05 AS extra_clicks, daily_users * click_rate * 0.05 * contact_rate AS extra_contacts,
             daily_users * click_rate * 0.05 * contact_rate * 10.0 AS extra_revenue FROM j)
SELECT section, daily_users, click_rate, contact_rate, extra_clicks, extra_contacts, extra_revenue,
       CASE WHEN extra_revenue = 0 THEN NULL ELSE 600000.0 / extra_revenue END AS payback_days,
       CASE WHEN extra_revenue = 0 THEN NULL ELSE 600000.0 / extra_revenue END <= 90.0 AS acceptable
FROM e
