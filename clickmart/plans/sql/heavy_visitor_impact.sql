-- Daily clicks per view with and without visitors who send over 5 % of a section's rows.
WITH e AS (SELECT section, CAST(event_timestamp AS DATE) AS event_date, event_type, CASE WHEN COALESCE(user_id, '') NOT IN ('', '00000000-0000-0000-0000-000000000000') THEN user_id WHEN COALESCE(cookie_id, '') NOT IN ('', '00000000-0000-0000-0000-000000000000') THEN cookie_id END AS aid
           FROM raw_events WHERE section IN ('autoparts', 'realty')),
h AS (SELECT section, aid FROM e WHERE aid IS NOT NULL GROUP BY section, aid
      HAVING count(*) > 0.05 * (SELECT count(*) FROM e t WHERE t.section = e.section)),
f AS (SELECT e.*, h.aid IS NOT NULL AS heavy FROM e LEFT JOIN h ON h.section = e.section AND h.aid = e.aid)
SELECT section, event_date, count(*) AS n_rows, count(*) FILTER (heavy) AS n_heavy_rows,
       count(*) FILTER (event_type = 'listing_click') / nullif(count(*) FILTER (event_type = 'page_view'), 0) AS clicks_per_view,
       count(*) FILTER (event_type = 'listing_click' AND NOT heavy)
       / nullif(count(*) FILTER (event_type = 'page_view' AND NOT heavy), 0) AS clicks_per_view_clean
FROM f GROUP BY section, event_date
