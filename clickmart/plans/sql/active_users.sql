-- DAU, calendar-month MAU and their ratio per section over trackable visitors.
WITH t AS (
  SELECT DISTINCT section, CAST(event_timestamp AS DATE) AS event_date,
         CASE WHEN user_id IS NOT NULL AND user_id <> '' AND user_id <> '00000000-0000-0000-0000-000000000000' THEN user_id
              WHEN cookie_id IS NOT NULL AND cookie_id <> '' AND cookie_id <> '00000000-0000-0000-0000-000000000000' THEN cookie_id END AS aid
  FROM raw_events
  WHERE section IN ('autoparts', 'realty') AND user_type IN ('registered', 'cookie')),
u AS (SELECT * FROM t WHERE aid IS NOT NULL),
d AS (SELECT section, event_date, COUNT(*) AS dau FROM u GROUP BY section, event_date),
m AS (SELECT section, date_trunc('month', event_date) AS mon, COUNT(DISTINCT aid) AS mau FROM u GROUP BY 1, 2)
SELECT d.section, d.event_date, CAST(d.dau AS BIGINT) AS dau, CAST(m.mau AS BIGINT) AS mau,
       CAST(d.dau AS DOUBLE) / m.mau AS dau_mau
FROM d JOIN m ON d.section = m.section AND date_trunc('month', d.event_date) = m.mon
