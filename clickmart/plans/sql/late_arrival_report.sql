-- Late rows and the worst delay per section and event date.
WITH d AS (SELECT section, CAST(event_timestamp AS DATE) AS event_date,
                  epoch_us(ingested_at) - epoch_us(event_timestamp) AS us FROM raw_events)
SELECT section, event_date, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(SUM(CASE WHEN us > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS n_late_1d,
       CAST(SUM(CASE WHEN us > 7 * 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS n_late_7d,
       CAST(floor(MAX(us) / 1000000.0) AS BIGINT) AS max_delay_seconds,
       1.0 - CAST(SUM(CASE WHEN us > 86400000000 THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS share_final_after_1d
FROM d GROUP BY section, event_date
