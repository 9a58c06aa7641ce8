-- Session click and contact conversion per section and device.
SELECT section, device_type, CAST(COUNT(*) AS BIGINT) AS n_sessions,
       CAST(SUM(CASE WHEN COALESCE(had_click, FALSE) THEN 1 ELSE 0 END) AS BIGINT) AS n_click,
       CAST(SUM(CASE WHEN COALESCE(had_contact, FALSE) THEN 1 ELSE 0 END) AS BIGINT) AS n_contact,
       CAST(SUM(CASE WHEN COALESCE(had_click, FALSE) THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS click_rate,
       CASE WHEN SUM(CASE WHEN COALESCE(had_click, FALSE) THEN 1 ELSE 0 END) = 0 THEN NULL
            ELSE CAST(SUM(CASE WHEN COALESCE(had_click, FALSE) AND COALESCE(had_contact, FALSE) THEN 1 ELSE 0 END) AS DOUBLE)
                 / SUM(CASE WHEN COALESCE(had_click, FALSE) THEN 1 ELSE 0 END) END AS contact_rate
FROM sessions GROUP BY section, device_type
