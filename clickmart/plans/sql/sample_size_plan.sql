-- Users per arm to detect a 5% relative click change, per section and device (alpha 0.05, power 0.9).
WITH u AS (SELECT section, device_type, CASE WHEN NOT (user_id IS NULL OR user_id = '' OR user_id = '00000000-0000-0000-0000-000000000000') THEN user_id WHEN NOT (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000') THEN cookie_id END AS aid, MAX(CASE WHEN event_type = 'listing_click' THEN 1 ELSE 0 END) AS hit
           FROM raw_events WHERE user_type IN ('registered', 'cookie') AND (CASE WHEN NOT (user_id IS NULL OR user_id = '' OR user_id = '00000000-0000-0000-0000-000000000000') THEN user_id WHEN NOT (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000') THEN cookie_id END) IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT section, device_type, COUNT(*) AS users, AVG(hit) AS r FROM u GROUP BY 1, 2)
SELECT section, device_type, CAST(users AS BIGINT) AS users, r AS baseline_rate, CASE WHEN r > 0 AND r < 1 THEN CAST(ceil(2 * (1.9599639845400536 + 1.2815515655446008) * (1.9599639845400536 + 1.2815515655446008) * r * (1 - r) / ((r * 0.05) * (r * 0.05))) AS BIGINT) END AS n_per_arm,
       2 * CASE WHEN r > 0 AND r < 1 THEN CAST(ceil(2 * (1.9599639845400536 + 1.2815515655446008) * (1.9599639845400536 + 1.2815515655446008) * r * (1 - r) / ((r * 0.05) * (r * 0.05))) AS BIGINT) END AS n_total FROM g
