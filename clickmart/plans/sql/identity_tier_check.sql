-- Rows per section and user type whose ids and registration flag break the identity tiers.
WITH f AS (
  SELECT section, user_type,
         (user_id IS NULL OR user_id = '' OR user_id = '00000000-0000-0000-0000-000000000000') AS um,
         (cookie_id IS NULL OR cookie_id = '' OR cookie_id = '00000000-0000-0000-0000-000000000000') AS cm, is_registered
  FROM raw_events)
SELECT section, user_type, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(SUM(CASE WHEN COALESCE(CASE WHEN user_type = 'registered' THEN NOT um AND NOT cm AND is_registered = 1
                                       WHEN user_type = 'cookie' THEN um AND NOT cm AND is_registered = 0
                                       WHEN user_type = 'anonymous' THEN um AND cm AND is_registered = 0 END, FALSE)
                THEN 0 ELSE 1 END) AS BIGINT) AS n_bad,
       CAST(SUM(CASE WHEN COALESCE(CASE WHEN user_type = 'registered' THEN NOT um AND NOT cm AND is_registered = 1
                                       WHEN user_type = 'cookie' THEN um AND NOT cm AND is_registered = 0
                                       WHEN user_type = 'anonymous' THEN um AND cm AND is_registered = 0 END, FALSE)
                THEN 0 ELSE 1 END) AS DOUBLE) / COUNT(*) AS bad_share
FROM f GROUP BY section, user_type
