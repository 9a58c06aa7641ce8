-- NULL count of every column of the five tables.
SELECT 'raw_events' AS table_name, 'event_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("event_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("event_id") AS passed FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'event_timestamp' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("event_timestamp") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("event_timestamp") AS passed FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'section' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("section") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("section") AS passed FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'event_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("event_type") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("event_type") AS passed FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'user_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("user_type") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("user_type") AS passed FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'is_registered' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("is_registered") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("is_registered") AS passed FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'user_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("user_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("user_id") AS passed FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'cookie_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("cookie_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("cookie_id") AS passed FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'fingerprint_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("fingerprint_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("fingerprint_id") AS passed FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'session_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("session_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("session_id") AS passed FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'category' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("category") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("category") AS passed FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'listing_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("listing_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("listing_id") AS passed FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'device_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("device_type") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("device_type") AS passed FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'os' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("os") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("os") AS passed FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'region' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("region") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("region") AS passed FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'ingested_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("ingested_at") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("ingested_at") AS passed FROM raw_events
UNION ALL
SELECT 'experiment_assignments' AS table_name, 'assignment_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("assignment_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("assignment_id") AS passed FROM experiment_assignments
UNION ALL
SELECT 'experiment_assignments' AS table_name, 'experiment_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("experiment_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("experiment_id") AS passed FROM experiment_assignments
UNION ALL
SELECT 'experiment_assignments' AS table_name, 'user_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("user_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("user_id") AS passed FROM experiment_assignments
UNION ALL
SELECT 'experiment_assignments' AS table_name, 'cookie_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("cookie_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("cookie_id") AS passed FROM experiment_assignments
UNION ALL
SELECT 'experiment_assignments' AS table_name, 'experiment_group' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("experiment_group") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("experiment_group") AS passed FROM experiment_assignments
UNION ALL
SELECT 'experiment_assignments' AS table_name, 'assigned_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("assigned_at") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("assigned_at") AS passed FROM experiment_assignments
UNION ALL
SELECT 'sessions' AS table_name, 'session_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("session_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("session_id") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'event_timestamp' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("event_timestamp") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("event_timestamp") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'section' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("section") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("section") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'user_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("user_type") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("user_type") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'is_registered' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("is_registered") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("is_registered") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'user_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("user_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("user_id") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'cookie_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("cookie_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("cookie_id") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'fingerprint_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("fingerprint_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("fingerprint_id") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'category' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("category") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("category") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'listing_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("listing_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("listing_id") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'device_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("device_type") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("device_type") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'os' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("os") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("os") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'region' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("region") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("region") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'had_click' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("had_click") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("had_click") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'had_contact' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("had_contact") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("had_contact") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'had_favorite' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("had_favorite") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("had_favorite") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'had_search' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("had_search") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("had_search") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'had_filter' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("had_filter") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("had_filter") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'had_publish' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("had_publish") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("had_publish") AS passed FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'publish_listing_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("publish_listing_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("publish_listing_id") AS passed FROM sessions
UNION ALL
SELECT 'experiments' AS table_name, 'experiment_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("experiment_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("experiment_id") AS passed FROM experiments
UNION ALL
SELECT 'experiments' AS table_name, 'experiment_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("experiment_name") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("experiment_name") AS passed FROM experiments
UNION ALL
SELECT 'experiments' AS table_name, 'section' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("section") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("section") AS passed FROM experiments
UNION ALL
SELECT 'experiments' AS table_name, 'start_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("start_at") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("start_at") AS passed FROM experiments
UNION ALL
SELECT 'experiments' AS table_name, 'end_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("end_at") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("end_at") AS passed FROM experiments
UNION ALL
SELECT 'experiments' AS table_name, 'arms' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("arms") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("arms") AS passed FROM experiments
UNION ALL
SELECT 'experiments' AS table_name, 'weights' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("weights") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("weights") AS passed FROM experiments
UNION ALL
SELECT 'experiments' AS table_name, 'mde' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("mde") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("mde") AS passed FROM experiments
UNION ALL
SELECT 'experiments' AS table_name, 'alpha' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("alpha") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("alpha") AS passed FROM experiments
UNION ALL
SELECT 'experiments' AS table_name, 'power' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("power") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("power") AS passed FROM experiments
UNION ALL
SELECT 'experiments' AS table_name, 'primary_metric' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("primary_metric") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("primary_metric") AS passed FROM experiments
UNION ALL
SELECT 'experiments' AS table_name, 'guardrail_metric' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("guardrail_metric") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("guardrail_metric") AS passed FROM experiments
UNION ALL
SELECT 'test_windows' AS table_name, 'window_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("window_id") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("window_id") AS passed FROM test_windows
UNION ALL
SELECT 'test_windows' AS table_name, 'start_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("start_date") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("start_date") AS passed FROM test_windows
UNION ALL
SELECT 'test_windows' AS table_name, 'end_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("end_date") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("end_date") AS passed FROM test_windows
UNION ALL
SELECT 'test_windows' AS table_name, 'note' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT("note") AS BIGINT) AS n_nulls, COUNT(*) = COUNT("note") AS passed FROM test_windows
