-- Weekdays, length, whole weeks and data coverage of each candidate test window.
WITH d AS (SELECT DISTINCT CAST(event_timestamp AS DATE) AS d FROM raw_events),
days AS (SELECT window_id, CAST(unnest(generate_series(start_date, end_date - 1, INTERVAL 1 DAY)) AS DATE) AS d
         FROM test_windows WHERE end_date > start_date),
m AS (SELECT days.window_id, SUM(CASE WHEN d.d IS NOT NULL THEN 1 ELSE 0 END) AS n_with,
             list_sort(list(CASE WHEN d.d IS NULL THEN days.d END) FILTER (WHERE d.d IS NULL)) AS missing
      FROM days LEFT JOIN d ON d.d = days.d GROUP BY days.window_id)
SELECT w.window_id, w.start_date, w.end_date, dayname(w.start_date) AS start_weekday, dayname(w.end_date) AS end_weekday,
       CAST(date_diff('day', w.start_date, w.end_date) AS INTEGER) AS length_days,
       date_diff('day', w.start_date, w.end_date) > 0 AND date_diff('day', w.start_date, w.end_date) % 7 = 0 AS whole_weeks,
       CAST(COALESCE(m.n_with, 0) AS INTEGER) AS days_with_data, COALESCE(m.missing, CAST([] AS DATE[])) AS missing_dates
FROM test_windows w LEFT JOIN m USING (window_id)
