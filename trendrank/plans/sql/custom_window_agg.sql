SELECT category_id, window_end_ms, count(*) AS cnt, max(user_id) AS max_user_id, min(ts_s) AS first_ts_s,
       max(ts_s) AS last_ts_s, avg(window_end_ms // 1000 - ts_s) AS mean_age_s
FROM windowed_views
WHERE category_id IS NOT NULL
GROUP BY category_id, window_end_ms
