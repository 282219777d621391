SELECT item_id, window_end_ms, count(DISTINCT user_id) AS viewers, count(*) AS cnt,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY viewers DESC, item_id) AS row_num
FROM windowed_views
WHERE user_id IS NOT NULL
GROUP BY item_id, window_end_ms
QUALIFY row_num <= 5
