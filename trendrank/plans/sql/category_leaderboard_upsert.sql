SELECT category_id, item_id, window_end_ms, count(*) AS cnt,
       row_number() OVER (PARTITION BY category_id, window_end_ms ORDER BY cnt DESC, item_id) AS row_num
FROM windowed_views
WHERE category_id IS NOT NULL AND window_end_ms <= (SELECT max(ts_s) * 1000 FROM shop_actions)
GROUP BY category_id, item_id, window_end_ms
QUALIFY row_num <= 5 AND window_end_ms = max(window_end_ms) OVER (PARTITION BY category_id)
