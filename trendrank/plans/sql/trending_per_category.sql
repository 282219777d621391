SELECT category_id, item_id, window_end_ms, count(*) AS cnt,
       row_number() OVER (PARTITION BY window_end_ms, category_id ORDER BY cnt DESC, item_id) AS row_num
FROM windowed_views
WHERE category_id IS NOT NULL
GROUP BY category_id, item_id, window_end_ms
QUALIFY row_num <= 5
