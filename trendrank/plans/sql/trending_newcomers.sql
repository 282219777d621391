SELECT counts.*, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num, first_ts_s
FROM counts JOIN (SELECT item_id, min(ts_s) AS first_ts_s FROM page_views GROUP BY item_id) USING (item_id)
WHERE first_ts_s >= window_end_ms // 1000 - 86400
QUALIFY row_num <= 5
