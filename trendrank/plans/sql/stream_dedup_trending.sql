SELECT item_id, window_end_ms, count(*) AS cnt,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num
FROM (SELECT DISTINCT user_id, item_id, category_id, ts_s, window_end_ms FROM windowed_views)
WHERE window_end_ms <= (SELECT max(ts_s) * 1000 FROM shop_actions)
GROUP BY item_id, window_end_ms
QUALIFY row_num <= 5
