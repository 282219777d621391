SELECT window_end_ms, item_id, cnt, lag(item_id) OVER (ORDER BY window_end_ms) AS prev_item_id
FROM top_five
WHERE row_num = 1 AND window_end_ms <= (SELECT max(ts_s) * 1000 FROM shop_actions)
QUALIFY item_id IS DISTINCT FROM prev_item_id
