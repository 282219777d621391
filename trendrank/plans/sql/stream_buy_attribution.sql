SELECT action_id, item_id, ts_s, window_end_ms, row_num, cnt
FROM (
    SELECT *, ts_s // 300 * 300000 AS window_end_ms
    FROM shop_actions
    WHERE behavior = 'buy' AND item_id IS NOT NULL AND ts_s IS NOT NULL
)
LEFT JOIN top_five USING (item_id, window_end_ms)
