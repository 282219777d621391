WITH fifth_views AS (
    SELECT item_id, window_end_ms, ts_s AS reached_ts_s
    FROM windowed_views
    QUALIFY row_number() OVER (PARTITION BY item_id, window_end_ms ORDER BY ts_s) = 5
),
previous AS (SELECT item_id, window_end_ms + 300000 AS window_end_ms, cnt AS earlier FROM counts)
SELECT item_id, window_end_ms, cnt, coalesce(earlier, 0) AS prev_cnt, reached_ts_s
FROM counts JOIN fifth_views USING (item_id, window_end_ms) LEFT JOIN previous USING (item_id, window_end_ms)
WHERE prev_cnt < 5 AND window_end_ms <= (SELECT max(ts_s) * 1000 FROM shop_actions)
