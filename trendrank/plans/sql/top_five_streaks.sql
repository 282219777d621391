WITH openings AS (
    SELECT item_id, window_end_ms AS first_window_end_ms
    FROM top_five AS t
    WHERE NOT EXISTS (FROM top_five AS p WHERE p.item_id = t.item_id AND p.window_end_ms = t.window_end_ms - 300000)
)
SELECT t.item_id, first_window_end_ms, max(window_end_ms) AS last_window_end_ms, count(*) AS window_count,
       min(row_num) AS best_row_num, max(cnt) AS peak_cnt
FROM top_five AS t ASOF JOIN openings AS o ON t.item_id = o.item_id AND t.window_end_ms >= o.first_window_end_ms
GROUP BY ALL
