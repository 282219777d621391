WITH closings AS (
    SELECT window_end_ms, min(first_at) AS closed_at
    FROM (SELECT DISTINCT window_end_ms FROM counts)
    LEFT JOIN (SELECT ts_s // 300 * 300000 AS pane_ms, min(received_at) AS first_at FROM shop_actions GROUP BY ALL)
           ON pane_ms >= window_end_ms
    GROUP BY window_end_ms
)
SELECT window_end_ms, epoch_us(closed_at) // 1000 AS closed_at_ms, count(*) AS view_count,
       count(*) FILTER (received_at > closed_at) AS late_count
FROM windowed_views JOIN closings USING (window_end_ms)
GROUP BY window_end_ms, closed_at
