SELECT window_end_ms, count(*) AS view_count, count(DISTINCT item_id) AS viewed_items,
       count(DISTINCT user_id) AS viewers,
       count(row_num) AS top_five_views, count(row_num) / count(*) AS top_five_share
FROM windowed_views LEFT JOIN top_five USING (item_id, window_end_ms)
GROUP BY window_end_ms
