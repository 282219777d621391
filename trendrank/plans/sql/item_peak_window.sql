SELECT item_id, first(window_end_ms ORDER BY cnt DESC, window_end_ms) AS window_end_ms, max(cnt) AS peak_cnt,
       view_count, count(*) AS window_count
FROM counts JOIN (SELECT item_id, count(*) AS view_count FROM page_views GROUP BY item_id) USING (item_id)
GROUP BY item_id, view_count
