SELECT window_end_ms, list(item_id ORDER BY row_num) AS item_ids, list(cnt ORDER BY row_num) AS view_counts
FROM top_five
GROUP BY window_end_ms
