SELECT 'agg' AS label, item_id, cnt, window_end_ms, CAST(NULL AS BIGINT) AS row_num FROM file_counts
UNION ALL
SELECT 'result', item_id, cnt, window_end_ms, row_num FROM file_ranked WHERE row_num <= 5
