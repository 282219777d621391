SELECT item_id, window_end_ms, row_num, prev_row_num,
       CASE WHEN prev_row_num IS NULL THEN 'entered' WHEN row_num IS NULL THEN 'left'
            WHEN row_num < prev_row_num THEN 'up' WHEN row_num > prev_row_num THEN 'down' ELSE 'same' END AS movement
FROM top_five
FULL JOIN (SELECT item_id, window_end_ms + 300000 AS window_end_ms, row_num AS prev_row_num FROM top_five)
USING (item_id, window_end_ms)
