SELECT item_id, cnt, window_end_ms, row_num FROM top_five
