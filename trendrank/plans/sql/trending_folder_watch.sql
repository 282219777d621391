SELECT *, window_end_ms > (SELECT max(ts_s) * 1000 FROM file_events) AS flushed FROM file_ranked WHERE row_num <= 5
